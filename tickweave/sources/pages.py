"""The first HTML table of each scraped page, as header texts and rows of cell texts.

Regular expressions over the page text cover flat tables of ``th``/``td``
cells with inline tags and common entities. A first table that contains
another table is not read (it is reported as a parse failure instead).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.html import cell_text

TABLE_OPEN = r"(?is)<table\b"
FIRST_TABLE_BODY = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
HEADER_CELL = r"(?is)<th\b[^>]*>(.*?)</th\s*>"
DATA_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"


def _cells(row_html: Column, pattern: str) -> Column:
    return F.transform(F.regexp_extract_all(row_html, F.lit(pattern), 1), cell_text)


def page_table_status(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Per page: whether it has a table element and whether its first table nests another."""
    html = F.col(html_col)
    body = F.regexp_extract(html, FIRST_TABLE_BODY, 1)
    has_table = html.rlike(TABLE_OPEN) & html.rlike(FIRST_TABLE_BODY)
    return pages.withColumn("has_table", has_table) \
                .withColumn("nested_table", has_table & body.rlike(TABLE_OPEN))


def extract_page_tables(pages: DataFrame, key_cols=("page_id", "rate_id", "fetched_at"),
                        html_col: str = "html") -> DataFrame:
    """Rows of the first table of each readable page.

    Output: ``key_cols..., row_no (from 1), headers array<string>, cells array<string>``.
    ``headers`` are the ``th`` texts of the first row that has ``th`` cells;
    each later ``tr`` becomes one row with its ``td`` texts in order (a spanning
    footnote row has one cell, a short row fewer). A page is one row, so the
    work is spread by page.
    """
    status = page_table_status(pages, html_col)
    readable = status.filter(F.col("has_table") & ~F.col("nested_table"))
    rows = F.regexp_extract_all(F.regexp_extract(F.col(html_col), FIRST_TABLE_BODY, 1), F.lit(ROW), 1)
    staged = readable.select(*key_cols, rows.alias("_rows"))
    header_pos = F.array_position(F.transform("_rows", lambda r: r.rlike(r"(?is)<th\b")), True)
    staged = staged.withColumn("_hpos", header_pos)
    staged = staged.select(
        *key_cols,
        F.when(F.col("_hpos") > 0, _cells(F.get(F.col("_rows"), F.col("_hpos") - 1), HEADER_CELL))
         .otherwise(F.array().cast("array<string>")).alias("headers"),
        F.when(F.col("_hpos") > 0, F.slice("_rows", F.col("_hpos") + 1, F.size("_rows") + 1))
         .otherwise(F.col("_rows")).alias("_data"),
    )
    out = staged.select(*key_cols, "headers", F.posexplode("_data").alias("_pos", "_row"))
    return out.select(*key_cols, (F.col("_pos") + 1).cast("int").alias("row_no"), "headers",
                      _cells(F.col("_row"), DATA_CELL).alias("cells"))


def normalize_headers(headers) -> Column:
    """Header names trimmed and lower-cased, in column order."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.transform(h, lambda x: F.lower(F.trim(x)))
