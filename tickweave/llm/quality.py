"""Quality rules whose limits follow each language and source.

Fixed minimum rules drop texts that are too short or repeat themselves. For the rest, the limits of
every signal come from quantile sketches of the document's own language and source: a document goes
if a signal lies far outside the middle half of its peers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.tables import Scratch, pack

SPACE = "[\\\\x20\\\\x09-\\\\x0D]+"  # in a SQL string
WINDOW = 5
# Share or mean by signal, and the least distance from the quartiles that counts as far.
SIGNALS = {
    "word_length": ("try_divide(word_chars, n_words)", 2.0),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.03),
    "mark_share": ("try_divide(n_marks, word_chars)", 0.03),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.2),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.2),
}


def measure(docs: DataFrame, text: Column) -> DataFrame:
    """Add word, symbol, line and repetition counts of a text; a null text counts as empty.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words inside five-word
    windows that occur twice or more in the text. Work on a text stays in its row and grows with
    n log n in its words.
    """
    hashes = ", ".join(f"_words[i + {k}]" for k in range(WINDOW))
    return (
        docs.withColumn("_text", F.coalesce(text, F.lit("")))
        .withColumn("_words", F.expr(f"filter(split(_text, '{SPACE}'), w -> w != '')"))
        .withColumn("_lines", F.expr("filter(split(_text, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"))
        .withColumn("n_words", F.expr("cast(size(_words) as bigint)"))
        .withColumn("word_chars", F.expr("aggregate(_words, 0L, (n, w) -> n + char_length(w))"))
        .withColumn("n_symbols", F.expr(
            "cast(char_length(_text) - char_length(regexp_replace(_text, '[#*$%&|<>]+', '')) as bigint)"))
        .withColumn("n_marks", F.expr(
            "cast(char_length(_text) - char_length(replace(replace(_text, '!', ''), '?', '')) as bigint)"))
        .withColumn("n_lines", F.expr("cast(size(_lines) as bigint)"))
        .withColumn("n_dup_lines", F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)"))
        .withColumn("_windows", F.expr(
            f"if(size(_words) < {WINDOW}, cast(array() as array<bigint>), "
            f"transform(sequence(0, size(_words) - {WINDOW}), i -> xxhash64({hashes})))"))
        .drop("_text", "_words", "_lines")
        # Only texts with some repeated window pay for sorting their windows.
        .withColumn("_pairs", F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), cast(array() as array<struct<h:bigint,i:int>>), "
            "sort_array(transform(_windows, (h, i) -> struct(h, i))))"))
        .withColumn("_starts", F.expr(
            "sort_array(transform(filter(_pairs, (x, j) -> x.h = get(_pairs, j - 1).h or x.h = get(_pairs, j + 1).h), "
            "x -> x.i))"))
        .withColumn("n_repeat_words", F.expr(
            f"aggregate(_starts, struct(0L as n, -{WINDOW} as last), "
            f"(a, s) -> struct(a.n + least({WINDOW}, s - a.last) as n, s as last), a -> a.n)"))
        .drop("_windows", "_pairs", "_starts")
    )


def far_limits(measured: DataFrame, by: list[str], width: float, size: int) -> DataFrame:
    """Lower and upper limit of every signal per group, from mergeable quantile sketches.

    Sketches are merged inside each task before the shuffle, so a large source sends one per task.
    """
    sketches = measured.groupBy(*by).agg(
        *[F.kll_sketch_agg_double(F.expr(f"double({e})"), F.lit(size)).alias(s) for s, (e, _) in SIGNALS.items()])
    quartile = {s: [F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.25, 0.75)] for s in SIGNALS}
    limits = []
    for s, (_, least) in SIGNALS.items():
        low, high = quartile[s]
        reach = F.greatest((high - low) * width, F.lit(least))
        limits += [(low - reach).alias(f"{s}_low"), (high + reach).alias(f"{s}_high")]
    return sketches.select(*by, *limits)


def judge_quality(docs: DataFrame, width: float = 6.0, sketch_size: int = 400, keep_text: bool = True) -> DataFrame:
    """Judge every document: ``row`` holds its columns, beside the counts, ``base_failed`` and ``kept``.

    ``width`` is how many interquartile ranges a signal may lie outside the quartiles. Null languages
    and sources form groups of their own. Empty and null texts fail the base rules. Repeated rows are
    judged alike. Columns of ``docs`` stay inside ``row``, so their names can't clash. An empty table
    gives an empty result. With ``keep_text`` false, ``row`` lacks the text.
    """
    packed = pack(docs).withColumns({"lang": F.col("row.lang"), "source": F.col("row.source")})
    measured = measure(packed, F.col("row.text"))
    if not keep_text:
        measured = measured.withColumn("row", F.col("row").dropFields("text"))
    measured = measured.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    # Written once, as the limits and the final filter both need the counts.
    measured = Scratch(docs.sparkSession, "quality").save(measured)
    limits = far_limits(measured.filter("not base_failed"), ["lang", "source"], width, sketch_size)
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                           *[c for c in limits.columns if c not in ("lang", "source")])
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
                           "left")
    inside = " and ".join(f"{e} between {s}_low and {s}_high" for s, (e, _) in SIGNALS.items())
    return joined.withColumn("kept", F.expr(f"not base_failed and coalesce({inside}, true)")).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge_quality(docs).filter("kept").select("row.*")
