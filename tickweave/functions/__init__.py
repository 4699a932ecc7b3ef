"""Scalar Column expressions. All are built-in Spark expressions (no Python UDFs)."""

from tickweave.functions.dates import month_end, parse_date, to_trading_date, utc_date
from tickweave.functions.html import cell_text, decode_entities, strip_tags
from tickweave.functions.numbers import coerce_numeric, extract_number, nan_to_null

__all__ = [
    "cell_text", "coerce_numeric", "decode_entities", "extract_number",
     "month_end", "nan_to_null", "parse_date",
    "strip_tags", "to_trading_date", "utc_date",
]
