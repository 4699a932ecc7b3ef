"""Numeric coercions: NaN to null, lenient number extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First run of digits and dots; the optional sign is only honoured on request.
UNSIGNED_NUMBER = r"([0-9.]+)"
SIGNED_NUMBER = r"(-?[0-9.]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Replace NaN by SQL NULL (Spark treats NaN as a value larger than any number)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def extract_number(text, signed: bool = False) -> Column:
    """First run of digits and dots as a double; null when absent or not a number.

    ``'17.00 to 17.50'`` gives 17.0, ``'-0.25'`` gives 0.25 (0.25 signed=False,
    -0.25 signed=True), ``'n/a'`` and ``'1.2.3'`` give null.
    """
    run = F.regexp_extract(_col(text), SIGNED_NUMBER if signed else UNSIGNED_NUMBER, 1)
    return nan_to_null(F.when(run != "", run).try_cast("double"))


def coerce_numeric(text) -> Column:
    """Text as a double; junk, empty text and NaN give null."""
    return nan_to_null(_col(text).try_cast("double"))
