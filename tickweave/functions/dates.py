"""Date expressions: trading dates from session instants, lenient decision-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Formats accepted for policy-decision dates, tried on every row (day first for numeric dates).
DECISION_DATE_FORMATS = ("d MMM yyyy", "d MMMM yyyy", "d/M/yyyy", "d-MMM-yyyy", "yyyy-MM-dd")

# Month-end rows of the statistical tables.
STAT_TABLE_DATE_FORMAT = "dd/MM/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_of_epoch_micros(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return _date_of_epoch_micros(F.unix_micros(_col(ts)))


def to_trading_date(ts, tz=None) -> Column:
    """Local wall-clock date of an instant at the exchange.

    ``tz`` is a column (or column name) holding IANA zone ids; pass
    ``F.lit("Australia/Sydney")`` for a fixed zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset for that day
    (daylight saving included); the shifted epoch value is then read as a UTC
    date, so the result does not depend on the session time zone. Without a
    zone the UTC date is returned.
    """
    if tz is None:
        return utc_date(ts)
    return _date_of_epoch_micros(F.unix_micros(F.from_utc_timestamp(_col(ts), _col(tz))))


def parse_date(text, formats=DECISION_DATE_FORMATS) -> Column:
    """First format that reads the trimmed text as a real date; null when none does.

    Month names match in any case; impossible days such as 31/02 give null.
    """
    t = F.trim(_col(text))
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def month_end(d) -> Column:
    """Last day of the date's calendar month."""
    return F.last_day(_col(d))
