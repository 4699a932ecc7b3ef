"""Backward as-of joins by union and window (no inequality join, no nested loop).

Both sides are unioned, ordered by time per key with right rows first on
ties, and every left row takes the last right payload seen so far. The
payload is a struct, so a matched right row whose value is null is carried
as null; an older non-null value never shows through. Several right sides
can be matched in the same pass, sharing one exchange and one sort.

Use it on the small side of a plan: align a distinct trading calendar per
rate (rates x days, bounded by the calendar), then attach the aligned values
to the bars with an equi-join. Partitioning the bars themselves by rate would
put every series of a popular rate into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class AsofSide:
    """One right side: its frame, its time column and the columns it brings along."""
    frame: DataFrame
    time: str
    payload: tuple
    keep_time: bool = True


def asof_join_many(left: DataFrame, sides, keys, on: str = "date") -> DataFrame:
    """Each left row gets, from every side, the latest row with ``side.time <= on`` for the same keys.

    Each side's matched time is kept under its own name when ``keep_time``.
    No tolerance: an observation of any age applies. Left rows with no
    earlier right row get nulls.
    """
    keys = list(keys)
    left_cols = [c for c in left.columns if c not in keys and c != on]
    carried = [list(s.payload) + ([s.time] if s.keep_time and s.time != on else []) for s in sides]
    names = [c for cs in carried for c in cs]
    if len(set(names)) != len(names) or set(names) & set(left_cols):
        raise ValueError("payload columns must be distinct across sides and from the left columns")
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    structs = [F.struct(*[F.col(c) for c in cs]) for cs in carried]
    stypes = [s.frame.select(st.alias("m")).schema["m"].dataType for s, st in zip(sides, structs)]
    parts = [left.select(*keys, on, *left_cols, F.lit(len(sides)).alias("_side"),
                         *[F.lit(None).cast(t).alias(f"_m{i}") for i, t in enumerate(stypes)])]
    for i, (s, st) in enumerate(zip(sides, structs)):
        parts.append(s.frame.select(
            *keys, F.col(s.time).alias(on), *[F.lit(None).cast(ltypes[c]).alias(c) for c in left_cols],
            F.lit(i).alias("_side"),
            *[(st if j == i else F.lit(None).cast(t)).alias(f"_m{j}") for j, t in enumerate(stypes)]))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    w = Window.partitionBy(*keys).orderBy(on, "_side").rowsBetween(Window.unboundedPreceding, 0)
    both = both.select(*keys, on, *left_cols, "_side",
                       *[F.last(f"_m{i}", ignorenulls=True).over(w).alias(f"_m{i}") for i in range(len(sides))])
    out = both.filter(F.col("_side") == len(sides))
    return out.select(*keys, on, *left_cols,
                      *[F.col(f"_m{i}")[c].alias(c) for i, cs in enumerate(carried) for c in cs])


def asof_join(left: DataFrame, right: DataFrame, keys, on: str = "date", right_on: str | None = None,
              payload=None) -> DataFrame:
    """Each left row gets the latest right row with ``right_on <= on`` for the same keys.

    ``payload`` lists right columns to bring along (default: all non-key,
    non-time columns); the matched right time is added as ``right_on`` when it
    differs from ``on``.
    """
    right_on = right_on or on
    if payload is None:
        payload = [c for c in right.columns if c not in keys and c not in (on, right_on)]
    return asof_join_many(left, [AsofSide(right, right_on, tuple(payload))], keys, on)
