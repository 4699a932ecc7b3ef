"""The curated table: one row per series and trading day with metrics, as-of rate and monthly change.

Plan shape::

    feed -> type (broadcast instruments) -> keep-last per (series, date)   [exchange 1, map-side reduced]
         -> rolling metrics per series                                  [exchange 2, deduplicated rows]
         -> left join aligned rates on (rate_id, date)                  [broadcast at run time when small]
    calendar (distinct rate_id, date) -> as-of decisions, as-of monthly labels

The as-of work runs on the calendar, whose size is rates x trading days, so
a rate followed by thousands of series never concentrates bars in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.operators.asof import AsofSide, asof_join, asof_join_many
from tickweave.operators.dedup import dedupe_keep_last, keep_last
from tickweave.operators.windows import with_rolling_metrics
from tickweave.plans.rates import monthly_changes
from tickweave.functions.dates import to_trading_date
from tickweave.sources.landed import type_bars
from tickweave.sources.sinks import write_and_read


def delivered_calendar(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trading calendar straight from the deliveries (same pairs as from the current bars)."""
    return trading_calendar(type_bars_dates(feed, instruments))


def type_bars_dates(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    inst = instruments.select("series_id", "rate_id", "tz")
    return feed.select("series_id", "ts").join(inst, "series_id", "inner").select(
        "rate_id", to_trading_date("ts", "tz").alias("date"))


def current_bars(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Latest arrival per series and trading date (whole row, nulls kept).

    Deliveries are cut to the last one per series and session before they meet
    the instruments, so a series that every fetch delivers reaches the join with
    one row per session. Exact copies tie on the ordering key and are identical.
    """
    last = keep_last(feed, ["series_id", "ts"])
    return dedupe_keep_last(type_bars(last, instruments)).select(*S.TYPED_BAR_COLUMNS)


def trading_calendar(bars: DataFrame, by=()) -> DataFrame:
    """Distinct (rate_id, date) of bars whose series follows a rate."""
    return bars.filter(F.col("rate_id").isNotNull()).select(*by, "rate_id", "date").distinct()


def asof_rates(calendar: DataFrame, decisions: DataFrame, by=()) -> DataFrame:
    """Each calendar day with the latest decision dated on or before it (``decision_date``, ``rate``)."""
    right = decisions.select(*by, "rate_id", F.col("date").alias("decision_date"), "rate")
    return asof_join(calendar, right, [*by, "rate_id"], on="date", right_on="decision_date", payload=["rate"]) \
        .select(*by, "rate_id", "date", "decision_date", "rate")


def align_monthly(calendar: DataFrame, monthly: DataFrame, by=()) -> DataFrame:
    """Each calendar day with the change of the latest month-end label on or before it, nulls as they are."""
    right = monthly.select(*by, "rate_id", "month_end", "change_bps")
    return asof_join(calendar, right, [*by, "rate_id"], on="date", right_on="month_end", payload=["change_bps"]) \
        .select(*by, "rate_id", "date", "month_end", "change_bps")


def aligned_rates(calendar: DataFrame, decisions: DataFrame, monthly: DataFrame, by=()) -> DataFrame:
    """(rate_id, date, rate, rate_mom_change_bps) for every calendar day, in one as-of pass."""
    sides = [AsofSide(decisions.select(*by, "rate_id", "date", "rate"), "date", ("rate",), keep_time=False),
             AsofSide(monthly.select(*by, "rate_id", "month_end", F.col("change_bps").alias("rate_mom_change_bps")),
                      "month_end", ("rate_mom_change_bps",), keep_time=False)]
    return asof_join_many(calendar, sides, [*by, "rate_id"], on="date")


def attach_rates(bars: DataFrame, aligned: DataFrame, by=()) -> DataFrame:
    """Left equi-join on (rate_id, date): every bar stays; null rate_id matches nothing."""
    return bars.join(aligned, [*by, "rate_id", "date"], "left")


def latest_bar_date(bars: DataFrame):
    """Scalar subquery: the latest trading date among the bars."""
    return bars.select(F.max("date")).scalar()


def curate(bars: DataFrame, decisions: DataFrame, fill_gaps: bool = False, monthly: DataFrame | None = None,
           by=(), calendar: DataFrame | None = None, latest=None, rates_path: str | None = None) -> DataFrame:
    """Curated rows from current bars (one per series and date) and rate observations.

    ``decisions`` has (rate_id, date, rate). By default the monthly change
    uses the plain month-end grid (an empty month nulls its change and the
    next). With ``fill_gaps`` the grid carries the rate through empty months
    and runs to the month of the latest bar, so a hold reads 0 and past rows
    never change when later data arrives. ``monthly`` overrides the grid.
    ``by`` adds grouping keys (for example a run id) to every step.
    ``calendar`` may be given from the typed deliveries: keep-last does not
    change which (rate_id, date) pairs exist, and a plain distinct over a
    two-column scan is cheaper than deriving it from the deduplicated rows.
    ``latest`` may give the latest trading date the same way. With ``rates_path`` the
    aligned rates are written there first, so that the bars need no shuffle to meet them.
    """
    metrics = with_rolling_metrics(bars, [*by, "series_id"], "close")
    calendar = calendar if calendar is not None else trading_calendar(bars, by)
    if monthly is None:
        monthly = monthly_changes(decisions, fill_gaps=fill_gaps,
                                  extend_to=(latest if latest is not None else latest_bar_date(bars)) if fill_gaps else None, by=by)
    aligned = aligned_rates(calendar, decisions, monthly, by)
    out = attach_rates(metrics, write_and_read(aligned, rates_path) if rates_path else aligned, by)
    return out.select(*by, *S.CURATED_COLUMNS)
