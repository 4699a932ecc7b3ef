"""The curated table against an independent pandas computation, and the incremental paths against it."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir
from tickweave.jobs import bars as bar_jobs
from tickweave.jobs import curated, rates as rate_jobs


def brute_force_curated(bars: pd.DataFrame, decisions: pd.DataFrame, fill_gaps: bool) -> pd.DataFrame:
    out = []
    horizon = bars["date"].max()
    for rid, dec in decisions.groupby("rate_id"):
        dec = dec.sort_values("date")
        months = pd.period_range(dec["date"].min().to_period("M"),
                                 max(dec["date"].max(), horizon if fill_gaps else dec["date"].max()).to_period("M"),
                                 freq="M")
        last = dec.groupby(dec["date"].dt.to_period("M"))["rate"].last().reindex(months)
        if fill_gaps:
            last = last.ffill()
        change = ((last - last.shift(1)) * 100).round(6)
        out.append(pd.DataFrame({"rate_id": rid, "month_end": months.to_timestamp(how="end").normalize(),
                                 "change": change.values}))
    monthly = pd.concat(out)
    rows = []
    for sid, g in bars.groupby("series_id"):
        g = g.sort_values("date").copy()
        g["rolling_avg_20d"] = g["close"].rolling(20, min_periods=10).mean()
        ratio = g["close"] / g["close"].shift(1)
        r = np.log(ratio.where(ratio > 0))
        g["volatility_14d_ann"] = r.rolling(14, min_periods=7).std() * np.sqrt(252)
        rid = g["rate_id"].iloc[0]
        dec = decisions[decisions["rate_id"] == rid].sort_values("date")
        mon = monthly[monthly["rate_id"] == rid].sort_values("month_end")
        if rid is None or pd.isna(rid) or dec.empty:
            g["rate"], g["rate_mom_change_bps"] = np.nan, np.nan
        else:
            g = pd.merge_asof(g, dec[["date", "rate"]], on="date", direction="backward")
            g = pd.merge_asof(g, mon[["month_end", "change"]].rename(columns={"month_end": "date"}), on="date",
                              direction="backward").rename(columns={"change": "rate_mom_change_bps"})
        rows.append(g)
    cols = ["series_id", "date", "open", "high", "low", "close", "volume", "rolling_avg_20d", "volatility_14d_ann",
            "rate", "rate_mom_change_bps"]
    return pd.concat(rows)[cols]


def _pandas(df):
    p = df.toPandas()
    p["date"] = pd.to_datetime(p["date"])
    return p


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fill_gaps", [False, True])
def test_curated_matches_brute_force(spark, folder, fill_gaps):
    root = tables_dir(folder)
    bars = _pandas(bar_jobs.dedupe_keep_last(spark, root))
    decisions = _pandas(rate_jobs.decisions(spark, root))
    expected = brute_force_curated(bars, decisions, fill_gaps)
    job = curated.curate_market_series_filled if fill_gaps else curated.curate_market_series
    cols, actual = spark_rows(job(spark, root))
    exp_rows = [tuple(None if (isinstance(v, float) and np.isnan(v)) else
                      (v.to_pydatetime() if isinstance(v, pd.Timestamp) else
                       (int(v) if isinstance(v, (np.integer,)) else v)) for v in rec)
                for rec in expected[cols].astype(object).itertuples(index=False, name=None)]
    assert_same_rows([tuple(pd.Timestamp(v).to_pydatetime() if k == 1 else v for k, v in enumerate(r))
                      for r in actual], exp_rows, rel=1e-9, abs_tol=1e-9)


def test_incremental_and_streamed_tables_equal_a_full_rebuild(spark):
    root = tables_dir("sf0.001")
    _, full = spark_rows(curated.curate_market_series_filled(spark, root))
    _, inc = spark_rows(curated.incremental_curate(spark, root))
    assert_same_rows(inc, full)
