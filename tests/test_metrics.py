"""Window metrics, monthly grid, as-of alignment and report rules on hand-made series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickweave.operators import report as R
from tickweave.operators.windows import with_rolling_metrics
from tickweave.plans import curate
from tickweave.plans.rates import monthly_changes

# First ten closes of a real index series and the expected metrics on rows 8-10.
ANCHOR_CLOSES = [8901.2001953125, 8940.2998046875, 8851.0, 8599.0, 8692.599609375,
                 8743.5, 8629.0, 8617.099609375, 8583.400390625, 8614.2998046875]


def _series(spark, closes, start=dt.date(2026, 1, 1)):
    rows = [("S", start + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "series_id string, date date, close double")


def _metrics(spark, closes):
    out = with_rolling_metrics(_series(spark, closes)).orderBy("date").collect()
    return [r.rolling_avg_20d for r in out], [r.volatility_14d_ann for r in out]


def test_anchor_values(spark):
    mean, vol = _metrics(spark, ANCHOR_CLOSES)
    assert mean[:9] == [None] * 9 and vol[:7] == [None] * 7
    assert mean[9] == pytest.approx(8717.13994140625, rel=1e-12)
    assert vol[7] == pytest.approx(0.2179446913896722, rel=1e-12)
    assert vol[8] == pytest.approx(0.20181753578761708, rel=1e-12)
    assert vol[9] == pytest.approx(0.19363201175703929, rel=1e-12)


def test_null_close_nulls_two_returns_and_delays_metrics(spark):
    closes = [float(i) for i in range(1, 13)]
    closes[2] = None
    mean, vol = _metrics(spark, closes)
    assert mean[9] is None and mean[10] == pytest.approx(6.3)
    assert vol[8] is None and vol[9] == pytest.approx(3.304622, rel=1e-6)


def test_constant_close(spark):
    mean, vol = _metrics(spark, [100.0] * 12)
    assert vol[6] is None and vol[7] == 0.0
    assert mean[8] is None and mean[9] == 100.0


DECISIONS = [("R", dt.date(2026, 1, 15), 3.60), ("R", dt.date(2026, 2, 4), 3.85),
             ("R", dt.date(2026, 3, 18), 4.10), ("R", dt.date(2026, 5, 6), 4.35)]
DAYS = [dt.date(2026, 1, 14), dt.date(2026, 1, 15), dt.date(2026, 2, 27), dt.date(2026, 3, 2),
        dt.date(2026, 3, 31), dt.date(2026, 4, 30), dt.date(2026, 6, 1)]
EXPECTED_RATE = [None, 3.60, 3.85, 3.85, 4.10, 4.10, 4.35]
EXPECTED_CHANGE = [None, None, None, 25.0, 25.0, None, None]
EXPECTED_FILLED = [None, None, None, 25.0, 25.0, 0.0, 25.0]


@pytest.mark.parametrize("fill_gaps, expected_change", [(False, EXPECTED_CHANGE), (True, EXPECTED_FILLED)])
def test_asof_rate_and_monthly_change(spark, fill_gaps, expected_change):
    dec = spark.createDataFrame(DECISIONS, "rate_id string, date date, rate double")
    cal = spark.createDataFrame([("R", d) for d in DAYS], "rate_id string, date date")
    monthly = monthly_changes(dec, fill_gaps=fill_gaps, extend_to=F.lit(DAYS[-1]) if fill_gaps else None)
    got = curate.aligned_rates(cal, dec, monthly).orderBy("date").collect()
    assert [r.rate for r in got] == EXPECTED_RATE
    assert [r.rate_mom_change_bps for r in got] == expected_change


def test_asof_carries_a_matched_null_rather_than_an_older_value(spark):
    monthly = spark.createDataFrame([("R", dt.date(2026, 1, 31), 10.0), ("R", dt.date(2026, 2, 28), None)],
                                    "rate_id string, month_end date, change_bps double")
    cal = spark.createDataFrame([("R", dt.date(2026, 3, 3))], "rate_id string, date date")
    assert curate.align_monthly(cal, monthly).collect()[0].change_bps is None


@pytest.mark.parametrize("changes, expected", [([-25.0, None], ("Cut", "Cut 25bps")), ([50.0, 10.0], None),
                                               ([None], None)])
def test_material_rate_move(spark, changes, expected):
    rows = [("S", dt.date(2026, 1, 1) + dt.timedelta(days=i), 4.0, c) for i, c in enumerate(changes)]
    df = spark.createDataFrame(rows, "series_id string, date date, rate double, rate_mom_change_bps double")
    got = R.material_rate_move(R.last_non_null_change(df)).collect()
    assert (None if not got else (got[0].move, got[0].text)) == expected


def test_trailing_days_bound_is_inclusive(spark):
    days = [dt.date(2026, 3, 12), dt.date(2026, 3, 13), dt.date(2026, 6, 11)]
    df = spark.createDataFrame([("S", d) for d in days], "series_id string, date date")
    assert [r.date for r in R.trailing_days(df).orderBy("date").collect()] == days[1:]
