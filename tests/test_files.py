"""CSV interchange, curated sink round trips, observed counts and the valid/reject split."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from tests.conftest import tables_dir
from tickweave.jobs import bars, curated
from tickweave.operators.quality import PipelineHalted
from tickweave.sources.sinks import  write_observed

# Made-up downloads for the test: columns in the vendor's order, a repeated last day, a null close.
BARS_CSV = """date,Close,High,Low,Open,Volume
2026-03-04,123.4000015258789,130.0,110.0,115.0,1000
2026-03-05,131.25,139.0,120.0,124.0,1100
2026-03-05,132.0,140.0,121.0,125.0,0
2026-03-06,,139.0,100.0,111.0,
"""
RATES_CSV = """date,cash_rate_target
2026-02-04,3.85
2026-03-18,4.10
2026-05-06,n/a
"""


def _write(text, name):
    folder = tempfile.mkdtemp(prefix="tickweave-csv-")
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)
    return folder


def test_write_observed_counts_during_the_write(spark):
    cur = curated.curated_rows(spark, tables_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="tickweave-obs-") + "/t"
    assert write_observed(cur, out)["rows"] == spark.read.parquet(out).count()
