"""Ingest paths on small made-up inputs: dirty pages and files, schema guard, halts, log and payload round trips."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tickweave import schemas as S
from tickweave.operators import quality as Q
from tickweave.plans import rates
from tickweave.sources.payloads import land_raw_payloads
from tickweave.sources.sinks import append_quality_events, read_quality_log

T0 = dt.datetime(2026, 5, 1, 3, 0)

# Made-up decision pages for the test: a flat table with markup noise, a page whose headers match no
# keyword, a two-column table whose headers both match, a maintenance page and a nested table.
FLAT = ("<html><nav><a>x</a></nav><table class='d'><thead><tr><th> Effective Date </th><th>Change</th>"
        "<th>Cash rate target %</th></tr></thead><tbody>"
        "<tr><td>6 May 2026</td><td>+0.25</td><td><strong>4.35</strong></td></tr>"
        "<tr><td>&nbsp;4 feb 2026 </td><td>-0.25</td><td>4.10*</td></tr>"
        "<tr><td>31/02/2026</td><td>0</td><td>4.00</td></tr>"
        "<tr><td>30/06/1969</td><td>x</td></tr>"
        "<tr><td colspan='3'>* provisional</td></tr></tbody></table></html>")
NO_KEYWORD = ("<table><tr><th>Announcement</th><th>Move</th><th>Level</th></tr>"
              "<tr><td>2026-01-15</td><td>+0.25</td><td>17.00 to 17.50</td></tr></table>")
TWO_COLUMNS = "<table><tr><th>Date</th><th>Target rate</th></tr><tr><td>6-May-2024</td><td>-0.25</td></tr></table>"
MAINTENANCE = "<html><body><h1>Scheduled maintenance</h1></body></html>"
NESTED = "<table><tr><td><table><tr><th>Date</th></tr><tr><td>6 May 2026</td></tr></table></td></tr></table>"


def _pages(spark, items):
    rows = [(i + 1, rid, f"https://example.test/{i}", T0 + dt.timedelta(days=i), html)
            for i, (rid, html) in enumerate(items)]
    return spark.createDataFrame(rows, S.RATE_PAGES)


def test_rate_pages_decisions_rejects_and_events(spark):
    pages = _pages(spark, [("A", FLAT), ("B", NO_KEYWORD), ("C", TWO_COLUMNS), ("D", MAINTENANCE), ("E", NESTED)])
    result = rates.ingest_rate_pages(pages)
    got = sorted(tuple(r) for r in result.decisions.collect())
    assert got == [("A", dt.date(2026, 2, 4), 4.10), ("A", dt.date(2026, 5, 6), 4.35),
                   ("B", dt.date(2026, 1, 15), 17.0), ("C", dt.date(2024, 5, 6), 0.25)]
    rejects = sorted((r.page_id, r.row_no) for r in result.rejects.collect())
    assert rejects == [(1, 3), (1, 4), (1, 5)]
    events = {(r.series_key, r.event_type, r.disposition) for r in result.events.collect()}
    assert ("4", S.EMPTY_RESPONSE, S.PIPELINE_HALTED) in events
    assert ("5", S.PARSE_ERROR, S.PIPELINE_HALTED) in events
    assert ("2", S.SCHEMA_CHANGE, S.SCHEMA_FALLBACK_APPLIED) in events
    assert ("1", S.NULL_VALUES, S.QUARANTINED) in events
    assert not any(k == "3" and t == S.SCHEMA_CHANGE for k, t, _ in events)


def test_later_page_wins_per_date(spark):
    newer = FLAT.replace("<strong>4.35</strong>", "4.50")
    pages = _pages(spark, [("A", FLAT), ("A", newer)])
    got = {r.date: r.rate for r in rates.decisions_from_pages(pages).collect()}
    assert got[dt.date(2026, 5, 6)] == 4.50


# Made-up statistical files for the test: CRLF with the marker, LF with 'Mnemonic', and an error page.
PREAMBLE = ["Title line", "Title,Series A,Series B", "Description,a,b", "Frequency,Monthly,Monthly",
            "Type,Original,Original", "Units,Per cent,Per cent", "", "", "Source,x,x", "Publication date,x,x"]


def _file(header, rows, eol):
    return "\ufeff" + eol.join(PREAMBLE + [header] + rows + ["", ""])


def test_stat_tables(spark):
    files = spark.createDataFrame([
        (1, "R", "u1", T0, _file("Series ID,RMCRT,OTHER", ["31/01/2026,4.10,1", "28/02/2026,,2", "", "31/03/2026"],
                                 "\r\n")),
        (2, "R", "u2", T0 + dt.timedelta(days=1), _file("Mnemonic,RMCRT", ["28/02/2026,n.a.", "30/04/2026,4.35",
                                                                          "bad,1.0"], "\n")),
        (3, "R", "u3", T0, "\ufeff<html><body><h1>404 Not Found</h1></body></html>"),
    ], S.STAT_FILES)
    result = rates.ingest_stat_tables(files)
    got = sorted(tuple(r) for r in result.observations.collect())
    assert got == [("R", dt.date(2026, 1, 31), 4.10), ("R", dt.date(2026, 2, 28), None),
                   ("R", dt.date(2026, 3, 31), None), ("R", dt.date(2026, 4, 30), 4.35)]
    events = {(r.series_key, r.event_type, r.disposition) for r in result.events.collect()}
    assert ("3", S.PARSE_ERROR, S.PIPELINE_HALTED) in events
    assert ("2", S.SCHEMA_CHANGE, S.SCHEMA_FALLBACK_APPLIED) in events
    assert ("R", S.NULL_VALUES, S.RETAINED_FOR_REVIEW) in events
    cells = rates.stat_cells(files).filter((F.col("file_id") == 1) & (F.col("line_no") == 12)).collect()
    assert sorted((c.code, c.value) for c in cells) == [("OTHER", 1.0), ("RMCRT", 4.10)]


def test_schema_guard_names_missing_columns_sorted(spark):
    events = Q.check_required_columns(spark, ["Close", "open", "high", "close"]).collect()
    assert [e.detail for e in events] == ["Missing expected columns: low, volume"]
    assert Q.check_required_columns(spark, S.REQUIRED_BAR_COLUMNS + ["extra"]).count() == 0


def _feed(spark, rows):
    return spark.createDataFrame(rows, S.FEED_BARS)


def _instruments(spark):
    return spark.createDataFrame([("X.SA", "X", "equity", "XSA", "Australia/Sydney", "AUD", "R",
                                   dt.date(2020, 1, 1), None),
                                  ("Y.SA", "Y", "equity", "XSA", "Australia/Sydney", "AUD", "R",
                                   dt.date(2020, 1, 1), None)], S.INSTRUMENTS)


def test_quality_log_appends_and_keeps_commas_and_quotes_in_csv(spark):
    folder = tempfile.mkdtemp(prefix="tickweave-log-") + "/log"
    ev = spark.createDataFrame([("S", "market_feed", S.NULL_VALUES, 'a, "quoted" detail: x', S.RETAINED_FOR_REVIEW)],
                               S.EVENT)
    for _ in range(2):
        append_quality_events(ev, folder, dt.datetime(2026, 6, 12, 2), fmt="csv")
    rows = read_quality_log(spark, folder, fmt="csv").collect()
    assert len(rows) == 2 and all(r.detail == 'a, "quoted" detail: x' for r in rows)
    assert rows[0].timestamp_utc == dt.datetime(2026, 6, 12, 2)


def test_raw_payloads_are_byte_exact(spark):
    pages = _pages(spark, [("A", FLAT)])
    files = spark.createDataFrame([(7, "R", "u", T0, _file("Series ID,RMCRT", ["31/01/2026,4.1"], "\r\n"))],
                                  S.STAT_FILES)
    got = {r.payload_id: (r.kind, bytes(r.body), r.length) for r in land_raw_payloads(pages, files).collect()}
    body = _file("Series ID,RMCRT", ["31/01/2026,4.1"], "\r\n").encode("utf-8")
    assert got[7] == ("file", body, len(body)) and body.startswith(b"\xef\xbb\xbf")
    assert got[1][1].decode("utf-8") == FLAT
