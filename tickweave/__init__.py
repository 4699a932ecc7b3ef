"""tickweave: market time-series curation on Apache Spark.

The package turns landed vendor price bars, scraped policy-rate pages and
downloaded statistical tables into validated, deduplicated DataFrames; it
computes rolling means, annualised volatility and month-on-month policy-rate
changes; aligns sparse rate decisions to trading days with backward as-of
joins; and builds report tables with a red/amber/green status.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
transformation built from Spark's own expressions and keyed by series, so a
single job covers one instrument or many thousands.

Sub-packages:

``functions``  scalar Column expressions (dates, numbers, HTML text, status, formatting)
``sources``    readers and writers (landed tables, HTML tables, preamble files, keyed tables)
``operators``  relational building blocks (dedup, windows, resampling, as-of joins, checks, reports)
``plans``      composed flows (ingest, curate, report, daily refresh, incremental refresh)
``streaming``  Structured Streaming versions of the maintained tables
``jobs``       one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
