"""Composed flows: ingest, curate, report, daily refresh, incremental refresh and audits."""
