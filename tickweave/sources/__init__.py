"""Readers and writers: landed tables, HTML decision tables, preamble files, keyed tables, sinks."""
