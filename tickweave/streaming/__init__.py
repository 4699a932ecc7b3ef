"""Structured Streaming versions of the maintained tables.

Every query keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into a keyed table whose merge is idempotent, so a stop,
a restart or a replayed micro-batch never loses or double-counts rows.
"""
