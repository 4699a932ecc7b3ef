"""Named jobs. Each takes ``(spark, tables_dir)``, reads the landed tables there and returns a DataFrame.

Jobs that write tables keep them under the session's shared checkpoint
folder (see :func:`tickweave.session.storage_root`) and return the table
read back, so the result does not recompute the plan.
"""
