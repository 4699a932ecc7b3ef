"""Relational building blocks over DataFrames, keyed by series."""
