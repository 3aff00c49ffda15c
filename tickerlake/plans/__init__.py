"""End-to-end jobs: each reads the market tables under a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables as ``<name>.parquet``; parameters default to the values the jobs are
usually run with and can be overridden by keyword.
"""
