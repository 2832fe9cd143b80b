"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` are predefined queries over a directory of Parquet tables. Those that
modify tables write to a new store in the shared scratch space and never modify ``data_dir``.
"""
