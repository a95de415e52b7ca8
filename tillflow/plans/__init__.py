"""Batch jobs and reports, one module per domain.

A module has up to three layers. Transformations take and return DataFrames. Jobs take paths and
settings, and write their results. Reports take ``(spark, data_dir)`` and run a transformation or
job on the tables in a data folder. Each ``*_sql`` module implements the corresponding reports in
DuckDB SQL, as a reference for the tests.
"""
