"""Reporting jobs for the office.

A job is a function `(spark, data_dir)` that reads its input tables from `data_dir` and returns its
main result. Jobs that also write files take an `output_dir`. Each job is composed of transformations
that take and return DataFrames, so they can be reused with other data sources.
"""
