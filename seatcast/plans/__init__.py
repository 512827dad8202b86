"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new shared scratch directory.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
