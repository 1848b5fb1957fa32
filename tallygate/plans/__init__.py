"""Batch jobs, organized into one package per domain.

In each package, ``queries`` contains the entry points that take a SparkSession and a data directory, ``sql``
defines their expected results in DuckDB SQL for the tests, and the other modules transform DataFrames.
"""
