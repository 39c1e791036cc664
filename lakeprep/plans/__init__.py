"""Whole jobs: each reads the lake's tables from a folder and composes operators.

Every public job takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame.
"""
