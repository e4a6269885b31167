"""Whole jobs: each reads the tables under a folder and returns its result DataFrame.

Every function takes ``(spark, base)`` where ``base`` is the folder holding the
input tables (one ``<name>.parquet`` each), plus job parameters with defaults.
"""
