"""Predefined queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Queries that write output use a new workspace under ``spark.checkpoint.dir``. To choose the output
location, call the underlying job in :mod:`matchframe.plans`.
"""
