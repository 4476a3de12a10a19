"""Spark-native bulk table migration and staging analytics.

The library reads a catalog of staged source tables and the CSV records a
replication service delivered for them, types the records by the catalog,
loads them into typed target tables and answers operational questions about
the staging area, the replication tasks and the load runs.  Every operator is
a function from DataFrames to a DataFrame built from Spark's own expressions.
"""

__all__ = ["catalog", "functions", "operators", "sources", "plans", "streaming", "jobs"]
