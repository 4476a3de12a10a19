"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stagewise.session import fresh_dir


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, stored once as Parquet and read back.

    Later passes read the stored columns they need instead of computing them
    again, and a lost executor costs no more than its own tasks.
    """
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
