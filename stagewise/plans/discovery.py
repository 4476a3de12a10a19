"""Jobs that find out about staged tables what their catalog does not say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import constraints, dates
from stagewise.plans.parallel import map_concurrently
from stagewise.sources.staged import read_catalog, read_staged_records


def key_discovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of columns that tells a table's fully loaded rows apart."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    found = map_concurrently(lambda spec: constraints.discovered_keys(staged, spec), catalog)
    return spark.createDataFrame(
        [row for rows in found for row in rows], "table_name string, col_names string, size int, has_nulls boolean"
    )


def reference_discovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of all tables that refer to some table's key."""
    return constraints.references(read_staged_records(spark, data_dir), read_catalog(spark, data_dir))


def failed_date_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every date or time lost in casts means, by its column's habit."""
    return dates.recovered_dates(read_staged_records(spark, data_dir), read_catalog(spark, data_dir))
