"""Incremental loads of staged deliveries, exactly once across restarts.

A delivery is one landing of a file: (location, file_name, staged_at), a
missing staging time counting as one value.  Each run finds the deliveries
not yet in the ledger, appends their typed rows to each table's target and
then records them in the ledger.

Target rows are written partitioned by delivery with dynamic partition
overwrite.  If a run stops after writing rows but before updating the
ledger, the next run loads the same deliveries again and overwrites their
partitions instead of adding copies, so the final target never depends on
where runs stopped.  A record counts once per (location, file_name,
record_no, staged_at); a later redelivery of a file is a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.catalog import Catalog
from stagewise.operators.conform import typed_columns
from stagewise.plans.parallel import map_concurrently
from stagewise.session import fresh_dir
from stagewise.sources import fs
from stagewise.sources.staged import parse_fields, read_catalog, read_staged_records, read_table

DELIVERY = ["location", "file_name", "staged_at"]


def delivery_id(file_name, staged_at):
    """Readable partition value naming one delivery of a file."""
    stamp = F.coalesce(F.date_format(staged_at, "yyyyMMddHHmmssSSSSSS"), F.lit("unstaged"))
    return F.concat_ws("@", file_name, stamp)


def _null_safe_on(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in DELIVERY]


def loaded_deliveries(spark: SparkSession, state_root: str) -> DataFrame | None:
    path = f"{state_root}/ledger"
    if not fs.exists(spark, path):
        return None
    return spark.read.parquet(path)


def pending_deliveries(staged: DataFrame, catalog: Catalog, state_root: str, as_of=None) -> DataFrame:
    """Deliveries staged so far (up to ``as_of``) that the ledger lacks.

    The result is checkpointed so the same set is written and recorded.
    """
    spark = staged.sparkSession
    known = staged.filter(F.col("location").isin([t.location for t in catalog]))
    if as_of is not None:
        known = known.filter(F.col("staged_at") <= F.lit(as_of))
    deliveries = known.select(*DELIVERY).distinct()
    ledger = loaded_deliveries(spark, state_root)
    if ledger is not None:
        deliveries = deliveries.join(ledger, _null_safe_on(deliveries, ledger), "left_anti")
    return deliveries.checkpoint()


def write_deliveries(staged: DataFrame, catalog: Catalog, state_root: str, pending: DataFrame, workers: int = 8) -> None:
    """Write the typed rows of the pending deliveries into each table's
    target, replacing those deliveries' partitions if already there."""

    def load(spec) -> None:
        rows = staged.filter((F.col("location") == spec.location) & (F.col("record") != ""))
        mine = pending.filter(F.col("location") == spec.location)
        rows = rows.alias("r").join(mine.alias("p"), _null_safe_on(rows.alias("r"), mine.alias("p")), "left_semi")
        rows = rows.dropDuplicates(["location", "file_name", "record_no", "staged_at"])
        typed = rows.select(
            delivery_id(F.col("file_name"), F.col("staged_at")).alias("_delivery"),
            parse_fields(F.col("record"), spec.width).alias("f"),
        ).select("_delivery", "f.*").select("_delivery", *typed_columns(spec))
        # One file per delivery instead of one per task and delivery; a delivery too
        # big for one task is split.
        (
            typed.hint("rebalance", "_delivery")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_delivery")
            .parquet(f"{state_root}/targets/{spec.name}")
        )

    map_concurrently(load, catalog, workers)


def record_loaded(pending: DataFrame, state_root: str, run_id: int) -> None:
    """Add the deliveries to the ledger."""
    pending.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{state_root}/ledger")


def incremental_load(
    staged: DataFrame, catalog: Catalog, state_root: str, run_id: int, as_of=None, workers: int = 8
) -> int:
    """Load every delivery staged so far (up to ``as_of`` when given) that
    the ledger does not list.  Returns the number of deliveries loaded."""
    pending = pending_deliveries(staged, catalog, state_root, as_of)
    n = pending.count()
    if n:
        write_deliveries(staged, catalog, state_root, pending, workers)
        record_loaded(pending, state_root, run_id)
    return n


def incremental_report(spark: SparkSession, catalog: Catalog, state_root: str) -> DataFrame:
    """Deliveries in the ledger and target rows, per catalog table."""
    from functools import reduce

    from stagewise.operators.cells import catalog_tables_frame

    tables = F.broadcast(catalog_tables_frame(spark, catalog).select("table_name", "location"))
    ledger = loaded_deliveries(spark, state_root)
    if ledger is None:
        deliveries = spark.createDataFrame([], "location string, deliveries bigint")
    else:
        deliveries = ledger.groupBy("location").agg(F.count(F.lit(1)).alias("deliveries"))
    parts = [
        spark.read.parquet(f"{state_root}/targets/{t.name}").select(F.lit(t.name).alias("table_name"))
        for t in catalog
        if fs.exists(spark, f"{state_root}/targets/{t.name}")
    ]
    if parts:
        rows = reduce(lambda a, b: a.unionByName(b), parts).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    else:
        rows = spark.createDataFrame([], "table_name string, rows bigint")
    return (
        tables.join(deliveries, "location", "left")
        .join(rows, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def incremental_file_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries in two runs, as they land, then report the targets.

    The first run sees what had landed by the median staging time; the
    second picks up the rest, including deliveries without a staging time.
    """
    catalog = read_catalog(spark, data_dir)
    staged = read_staged_records(spark, data_dir)
    root = fresh_dir(spark, "incremental")
    cut = staged.agg(F.percentile_approx("staged_at", 0.5)).first()[0]
    incremental_load(staged, catalog, root, run_id=1, as_of=cut)
    incremental_load(staged, catalog, root, run_id=2)
    return incremental_report(spark, catalog, root)
