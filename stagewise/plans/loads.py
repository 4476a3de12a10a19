"""Load jobs: create, replace and append typed targets, and check the loads.

The load of one table reads its staged records by the catalog, types and
cuts them in one projection, creates the typed target, appends all rows in
write partitions sized by the row budget, reads the target back and
reconciles counts.  Targets default to Spark's own table store in a fresh
database under the cluster's shared checkpoint folder; a JDBC target works
the same way (:mod:`stagewise.sources.targets`).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import Catalog, TableSpec
from stagewise.functions.identifiers import check_identifier
from stagewise.operators.cells import catalog_tables_frame
from stagewise.operators.compare import same_bag
from stagewise.operators.conform import typed_columns, typed_rows
from stagewise.operators.partitioning import (
    BUDGET,
    exact_row_partitions,
    partition_by_rows,
    partition_sizes,
    row_budget_partitions,
    row_budget_partitions_col,
)
from stagewise.plans.parallel import map_concurrently
from stagewise.session import fresh_dir, fresh_name
from stagewise.sources.staged import read_catalog, read_staged_records, read_table, table_records
from stagewise.sources.staged_files import read_staged_folder, stage_table
from stagewise.sources.targets import BATCH_ROWS, TableStoreTarget

log = logging.getLogger(__name__)

#: Numbers the targets that one job writes.
COPY = "_copy"
REPORT_SCHEMA = "table_name string, source_rows bigint, target_rows bigint, matches boolean"


def fresh_target(spark: SparkSession, purpose: str = "targets") -> TableStoreTarget:
    """A table-store target database of its own under the shared folder."""
    target = TableStoreTarget(spark, fresh_name("stagewise"), fresh_dir(spark, purpose))
    target.ensure_database()
    return target


def source_row_count(staged: DataFrame, spec: TableSpec) -> int:
    """Typed rows of a table: its non-empty staged records.

    Counting needs no parsing, so Spark reads only two columns.
    """
    return table_records(staged, spec).count()


def create_and_load(
    target, spec: TableSpec, rows: DataFrame, source_rows: int | None = None, exact: bool = False
) -> None:
    """Create the typed target (failing if it exists) and append all rows in write
    partitions of about ``BUDGET`` rows, or, with ``exact``, of never more."""
    target.create(spec)
    if exact:
        parted, _ = exact_row_partitions(rows)
    else:
        parted = rows.repartition(row_budget_partitions(rows.count() if source_rows is None else source_rows))
    target.append(spec.name, parted, BATCH_ROWS)


def replace_load(
    target, spec: TableSpec, rows: DataFrame, source_rows: int | None = None, exact: bool = False
) -> None:
    """Drop any existing target, recreate it and load all rows."""
    target.drop(spec.name)
    create_and_load(target, spec, rows, source_rows, exact)


@dataclass
class LoadReport:
    table_name: str
    source_rows: int | None
    target_rows: int | None
    error: str | None = None

    @property
    def matches(self) -> bool:
        return self.source_rows is not None and self.target_rows is not None and self.source_rows == self.target_rows


class CountMismatch(RuntimeError):
    """Source and target row counts differ after a load."""


def load_table(
    spark: SparkSession,
    catalog: Catalog,
    staged: DataFrame | None,
    table_arg: str,
    target,
    replace: bool = False,
    preview_rows: int = 10,
    exact: bool = False,
) -> LoadReport:
    """The whole load job for one table-name argument.

    Records come from ``staged``, or, when that is None, from the CSV files in
    the folder that the catalog names for the table, large ones read by many tasks.
    With ``exact`` no write partition exceeds the row budget.

    Validates the argument, resolves it in the catalog (case ignored),
    creates (or replaces) the target, appends typed rows, reads the target
    back, logs a short preview and raises :class:`CountMismatch` when the
    counts differ.
    """
    check_identifier(table_arg)
    spec = catalog.resolve(table_arg)
    if spec is None:
        raise KeyError(f"table {table_arg!r} is not in the catalog")
    if staged is None:
        rows = read_staged_folder(spark, spec, split_files=True).select(*typed_columns(spec))
        n = rows.count()
    else:
        rows = typed_rows(staged, spec)
        n = source_row_count(staged, spec)
    (replace_load if replace else create_and_load)(target, spec, rows, n, exact)
    back = target.read(spec.name)
    for r in back.limit(preview_rows).collect():
        log.info("%s: %s", spec.name, r)
    m = back.count()
    report = LoadReport(spec.name, n, m)
    if not report.matches:
        raise CountMismatch(f"{spec.name}: {n} source rows, {m} target rows")
    return report


def load_copies(
    spark: SparkSession,
    catalog: Catalog,
    staged: DataFrame,
    table_arg: str,
    targets: list[TableStoreTarget],
    preview_rows: int = 10,
) -> list[LoadReport]:
    """The whole load job for one table-name argument into each of several targets.

    Does for every target what :func:`load_table` does, but the staged records are
    read and typed once, one job writes all targets, and one counts what they hold.
    A target whose count differs from the source's has an error in its report.
    """
    check_identifier(table_arg)
    spec = catalog.resolve(table_arg)
    if spec is None:
        raise KeyError(f"table {table_arg!r} is not in the catalog")
    n, root = source_row_count(staged, spec), fresh_dir(spark, "target-copies")
    rows = partition_by_rows(typed_rows(staged, spec), n).select(F.struct("*").alias("row"))
    copies = rows.select("row.*", F.explode(F.sequence(F.lit(0), F.lit(len(targets) - 1))).alias(COPY))
    copies.write.option("maxRecordsPerFile", BATCH_ROWS).partitionBy(COPY).parquet(root)
    for i, target in enumerate(targets):
        target.create(spec, f"{root}/{COPY}={i}")
        for r in target.read(spec.name).limit(preview_rows).collect():
            log.info("%s.%s: %s", target.database, spec.name, r)
    # A table without rows has no files to read.
    held = spark.read.schema(copies.schema).parquet(root).groupBy(COPY).count().collect() if n else []
    counts = {r[COPY]: r["count"] for r in held}
    reports = [LoadReport(spec.name, n, counts.get(i, 0)) for i in range(len(targets))]
    for r in reports:
        if not r.matches:
            r.error = f"{CountMismatch.__name__}: {spec.name}: {n} source rows, {r.target_rows} target rows"
    return reports


def _reports_frame(spark: SparkSession, reports: list[LoadReport], with_error: bool = False) -> DataFrame:
    if with_error:
        return spark.createDataFrame(
            [(r.table_name, r.source_rows, r.target_rows, r.matches, r.error) for r in reports],
            REPORT_SCHEMA + ", error string",
        )
    return spark.createDataFrame(
        [(r.table_name, r.source_rows, r.target_rows, r.matches) for r in reports], REPORT_SCHEMA
    )


# --- jobs over a folder of tables ------------------------------------------


def create_and_load_job(spark: SparkSession, data_dir: str, table: str = "depots") -> DataFrame:
    """Create a new typed target of one table, load it, return its rows."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    spec = catalog[table]
    target = fresh_target(spark)
    create_and_load(target, spec, typed_rows(staged, spec), source_row_count(staged, spec))
    return target.read(spec.name)


def replace_load_job(spark: SparkSession, data_dir: str, table: str = "vehicles") -> DataFrame:
    """Drop, recreate and load one table's target; return its rows."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    spec = catalog[table]
    target = fresh_target(spark)
    replace_load(target, spec, typed_rows(staged, spec), source_row_count(staged, spec))
    return target.read(spec.name)


def append_load_job(spark: SparkSession, data_dir: str, table: str = "parts_stock", times: int = 2) -> DataFrame:
    """Append one table's typed rows ``times`` times to an existing empty
    target, in insert batches of at most 9,900 rows; return its rows."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    spec = catalog[table]
    target = fresh_target(spark)
    target.create(spec)
    rows = typed_rows(staged, spec)
    n = source_row_count(staged, spec)
    for _ in range(times):
        target.append(spec.name, rows.repartition(row_budget_partitions(n)), BATCH_ROWS)
    return target.read(spec.name)


def read_target_job(spark: SparkSession, data_dir: str, table: str = "sensor_batches") -> DataFrame:
    """Load one table into a new target and read it back in full."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    spec = catalog[table]
    target = fresh_target(spark)
    create_and_load(target, spec, typed_rows(staged, spec), source_row_count(staged, spec))
    return target.read(spec.name, split_column=spec.key_column.name)


def partition_by_row_budget_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and budgeted write partitions of every catalog table.

    The typed rows of each table are also spread evenly over that many
    partitions, one file each, in ``<out_dir>/<table_name>``.
    """
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    root = out_dir or fresh_dir(spark, "row-budget")

    def spread(spec: TableSpec) -> None:
        rows = partition_by_rows(typed_rows(staged, spec), source_row_count(staged, spec))
        rows.write.parquet(f"{root}/{spec.name}")

    map_concurrently(spread, catalog)
    tables = catalog_tables_frame(spark, catalog)
    counts = (
        staged.filter(F.col("record") != "")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    out = F.broadcast(tables).join(counts, "location", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    return out.select("table_name", "rows", row_budget_partitions_col(F.col("rows")).alias("partitions"))


def exact_row_budget_job(spark: SparkSession, data_dir: str, budget: int = BUDGET) -> DataFrame:
    """Split each table's typed rows into partitions of at most ``budget``
    rows and report the largest partition actually produced."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)

    def split(spec: TableSpec):
        parted, parts = exact_row_partitions(typed_rows(staged, spec), budget)
        sizes = partition_sizes(parted).agg(F.sum("rows").alias("n"), F.max("rows").alias("m")).first()
        return (spec.name, int(sizes["n"] or 0), parts, int(sizes["m"] or 0))

    out = map_concurrently(split, catalog)
    return spark.createDataFrame(
        out, "table_name string, rows bigint, partitions int, max_partition_rows bigint"
    )


def preview_loaded_rows_job(spark: SparkSession, data_dir: str, table: str = "work_orders", n: int = 10) -> DataFrame:
    """A repeatable sample: the first ``n`` typed rows in key order."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    spec = catalog[table]
    key = spec.key_column.name
    first = [key, "commit_ts"] if spec.commit_column else [key]
    order = first + [c.name for c in spec.data_columns if c.name not in first]
    rows = typed_rows(staged, spec).select(*order)
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def reconcile_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table into a fresh target and compare row counts."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    target = fresh_target(spark)

    def load(spec: TableSpec) -> LoadReport:
        n = source_row_count(staged, spec)
        create_and_load(target, spec, typed_rows(staged, spec), n)
        return LoadReport(spec.name, n, target.count(spec.name))

    return _reports_frame(spark, map_concurrently(load, catalog))


def table_load_job(spark: SparkSession, data_dir: str, table_arg: str = "work_orders") -> DataFrame:
    """The load job for one table-name argument; one report row."""
    check_identifier(table_arg)
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    report = load_table(spark, catalog, staged, table_arg, fresh_target(spark))
    return _reports_frame(spark, [report])


def short_error(error: Exception) -> str:
    """The error's class and the first line of its message."""
    return f"{type(error).__name__}: {(str(error).splitlines() or [''])[0]}"


def all_tables_load(spark: SparkSession, catalog: Catalog, staged: DataFrame, target) -> DataFrame:
    """Run the load job for every catalog table; a failure stops no other.

    One row per table: counts, whether they match, and the error, if any.
    """

    def load(spec: TableSpec) -> LoadReport:
        taken = target.exists(spec.name)
        try:
            return load_table(spark, catalog, staged, spec.name, target)
        except Exception as e:  # one table's failure is reported, not raised
            n = None
            try:
                n = source_row_count(staged, spec)
            except Exception:
                pass
            # A table that was there before is not this load's result.
            loaded = not taken and target.exists(spec.name)
            return LoadReport(spec.name, n, target.count(spec.name) if loaded else None, short_error(e))

    return _reports_frame(spark, map_concurrently(load, catalog), with_error=True)


def all_tables_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load job for every catalog table into fresh targets."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    return all_tables_load(spark, catalog, staged, fresh_target(spark))


def load_with_retries(
    spark: SparkSession, catalog: Catalog, staged: DataFrame, table_arg: str, target, attempts: int = 3
) -> DataFrame:
    """Load a table until source and target counts agree; one row per attempt.

    Any failed attempt is followed by another on a fresh target.  A target that
    exists before the first attempt is never dropped: the job fails at once.
    """
    check_identifier(table_arg)
    if target.exists(table_arg):
        raise ValueError(f"target {table_arg!r} exists already")
    spec = catalog.resolve(table_arg)
    if spec is None:
        raise KeyError(f"table {table_arg!r} is not in the catalog")
    out = []
    for attempt in range(1, attempts + 1):
        try:
            r = load_table(spark, catalog, staged, table_arg, target, replace=attempt > 1)
            out.append((r.table_name, attempt, r.source_rows, r.target_rows, True, None))
            break
        except Exception as e:  # reported, and tried again
            rows = target.count(spec.name) if target.exists(spec.name) else None
            out.append((spec.name, attempt, source_row_count(staged, spec), rows, False, short_error(e)))
    return spark.createDataFrame(
        out, "table_name string, attempt int, source_rows bigint, target_rows bigint, matches boolean, error string"
    )


def load_with_retries_job(spark: SparkSession, data_dir: str, table_arg: str = "work_orders") -> DataFrame:
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    return load_with_retries(spark, catalog, staged, table_arg, fresh_target(spark))


# --- archive, export and round trip -----------------------------------------


def typed_archive_export(staged: DataFrame, catalog: Catalog, root: str) -> DataFrame:
    """Write every table's typed rows under ``root`` partitioned by table and
    commit date, replacing what an earlier run wrote; return counts read back.

    Each table has its own schema, so each writes its own ``table_name=``
    folder; a rerun overwrites that folder.
    """
    spark = staged.sparkSession
    root = root.rstrip("/")

    def write(spec: TableSpec) -> None:
        rows = typed_rows(staged, spec)
        commit = F.to_date(F.col("commit_ts")) if spec.commit_column else F.lit(None).cast("date")
        # Gathers each date's rows into few files; a date too big for one task is split.
        dated = rows.withColumn("commit_date", commit).hint("rebalance", "commit_date")
        dated.write.mode("overwrite").partitionBy("commit_date").parquet(f"{root}/table_name={spec.name}")

    map_concurrently(write, catalog)
    back = spark.read.option("basePath", root).parquet(*[f"{root}/table_name={t.name}" for t in catalog])
    return back.groupBy("table_name", F.col("commit_date").cast("date").alias("commit_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def typed_archive_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    return typed_archive_export(staged, catalog, fresh_dir(spark, "archive"))


def stage_table_export_job(spark: SparkSession, data_dir: str, table: str = "load_runs") -> DataFrame:
    """Stage a typed table as CSV with a catalog entry and read it back."""
    df = read_table(spark, data_dir, table)
    spec = stage_table(df, table, fresh_dir(spark, "export") + "/" + table)
    parsed = read_staged_folder(spark, spec)
    return parsed.select(F.col("_c0").alias("op"), *typed_columns(spec, max_chars=None))


def _bag_key(df: DataFrame) -> DataFrame:
    """Normalize values for bag comparison: empty strings as NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def roundtrip_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every typed table again, read it back, and compare the bags."""
    catalog, staged = read_catalog(spark, data_dir), read_staged_records(spark, data_dir)
    base = fresh_dir(spark, "roundtrip")

    def check(spec: TableSpec):
        typed = typed_rows(staged, spec)
        written = stage_table(typed, spec.name, f"{base}/{spec.name}")
        back_spec = TableSpec(spec.name, written.location, (written.columns[0],) + tuple(
            type(c)(c.name, i + 1, c.catalog_type) for i, c in enumerate(spec.data_columns)
        ))
        back = read_staged_folder(spark, back_spec).select(*typed_columns(back_spec))
        n, same = same_bag(_bag_key(typed), _bag_key(back))
        return (spec.name, n, same)

    out = map_concurrently(check, catalog)
    return spark.createDataFrame(out, "table_name string, rows bigint, same boolean")
