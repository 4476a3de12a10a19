"""Staging-area reports: folders, files, deliveries, lateness and order.

All reports read ``staged_records`` directly.  Per-file and per-folder
figures are aggregates with map-side partial aggregation, so the hot file
that holds a tenth of all records is reduced in parallel like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.catalog import Catalog
from stagewise.functions.plan import filter_computed
from stagewise.functions.times import micros_between, start_of_hour
from stagewise.operators.changes import change_rows
from stagewise.sources.staged import field_count

HOUR_MICROS = 3_600_000_000


def staging_inventory(staged: DataFrame, tables: DataFrame) -> DataFrame:
    """Per folder: files, deliveries, records, blank records, size, arrival."""
    per_loc = staged.groupBy("location").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(F.struct("file_name", "staged_at")).alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("record") == "", 1)).alias("blank"),
        F.sum(F.length("record")).cast("bigint").alias("chars"),
        F.min("staged_at").alias("first_staged"),
        F.max("staged_at").alias("last_staged"),
    )
    names = F.broadcast(tables.select("location", "table_name"))
    return per_loc.join(names, "location", "left").select(
        "location", "table_name", "files", "deliveries", "records", "blank", "chars", "first_staged", "last_staged"
    )


def file_skew_report(staged: DataFrame, tables: DataFrame) -> DataFrame:
    """Each table's largest staged file and its share of the table's rows."""
    names = F.broadcast(tables.select("location", "table_name"))
    per_file = staged.join(names, "location").groupBy("table_name", "file_name").agg(
        F.count(F.lit(1)).alias("records")
    )
    # Smallest (-records, file_name) is the largest file, ties to the smaller name.
    return per_file.groupBy("table_name").agg(
        F.min(F.struct((-F.col("records")).alias("neg"), F.col("file_name"), F.col("records"))).alias("top"),
        F.sum("records").alias("total"),
    ).select(
        "table_name",
        F.col("top.file_name").alias("file_name"),
        F.col("top.records").alias("records"),
        (F.col("top.records") / F.col("total")).cast("double").alias("share"),
    )


def redelivered_files(staged: DataFrame) -> DataFrame:
    """Files with a record number in more than one row, and whether copies agree.

    Texts are compared by 128 bits of hashes, so they are not shuffled themselves.
    """
    hashes = F.xxhash64("record"), F.xxhash64(F.lit(1), "record")
    per_record = staged.groupBy("location", "file_name", "record_no").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.min(hashes[0]) == F.max(hashes[0])) & (F.min(hashes[1]) == F.max(hashes[1]))).alias("same"),
    )
    per_file_records = per_record.groupBy("location", "file_name").agg(
        F.max("n").alias("max_n"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.min("same").alias("same_content"),
    ).filter(F.col("max_n") > 1)
    per_file = staged.groupBy("location", "file_name").agg(
        F.count_distinct(F.struct("staged_at")).alias("deliveries"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_file_records.join(per_file, ["location", "file_name"]).select(
        "location", "file_name", "deliveries", "rows",
        F.col("distinct_records").cast("bigint").alias("distinct_records"),
        "same_content",
    )


def record_width_audit(staged: DataFrame, tables: DataFrame) -> DataFrame:
    """Non-empty records whose field count differs from the catalog width."""
    cat = F.broadcast(tables.select("location", "table_name", F.col("width").alias("expected")))
    rows = staged.filter(F.col("record") != "").join(cat, "location")
    counted = rows.select(
        "table_name", "location", "file_name", "record_no", "staged_at",
        field_count(F.col("record")).alias("fields"),
        F.col("expected").cast("int").alias("expected"),
    )
    return filter_computed(counted, F.col("fields") != F.col("expected"))


def record_gap_report(staged: DataFrame, tables: DataFrame) -> DataFrame:
    """Deliveries whose record numbers skip values, a sign of lost records.

    Record numbers are 1-based positions in their file; a delivery whose
    highest number exceeds its count of distinct numbers is missing the
    difference.
    """
    per_delivery = staged.groupBy("location", "file_name", "staged_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_no").alias("_distinct"),
        F.max("record_no").alias("last_record_no"),
    )
    names = F.broadcast(tables.select("location", "table_name"))
    return (
        per_delivery.withColumn("missing", F.col("last_record_no") - F.col("_distinct"))
        .filter(F.col("missing") > 0)
        .join(names, "location", "left")
        .select("table_name", "location", "file_name", "staged_at", "records", "last_record_no", "missing")
    )


def marked_changes(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Change rows (see :func:`change_rows`) of marked tables only."""
    return change_rows(staged, Catalog({t.name: t for t in catalog.marked()}))


def change_volume_by_hour(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Inserts, updates and deletes per table and commit hour.

    Each (location, file_name, record_no) counts once, as first delivered.
    """
    first = F.min(F.struct("staged_at", "commit_ts", "op")).alias("first")
    ch = marked_changes(staged, catalog).groupBy("table_name", "location", "file_name", "record_no").agg(first)
    ch = ch.select("table_name", "first.*").filter(F.col("commit_ts").isNotNull())
    return ch.groupBy("table_name", start_of_hour(F.col("commit_ts")).alias("hour")).agg(
        F.count(F.when(F.col("op") == "I", 1)).alias("inserts"),
        F.count(F.when(F.col("op") == "U", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "D", 1)).alias("deletes"),
    )


def lagged_changes(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Marked-table records with a staging time and a valid commit time,
    with ``lag_us``, the staging delay in microseconds."""
    ch = filter_computed(marked_changes(staged, catalog), F.col("staged_at").isNotNull() & F.col("commit_ts").isNotNull())
    return ch.withColumn("lag_us", micros_between(F.col("commit_ts"), F.col("staged_at")))


def late_change_report(staged: DataFrame, catalog: Catalog, tables: DataFrame) -> DataFrame:
    """Records, late records (lag over one hour) and the longest lag per table."""
    lag = lagged_changes(staged, catalog)
    per_table = lag.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag_us") > HOUR_MICROS, 1)).alias("late"),
        F.max("lag_us").alias("max_lag_us"),
    )
    marked = F.broadcast(tables.filter("has_marker").select("table_name"))
    return marked.join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def commit_latency_quantiles(staged: DataFrame, catalog: Catalog, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of staging delay in seconds per table.

    ``percentile_approx`` keeps a bounded sketch per table; its rank error
    is at most 1/accuracy of the count.
    """
    lag = lagged_changes(staged, catalog).select("table_name", (F.col("lag_us") / F.lit(1_000_000.0)).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lag.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "table_name", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def change_order_audit(staged: DataFrame, catalog: Catalog, chunk_rows: int = 100_000) -> DataFrame:
    """Deliveries whose records are not in commit order.

    An inversion is a record whose commit time is earlier than the greatest
    commit time of the records before it in the same delivery.  The running
    maximum is split so that one huge file does not become one task: records
    are cut into chunks of ``chunk_rows`` record numbers, each chunk's
    running maximum is computed on its own, and the maximum of all earlier
    chunks (a small per-chunk table) is added on.
    """
    delivery = ["location", "file_name", "staged_at"]
    ch = filter_computed(marked_changes(staged, catalog), F.col("commit_ts").isNotNull())
    ch = ch.withColumn("_chunk", F.floor(F.col("record_no") / F.lit(chunk_rows))).withColumn(
        "_dkey", F.struct(*delivery)
    )
    from pyspark.sql import Window

    per_chunk = ch.groupBy("_dkey", "_chunk").agg(F.max("commit_ts").alias("_chunk_max"))
    before = Window.partitionBy("_dkey").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select("_dkey", "_chunk", F.max("_chunk_max").over(before).alias("_prefix_max"))
    within = (
        Window.partitionBy("_dkey", "_chunk").orderBy("record_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = ch.withColumn("_run_max", F.max("commit_ts").over(within)).join(prefix, ["_dkey", "_chunk"])
    prior = F.greatest(F.col("_run_max"), F.col("_prefix_max"))
    inv = ranked.filter(prior.isNotNull() & (F.col("commit_ts") < prior))
    return inv.groupBy("_dkey").agg(F.count(F.lit(1)).alias("inversions")).select(
        F.col("_dkey.location").alias("location"),
        F.col("_dkey.file_name").alias("file_name"),
        F.col("_dkey.staged_at").alias("staged_at"),
        "inversions",
    )


# Reference SQL (DuckDB dialect, tables as views of the same names) stating
# what the folder and file reports return; tests compare the jobs with it.

STAGING_INVENTORY_SQL = """
SELECT s.location, c.table_name,
       count(DISTINCT s.file_name) AS files,
       count(DISTINCT (s.file_name, s.staged_at)) AS deliveries,
       count(*) AS records,
       count(*) FILTER (WHERE s.record = '') AS blank,
       sum(length(s.record)) AS chars,
       min(s.staged_at) AS first_staged,
       max(s.staged_at) AS last_staged
FROM staged_records s
LEFT JOIN (SELECT DISTINCT table_name, location FROM source_catalog) c USING (location)
GROUP BY s.location, c.table_name
"""

FILE_SKEW_REPORT_SQL = """
WITH per_file AS (
  SELECT c.table_name, s.file_name, count(*) AS records
  FROM staged_records s JOIN (SELECT DISTINCT table_name, location FROM source_catalog) c USING (location)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, sum(records) OVER (PARTITION BY table_name) AS total,
         row_number() OVER (PARTITION BY table_name ORDER BY records DESC, file_name) AS rn
  FROM per_file
)
SELECT table_name, file_name, records, records / total AS share FROM ranked WHERE rn = 1
"""

REDELIVERED_FILES_SQL = """
WITH per_record AS (
  SELECT location, file_name, record_no, count(*) AS n, count(DISTINCT record) AS texts
  FROM staged_records GROUP BY 1, 2, 3
), per_file AS (
  SELECT location, file_name, count(DISTINCT coalesce(CAST(staged_at AS VARCHAR), '<null>')) AS deliveries,
         count(*) AS rows
  FROM staged_records GROUP BY 1, 2
)
SELECT f.location, f.file_name, f.deliveries, f.rows, count(*) AS distinct_records,
       max(r.texts) <= 1 AS same_content
FROM per_record r JOIN per_file f USING (location, file_name)
GROUP BY f.location, f.file_name, f.deliveries, f.rows
HAVING max(r.n) > 1
"""

RECORD_GAP_REPORT_SQL = """
SELECT c.table_name, s.location, s.file_name, s.staged_at, count(*) AS records,
       max(s.record_no) AS last_record_no, max(s.record_no) - count(DISTINCT s.record_no) AS missing
FROM staged_records s LEFT JOIN (SELECT DISTINCT table_name, location FROM source_catalog) c USING (location)
GROUP BY c.table_name, s.location, s.file_name, s.staged_at
HAVING max(s.record_no) - count(DISTINCT s.record_no) > 0
"""

PARTITION_BY_ROW_BUDGET_SQL = """
SELECT c.table_name, count(s.record) AS rows,
       CAST(greatest(1, count(s.record) // 9900 + 1) AS INTEGER) AS partitions
FROM (SELECT DISTINCT table_name, location FROM source_catalog) c
LEFT JOIN staged_records s ON s.location = c.location AND s.record <> ''
GROUP BY c.table_name
"""
