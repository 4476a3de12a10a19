"""Current state and history of source tables, replayed from change records.

Operators here work on typed change rows: the typed rows of a table plus
the record's file, number and change marker.  The merge keeps the latest
change per key; history orders all distinct changes of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.catalog import Catalog, TableSpec
from stagewise.functions.plan import filter_computed
from stagewise.operators.changes import change_rows, current_rows, latest_changes
from stagewise.operators.conform import typed_rows
from stagewise.operators.ordering import with_last_known, with_next
from stagewise.session import fresh_dir


def typed_changes(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of a marked table with ``op``, ``file_name``, ``record_no``."""
    rows = typed_rows(staged, spec, with_meta=True, with_marker=True)
    return rows.withColumnRenamed("_op", "op")


def merge_upsert(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows: latest change per key, keys last deleted removed.

    Output columns are the table's data columns with commit time last,
    as a keyed target holds them.
    """
    key = spec.key_column.name
    values = [c.name for c in spec.data_columns if c.name not in (key, "commit_ts")]
    latest = latest_changes(changes, [key], values)
    return current_rows(latest).select(key, *values, "commit_ts")


def distinct_versions(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version of each key: its typed values, ``op``, and ``_file``, ``_record`` and
    ``_content``, which order versions of equal commit time.

    Changes equal in key, commit time and all typed values count once, with the
    marker of the first.
    """
    key = spec.key_column.name
    all_values = [c.name for c in spec.data_columns if c.name not in (key, "commit_ts")]
    usable = filter_computed(changes, F.col(key).isNotNull() & F.col("commit_ts").isNotNull())
    versions = usable.groupBy(key, "commit_ts", *all_values).agg(
        F.min(F.struct("file_name", "record_no", "op")).alias("_pos")
    )
    # Ties in position (a record redelivered with other content) are broken
    # by the version's content, so the order is total.
    return versions.select(
        "*",
        F.col("_pos.file_name").alias("_file"),
        F.col("_pos.record_no").alias("_record"),
        F.col("_pos.op").alias("op"),
        F.xxhash64("_pos.op", *[F.col(f"`{v}`") for v in all_values]).alias("_content"),
    )


def scd2_history(changes: DataFrame, spec: TableSpec, values: list[str]) -> DataFrame:
    """Every distinct version of each key with its validity interval.

    Versions (see :func:`distinct_versions`) are ordered by commit time, file and
    record number, and each is valid until the next version's commit time.  The next
    version is found without gathering a key's versions in one task
    (:func:`stagewise.operators.ordering.with_next`).
    """
    key, versions = spec.key_column.name, distinct_versions(changes, spec)
    ordered = with_next(versions, key, ["commit_ts", "_file", "_record", "_content"], "commit_ts", "valid_to")
    return ordered.select(
        key,
        F.col("commit_ts").alias("valid_from"),
        "valid_to",
        "op",
        (F.col("valid_to").isNull() & (F.col("op") != "D")).alias("is_current"),
        *values,
    )


def state_as_of(
    versions: DataFrame, spec: TableSpec, changes: DataFrame, other: TableSpec, values: list[str]
) -> DataFrame:
    """Each version with the row of ``other`` that its reference named at that time.

    ``versions`` (see :func:`distinct_versions`) refer to ``other`` by the name of its key.
    The row's state is its latest change up to the version's commit time.  Before its first
    change it is that change, if it comes from a full load, since the row was there before
    the extract.  Versions and changes are put into one order of time per reference
    (:func:`stagewise.operators.ordering.with_last_known`).  Returns the version's key,
    ``valid_from``, the reference, the state's ``since`` and ``values``, which are NULL where
    there is no row.
    """
    key, ref = spec.key_column.name, other.key_column.name
    own = versions.select(F.col(ref), F.col("commit_ts").alias("at"), F.lit(1).alias("side"), F.col(key).alias("id"), "_file", "_record", "_content")
    state = F.struct(F.col("commit_ts").alias("since"), "op", "file_name", *values)
    usable = filter_computed(changes, F.col(ref).isNotNull() & F.col("commit_ts").isNotNull())
    # Changes come before versions of the same time, so equal times count.
    states = usable.select(
        ref,
        F.col("commit_ts").alias("at"),
        F.lit(0).alias("side"),
        F.col("file_name").alias("_file"),
        F.col("record_no").alias("_record"),
        state.alias("state"),
    )
    merged = states.unionByName(own.filter(F.col(ref).isNotNull()), allowMissingColumns=True)
    order = ["at", "side", "_file", "_record", "id", "_content"]
    known = with_last_known(merged, ref, order, "state", "last", "first").filter("side = 1")
    before = F.when(F.col("first.file_name").startswith("LOAD"), F.col("first"))
    found = known.withColumn("state", F.coalesce("last", before))
    found = found.withColumn("state", F.when(F.col("state.op") != "D", F.col("state")))
    none = own.filter(F.col(ref).isNull()).withColumn("state", F.lit(None).cast(found.schema["state"].dataType))
    columns = ["id", "at", ref, "state"]
    return found.select(columns).unionByName(none.select(columns)).select(
        F.col("id").alias(key), F.col("at").alias("valid_from"), ref, "state.since", *(f"state.{v}" for v in values)
    )


def keyed_changes(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Change rows of the catalog's marked tables (see :func:`change_rows`)."""
    return change_rows(staged, Catalog({t.name: t for t in catalog.marked()}))


def latest_by_key(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Latest change per (table, key_text) of every marked table."""
    return latest_changes(keyed_changes(staged, catalog), ["table_name", "key_text"])


def deleted_keys(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Keys whose latest change deletes them, with the deleting commit time."""
    return latest_by_key(staged, catalog).filter(F.col("op") == "D").select(
        "table_name", "key_text", F.col("commit_ts").alias("deleted_at")
    )


def current_state_counts(staged: DataFrame, catalog: Catalog, tables: DataFrame) -> DataFrame:
    """Live and deleted keys and distinct change records per marked table.

    A record that is delivered again counts once, even if the copy has another key.
    Records are parsed once; what both counts need is stored.
    """
    path = fresh_dir(staged.sparkSession, "changes")
    narrow = ["table_name", "location", "file_name", "record_no", "commit_ts", "op", "key_text"]
    keyed_changes(staged, catalog).select(narrow).write.parquet(path)
    changes = staged.sparkSession.read.parquet(path).filter("key_text is not null")
    usable = F.col("commit_ts").isNotNull()
    latest = F.max(F.when(usable, F.struct("commit_ts", "file_name", "record_no", "op")))
    per_key = changes.groupBy("table_name", "key_text").agg(latest.alias("_l"))
    records = changes.groupBy("table_name").agg(
        F.count_distinct("location", "file_name", "record_no").alias("changes")
    )
    states = per_key.groupBy("table_name").agg(
        F.count(F.when(F.col("_l.op").isin("I", "U"), 1)).alias("live"),
        F.count(F.when(F.col("_l.op") == "D", 1)).alias("deleted"),
    )
    marked = F.broadcast(tables.filter("has_marker").select("table_name"))
    return marked.join(states, "table_name", "left").join(records, "table_name", "left").select(
        "table_name",
        F.coalesce("live", F.lit(0)).cast("bigint").alias("live"),
        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
    )


def hot_keys_by_changes(staged: DataFrame, catalog: Catalog, top: int = 10) -> DataFrame:
    """The ``top`` keys with most update and delete records per table.

    The rank filter lets Spark insert a partial per-partition limit before
    the shuffle, so each table's keys are not sorted in one task.
    """
    changed = filter_computed(keyed_changes(staged, catalog), F.col("key_text").isNotNull() & F.col("op").isin("U", "D"))
    per_key = (
        changed.select("table_name", "key_text", "location", "file_name", "record_no")
        .distinct()
        .groupBy("table_name", "key_text")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    w = Window.partitionBy("table_name").orderBy(F.col("changes").desc(), F.col("key_text").asc())
    return (
        per_key.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("table_name", F.col("rank").cast("int").alias("rank"), "key_text", "changes")
    )


def primary_key_duplicates(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Keys found in two or more full-load records (files named LOAD...)."""
    rows = change_rows(staged, catalog).filter(F.col("file_name").startswith("LOAD"))
    return (
        rows.select("table_name", "key_text", "location", "file_name", "record_no")
        .distinct()
        .groupBy("table_name", "key_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def approx_distinct_keys(staged: DataFrame, catalog: Catalog, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys and exact row count per table.

    With ``rsd`` 0.8% the 95% error bound is under 2%; the sketch is merged
    map-side, so memory per table stays fixed however many keys there are.
    """
    counts = change_rows(staged, catalog).groupBy("table_name").agg(
        F.approx_count_distinct("key_text", rsd).cast("bigint").alias("approx_keys"),
        F.count(F.lit(1)).alias("exact_rows"),
    )
    tables = staged.sparkSession.createDataFrame([(t.name,) for t in catalog], "table_name string")
    return tables.join(counts, "table_name", "left").fillna(0)


def orphan_references(
    current: dict[str, DataFrame], parent: DataFrame, ref_col: str = "vehicle_id"
) -> DataFrame:
    """References in current child rows that match no current parent row.

    ``current`` maps child table names to their current rows.  The anti
    join sees one counted row per table and reference, however often a
    reference occurs.
    """
    parents = parent.select(F.col(ref_col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    refs = None
    for name, rows in current.items():
        r = rows.filter(F.col(ref_col).isNotNull()).select(F.lit(name).alias("table_name"), F.col(ref_col))
        refs = r if refs is None else refs.unionByName(r)
    counted = refs.groupBy("table_name", ref_col).agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(parents, counted[ref_col] == parents["_ref"], "left_anti")
