"""Change records: markers, commit times and keys, and replaying them.

Staged files of a marked table carry a change marker (``I``, ``U``, ``D``)
and a commit time in front of each row.  Replaying changes per key gives the
current state of the source table; the latest change of a key is the one
with the greatest commit time, then file name, then record number, so late
or redelivered files never win over newer changes.

"Latest per key" is an aggregate (``max`` of a struct led by the ordering
columns), not a window: Spark combines it map-side, so a key changed
millions of times still reduces in parallel before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.catalog import Catalog, TableSpec
from stagewise.functions.casts import to_utc_timestamp_ntz
from stagewise.functions.plan import filter_computed
from stagewise.operators.conform import cast_column
from stagewise.sources.staged import TABLE_INDEX, location_case, parse_all

ORDER_COLUMNS = ["commit_ts", "file_name", "record_no"]


def key_text(spec: TableSpec, fields_prefix: str = "_c") -> Column:
    """The table's key typed by its engine type and rendered as text."""
    k = spec.key_column
    return cast_column(k, F.col(f"{fields_prefix}{k.pos}")).cast("string")


def change_rows(staged: DataFrame, catalog: Catalog, keep_empty: bool = False) -> DataFrame:
    """Every staged record of the catalog's tables with its change fields.

    Columns: ``table_name``, record metadata, ``record``, ``op`` (marker text,
    NULL for unmarked tables), ``commit_ts`` (typed, NULL when absent or
    invalid) and ``key_text``.  One scan and one parse serve all tables.
    """
    parsed = parse_all(staged, catalog, keep_empty=keep_empty)
    op = location_case(catalog, lambda t: F.col("_c0") if t.has_marker else None, index_column=TABLE_INDEX)
    commit = location_case(
        catalog,
        lambda t: to_utc_timestamp_ntz(F.col(f"_c{t.commit_column.pos}")) if t.commit_column else None,
        index_column=TABLE_INDEX,
    )
    key = location_case(catalog, key_text, index_column=TABLE_INDEX)
    return parsed.select(
        "table_name",
        "location",
        "file_name",
        "record_no",
        "staged_at",
        "record",
        op.cast("string").alias("op"),
        commit.cast("timestamp_ntz").alias("commit_ts"),
        key.cast("string").alias("key_text"),
    )


def latest_changes(changes: DataFrame, keys: list[str], values: list[str] | None = None) -> DataFrame:
    """Latest change per key by (commit_ts, file_name, record_no).

    Changes with a NULL key or NULL commit time are ignored.  Returns the
    key columns, ``op``, the ordering columns and the requested values.
    """
    values = values or []
    present = F.col("commit_ts").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    usable = filter_computed(changes, present)
    latest = F.max(F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("op"), *[F.col(f"`{v}`") for v in values]))
    return usable.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def current_rows(latest: DataFrame) -> DataFrame:
    """Keys whose latest change inserts or updates them."""
    return latest.filter(F.col("op").isin("I", "U"))
