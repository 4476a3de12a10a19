"""One-pass long view of staged values: one row per (record, catalog column).

Column-level reports (profiles, cast failures, width checks) need every
value of every table next to its column's rules.  Rather than scanning the
staged records once per table, all records are parsed once to the widest
catalog width, exploded to one row per field, and joined with the catalog's
columns by table and position.  What a report computes per cell depends on the
column's type, so each of its fields is one CASE over the distinct rules: the
plan grows with the number of types, not of tables.  Aggregations over the cells
run with map-side partial aggregation, so no column's values ever gather in one
task before being reduced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import Catalog, ColumnSpec, TableSpec
from stagewise.sources.staged import RECORD_META, parse_fields

CellField = Callable[[TableSpec, ColumnSpec, Column], Column]


def select_columns(
    catalog: Catalog, keep: Callable[[TableSpec, ColumnSpec], bool] = lambda t, c: True
) -> list[tuple[TableSpec, ColumnSpec]]:
    """Non-marker catalog columns accepted by ``keep``."""
    return [(t, c) for t in catalog for c in t.data_columns if keep(t, c)]


def with_missing_columns(
    counts: DataFrame, columns: Iterable[tuple[TableSpec, ColumnSpec]], **constants: Callable[[ColumnSpec], str]
) -> DataFrame:
    """One row of ``counts`` per column, also for tables without any record.

    Missing ``bigint`` columns are counts and become 0, others stay NULL;
    ``constants`` give columns that follow from the catalog alone.
    """
    known = ["table_name", "col_name", *constants]
    rows = [(t.name, c.name, *(value(c) for value in constants.values())) for t, c in columns]
    frame = counts.sparkSession.createDataFrame(rows, ", ".join(f"{name} string" for name in known))
    zeros = [name for name, kind in counts.dtypes if kind == "bigint"]
    return frame.join(counts, known, "left").select(counts.columns).fillna(0, zeros)


def column_cells(
    staged: DataFrame,
    catalog: Catalog,
    columns: Iterable[tuple[TableSpec, ColumnSpec]],
    fields: dict[str, CellField],
    keep_meta: bool = False,
) -> DataFrame:
    """Long rows ``table_name, col_name, col_pos, <fields>`` for the columns.

    Each entry of ``fields`` maps a table, a column and the column's raw
    text to an expression; all branches of one field must share a type.
    Rows come from non-empty records only, one per record and column.
    """
    raw, columns = F.col("_raw"), list(columns)
    tables = {t.name: (i, t) for i, t in enumerate({t.name: t for t, _ in columns}.values())}
    # Per field, each distinct expression and its number.
    rules: dict[str, dict[str, tuple[int, Column]]] = {name: {} for name in fields}
    bound = []
    for t, c in columns:
        numbers = []
        for name, fn in fields.items():
            rule = fn(t, c, raw)
            numbers.append(rules[name].setdefault(str(rule), (len(rules[name]), rule))[0])
        bound.append((tables[t.name][0], t.name, c.pos, c.name, *numbers))

    spark = staged.sparkSession
    numbered = "".join(f", _rule{i} int" for i in range(len(fields)))
    # Both frames come from the collected catalog: one row per table and per column.
    by_column = spark.createDataFrame(bound, f"_table int, table_name string, col_pos int, col_name string{numbered}")
    by_folder = spark.createDataFrame([(t.location, i) for i, t in tables.values()], "location string, _table int")
    records = staged.filter(F.col("location").isin([t.location for _, t in tables.values()]) & (F.col("record") != ""))
    width = max((c.pos for _, c in columns), default=0) + 1
    parsed = records.join(F.broadcast(by_folder), "location").select(
        "_table", *(RECORD_META if keep_meta else []), parse_fields(F.col("record"), width).alias("f")
    )
    values = F.array(*(F.col(f"f._c{i}") for i in range(width)))
    cells = parsed.select("_table", *(RECORD_META if keep_meta else []), F.posexplode(values).alias("col_pos", "_raw"))

    def chosen(i: int, options: Iterable[tuple[int, Column]]) -> Column:
        # Only one of them applies to a cell.
        return F.coalesce(*(F.when(F.col(f"_rule{i}") == number, rule) for number, rule in options))

    return cells.join(F.broadcast(by_column), ["_table", "col_pos"]).select(
        "table_name",
        *(RECORD_META if keep_meta else []),
        "col_name",
        "col_pos",
        *(chosen(i, options.values()).alias(name) for i, (name, options) in enumerate(rules.items())),
    )


def catalog_columns_frame(spark: SparkSession, catalog: Catalog, include_marker: bool = False) -> DataFrame:
    """The catalog's columns with both type rules, as a small DataFrame.

    Built from the collected catalog, so its size is the number of declared
    columns; joins against it may broadcast it.
    """
    rows = []
    for t in catalog:
        for c in t.columns:
            marker = t.has_marker and c.pos == 0
            if marker and not include_marker:
                continue
            rows.append(
                (t.name, t.location, c.pos, c.name, c.catalog_type, c.is_id, c.type_name, c.target_type, marker)
            )
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("col_pos", T.IntegerType()),
            T.StructField("col_name", T.StringType()),
            T.StructField("col_type", T.StringType()),
            T.StructField("is_id", T.BooleanType()),
            T.StructField("spark_type", T.StringType()),
            T.StructField("target_type", T.StringType()),
            T.StructField("is_marker", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def catalog_tables_frame(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """One row per catalog table: name, location, width and marker flag."""
    rows = [(t.name, t.location, t.width, t.has_marker) for t in catalog]
    return spark.createDataFrame(
        rows, "table_name string, location string, width int, has_marker boolean"
    )
