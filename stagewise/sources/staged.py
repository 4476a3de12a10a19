"""Staged records: one row per CSV record a replication service delivered.

``staged_records`` holds, per row, the folder (``location``), the file, the
record's 1-based position, when the delivery landed and the record text
without its line end.  Parsing a record uses the staging dialect: comma
separator, ``"`` quotes a field and a doubled ``"`` escapes it, quoted fields
may hold commas and line breaks, an empty or quoted-empty field is NULL.
Nothing is trimmed.

Parsing is Spark's own CSV parser applied per row (``from_csv``) with an
explicit all-text schema, so the width of a table never depends on its first
record and no row crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import Catalog, TableSpec

# Options of the staging dialect for Spark's CSV parser.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RECORD_META = ["location", "file_name", "record_no", "staged_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_staged_records(spark: SparkSession, data_dir: str, parse_tasks: int | None = None) -> DataFrame:
    """``staged_records`` as the scan splits it.

    Parsing and typing text is CPU-bound.  A caller whose table is stored as a
    few large row groups may ask for ``parse_tasks`` tasks, which always shuffles
    the record text once.
    """
    records = read_table(spark, data_dir, "staged_records")
    return records if parse_tasks is None else records.repartition(parse_tasks)


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Collect the catalog entries of ``source_catalog``."""
    return Catalog.from_dataframe(read_table(spark, data_dir, "source_catalog"))


def text_schema(width: int) -> T.StructType:
    """Positional all-text schema ``_c0 .. _c{width-1}``."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)])


def parse_fields(record: Column, width: int) -> Column:
    """Parse a record into a struct of ``width`` text fields ``_c0 ..``."""
    return F.from_csv(record, text_schema(width).simpleString(), CSV_DIALECT)


def field_count(record: Column) -> Column:
    """Number of fields a record parses into; quoted commas do not count.

    Quoted fields (which may hold commas, doubled quotes and line breaks)
    are removed first, then separators are counted.
    """
    # Unrolled, possessive form: one step per doubled quote, not per
    # character, so twenty-thousand-character fields do not exhaust the stack.
    unquoted = F.regexp_replace(record, r'(^|,)"[^"]*+(?:""[^"]*+)*+"', "$1")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def table_records(staged: DataFrame, spec: TableSpec, keep_empty: bool = False) -> DataFrame:
    """Staged rows of one table's folder; the filter reaches the parquet scan."""
    rows = staged.filter(F.col("location") == F.lit(spec.location))
    if not keep_empty:
        rows = rows.filter(F.col("record") != F.lit(""))
    return rows


def parse_table(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's non-empty records into positional text fields.

    Returns the record metadata plus ``_c0 .. _cN`` for the table's width:
    missing trailing fields are NULL and surplus fields are dropped.
    """
    rows = table_records(staged, spec)
    fields = parse_fields(F.col("record"), spec.width).alias("f")
    return rows.select(*RECORD_META, fields).select(*RECORD_META, "f.*")


def read_staged(staged: DataFrame, spec: TableSpec, marker_alias: str = "op") -> DataFrame:
    """Parsed records of a table bound by position to its catalog columns.

    Field i is named after the column at catalog position i; a leading
    marker column is named ``marker_alias``.  Every value stays text.
    """
    parsed = parse_table(staged, spec)
    out = []
    for c in spec.columns:
        name = marker_alias if (c.pos == 0 and spec.has_marker) else c.name
        out.append(F.col(f"_c{c.pos}").alias(name))
    return parsed.select(*out)


def location_case(catalog: Catalog, value_by_table, otherwise=None, index_column: str | None = None) -> Column:
    """A CASE over the record's table choosing a per-table expression.

    Lets one scan of all staged records carry per-table logic (table name,
    typed key, commit time) without a join.  Tables whose expressions are
    identical share one branch, so the CASE stays as small as the number of
    distinct expressions.  Branches test ``location``, or, when given, an
    integer ``index_column`` holding the table's position in ``catalog``
    (see :func:`parse_all`), which is cheaper to compare than folder text.
    """
    groups: dict[str, tuple[Column, list]] = {}
    for i, spec in enumerate(catalog):
        v = value_by_table(spec)
        if v is None:
            continue
        key = str(v)
        if key not in groups:
            groups[key] = (v, [])
        groups[key][1].append(i if index_column else spec.location)
    test = F.col(index_column) if index_column else F.col("location")
    expr = None
    for v, members in groups.values():
        cond = test.isin(members) if len(members) > 1 else test == F.lit(members[0])
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


TABLE_INDEX = "_table_index"


def parse_all(staged: DataFrame, catalog: Catalog, keep_empty: bool = False) -> DataFrame:
    """Parse every staged record of every catalog table in one pass.

    Records are parsed to the widest catalog width; ``table_name`` comes
    from the record's location, and ``_table_index`` is the table's position
    in ``catalog`` for :func:`location_case`.  Rows of folders not in the
    catalog are dropped.  Field positions beyond a table's own width are
    ignored by callers that bind to the catalog.
    """
    rows = staged.filter(F.col("location").isin([t.location for t in catalog]))
    if not keep_empty:
        rows = rows.filter(F.col("record") != F.lit(""))
    positions = {t.name: i for i, t in enumerate(catalog)}
    index = location_case(catalog, lambda t: F.lit(positions[t.name]))
    with_index = rows.select("*", index.alias(TABLE_INDEX))
    table_name = location_case(catalog, lambda t: F.lit(t.name), index_column=TABLE_INDEX)
    return with_index.select(
        table_name.alias("table_name"),
        TABLE_INDEX,
        *RECORD_META,
        "record",
        parse_fields(F.col("record"), catalog.max_width).alias("f"),
    ).select("table_name", TABLE_INDEX, *RECORD_META, "record", "f.*")
