"""Finding the keys and references of staged tables from their values.

The migration carries no constraints over.  :func:`unique_column_sets` finds every smallest
set of columns that tells a table's rows apart; :func:`references` finds the columns whose
values nearly all occur in some table's key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import Catalog, ColumnSpec, TableSpec
from stagewise.functions.hashes import value_hashes
from stagewise.operators.cells import column_cells, select_columns
from stagewise.operators.conform import cast_column, typed_columns
from stagewise.session import fresh_dir
from stagewise.sources.staged import parse_fields, table_records

#: Column sets whose distinct values one job counts.
SETS_AT_ONCE = 50
#: Sets of columns are first tried on about this many rows.
PART_ROWS = 50_000
#: Share of a column's distinct values that may be missing from the key it refers to.
MISSING_PERCENT = 5


# --- keys -----------------------------------------------------------------------


def full_load_rows(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed full-length rows of a table's full-load files, each record as last delivered."""
    loaded = table_records(staged, spec).filter(F.col("file_name").startswith("LOAD"))
    last = loaded.groupBy("file_name", "record_no").agg(F.max(F.struct("staged_at", "record")).alias("last"))
    fields = last.select(parse_fields(F.col("last.record"), spec.width).alias("f")).select("f.*")
    return fields.select(*typed_columns(spec, max_chars=None))


def _distinct_counts(codes: DataFrame, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """Number of distinct values of each set of columns, from their codes."""
    found = {}
    for first in range(0, len(sets), SETS_AT_ONCE):
        asked = sets[first : first + SETS_AT_ONCE]
        values = [
            F.struct(
                F.lit(i).alias("i"),
                F.xxhash64(*(f"a{c}" for c in columns)).alias("a"),
                F.xxhash64(*(f"b{c}" for c in columns)).alias("b"),
            )
            for i, columns in enumerate(asked)
        ]
        distinct = codes.select(F.explode(F.array(*values)).alias("v")).select("v.*").distinct()
        found |= {asked[row.i]: row["count"] for row in distinct.groupBy("i").count().collect()}
    return found


def unique_column_sets(rows: DataFrame) -> list[tuple[tuple[str, ...], bool]]:
    """Every smallest set of columns in which no two rows agree, and whether it holds nulls.

    Sets are tried by size.  A set is left out if a smaller one within it is unique, or if
    its parts have too few distinct values to tell all rows apart.  In large tables, two
    rows that agree are mostly found among a few of them, so only sets that tell these
    apart are tried on all rows.  Values are replaced by 128 bits of hashes, stored once.
    Tables with fewer than two rows, or with two equal rows, have no such set.
    """
    path = fresh_dir(rows.sparkSession, "value-codes")
    names = rows.columns
    pairs = [value_hashes([field]) for field in rows.schema.fields]
    rows.select(*(c.alias(f"{side}{i}") for i, pair in enumerate(pairs) for side, c in zip("ab", pair, strict=True))).write.parquet(path)
    codes = rows.sparkSession.read.parquet(path)

    null = F.xxhash64(F.lit(True))
    first = codes.agg(F.count("*"), *(F.max(F.col(f"a{i}") == null) for i in range(len(names)))).first()
    n_rows, has_null = first[0], first[1:]
    everything = tuple(range(len(names)))
    if n_rows < 2 or _distinct_counts(codes, [everything])[everything] < n_rows:
        return []

    part, n_part = codes, n_rows
    if n_rows > 4 * PART_ROWS:
        few = fresh_dir(rows.sparkSession, "some-value-codes")
        codes.sample(PART_ROWS / n_rows, seed=0).write.parquet(few)
        part = rows.sparkSession.read.schema(codes.schema).parquet(few)
        n_part = part.count()

    unique: list[tuple[int, ...]] = []
    # The most distinct values that a set tried before can have.
    most: dict[tuple[int, ...], int] = {(): 1}
    for size in range(1, len(names) + 1):
        open_sets = [s for s in combinations(everything, size) if all(part in most for part in combinations(s, size - 1))]
        if not open_sets:
            break
        if size > 1:
            bounds = {s: min(most[s[:i] + s[i + 1 :]] * singles[s[i]] for i in range(size)) for s in open_sets}
        else:
            bounds = dict.fromkeys(open_sets, n_rows)
        tried = [s for s in open_sets if bounds[s] >= n_rows]
        # The distinct values of single columns bound those of larger sets, so all are counted.
        if size > 1 and n_part < n_rows:
            apart = _distinct_counts(part, tried)
            tried = [s for s in tried if apart.get(s, 0) == n_part]
        counts = _distinct_counts(codes, tried)
        unique += [s for s, n in counts.items() if n == n_rows]
        most = {s: counts.get(s, bounds[s]) for s in open_sets if counts.get(s) != n_rows}
        if size == 1:
            singles = [counts[(i,)] for i in everything]
    return [(tuple(names[i] for i in s), any(has_null[i] for i in s)) for s in sorted(unique)]


def discovered_keys(staged: DataFrame, spec: TableSpec) -> list[tuple[str, str, int, bool]]:
    """(table_name, col_names, size, has_nulls) of each smallest unique set of a staged table."""
    rows = full_load_rows(staged, spec)
    if spec.commit_column:
        rows = rows.drop(spec.commit_column.name)
    return [(spec.name, ",".join(names), len(names), nulls) for names, nulls in unique_column_sets(rows)]


# --- references -------------------------------------------------------------------


def _kind(c: ColumnSpec) -> str | None:
    """What a column's values can be compared with, if anything."""
    if isinstance(c.data_type, (T.ShortType, T.IntegerType, T.LongType)):
        return "number"
    return "text" if isinstance(c.data_type, T.StringType) else None


def references(staged: DataFrame, catalog: Catalog, missing_percent: int = MISSING_PERCENT) -> DataFrame:
    """Columns whose distinct values nearly all occur in a table's key column.

    All columns are read in one pass.  Each value is reduced to the set of columns that
    hold it, and each set to the number of its values; pairs of columns are formed from
    these sets only, so no two columns are ever joined.
    """
    columns = select_columns(catalog, lambda t, c: _kind(c) is not None and c != t.commit_column)
    described = staged.sparkSession.createDataFrame(
        [(i, t.name, c.name, c.pos, c == t.key_column) for i, (t, c) in enumerate(columns)],
        "column int, table_name string, col_name string, col_pos int, is_key boolean",
    )
    cells = column_cells(
        staged,
        catalog,
        columns,
        {
            "kind": lambda t, c, raw: F.lit(_kind(c)),
            "value": lambda t, c, raw: cast_column(c, raw).cast("string"),
        },
    )
    # One row per catalog column.
    cells = cells.filter("value is not null").join(F.broadcast(described), ["table_name", "col_pos"])
    holders = cells.groupBy("kind", "value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
    sets = holders.groupBy("columns").agg(F.count("*").alias("n"))
    keys = [i for i, (t, c) in enumerate(columns) if c == t.key_column]
    of_sets = sets.select("n", "columns", F.explode("columns").alias("column"))
    sizes = of_sets.groupBy("column").agg(F.sum("n").alias("distinct_values"))
    shared = (
        of_sets.select("n", "column", F.explode(F.filter("columns", lambda c: c.isin(keys))).alias("key"))
        .filter(~F.col("column").isin(keys))
        .groupBy("column", "key")
        .agg(F.sum("n").alias("shared"))
    )
    key_columns = described.join(sizes, "column").select(
        F.col("column").alias("key"),
        F.col("table_name").alias("ref_table"),
        F.col("col_name").alias("ref_col"),
        F.col("distinct_values").alias("key_values"),
    )
    found = (
        shared.join(sizes, "column")
        .withColumn("missing", F.col("distinct_values") - F.col("shared"))
        .filter(F.col("missing") * 100 <= F.col("distinct_values") * missing_percent)
        .join(described, "column")
        .join(key_columns, "key")
        .withColumn("covered", F.col("shared") / F.col("key_values"))
    )
    greatest = F.max("covered").over(Window.partitionBy("column"))
    return found.withColumn("best", F.col("covered") == greatest).select(
        "table_name", "col_name", "ref_table", "ref_col", "distinct_values", "missing", "covered", "best"
    )
