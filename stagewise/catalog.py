"""Catalog entries of staged tables and the two type rules derived from them.

A catalog entry names a table, the folder its staged files live in and its
columns in order, each with the catalog's own type text.  Two rules turn a
catalog type into something usable:

* the *engine type*: the Spark type the staged text is cast to on load;
* the *target type*: the column type written into the target's DDL.

Both rules read the type lower-cased with blanks removed, and both apply the
ID-name rule: a column whose lower-cased name contains ``id`` anywhere (so
``paid_amount``, ``width`` and ``is_valid`` too) becomes a whole number when
its type is numeric-like and text otherwise.  ``TableSpec.with_id_rule`` limits
the rule to names with ``id`` as a whole word (``token``) or turns it ``off``.

The catalog itself is metadata: one row per declared column.  It is collected
to the Spark driver once, to build the per-table projections; it never grows
with the staged data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARKER_NAME = "op"
COMMIT_COLUMN = "commit_ts"

_DECIMAL_PS = re.compile(r"^decimal\((\d+),(\d+)\)$")
_DECIMAL_P = re.compile(r"^decimal\((\d+)\)$")
_SIZED = re.compile(r"^(varchar|char)\((\d+)\)$")
_TIMESTAMP_N = re.compile(r"^timestamp\(\d+\)$")

# Catalog types that the ID rule turns into bigint, besides any decimal.
_ID_WHOLE_NUMBER_TYPES = ("int", "integer", "bigint", "long", "numeric")


def normalize_type(catalog_type: str) -> str:
    """Lower-case a catalog type and remove every blank."""
    return re.sub(r"\s+", "", catalog_type or "").lower()


# Which names the ID rule holds for: any that contain ``id``, only those with
# ``id`` as a whole word between underscores, or none.
ID_RULES = ("contains", "token", "off")


def is_id_name(name: str, id_rule: str = "contains") -> bool:
    """Whether the ID-name rule holds for a column's lower-cased name."""
    lowered = (name or "").lower()
    if id_rule == "token":
        return "id" in lowered.split("_")
    return id_rule == "contains" and "id" in lowered


def engine_type(name: str, catalog_type: str, id_rule: str = "contains") -> T.DataType:
    """Spark type the staged text of a column is cast to."""
    t = normalize_type(catalog_type)
    if is_id_name(name, id_rule):
        if t.startswith("decimal") or t in _ID_WHOLE_NUMBER_TYPES:
            return T.LongType()
        return T.StringType()
    m = _DECIMAL_PS.match(t)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    m = _DECIMAL_P.match(t)
    if m:
        return T.DecimalType(int(m.group(1)), 0)
    if t == "decimal":
        return T.DecimalType(10, 0)
    if t in ("int", "integer"):
        return T.IntegerType()
    if t in ("bigint", "long"):
        return T.LongType()
    if t in ("double", "float"):
        return T.DoubleType()
    if t == "boolean":
        return T.BooleanType()
    if t == "timestamp" or _TIMESTAMP_N.match(t):
        return T.TimestampNTZType()
    if t == "date":
        return T.DateType()
    if t == "small":
        return T.ShortType()
    return T.StringType()


def engine_type_name(data_type: T.DataType) -> str:
    """Lower-case spelling of an engine type, ``timestamp`` for zone-less."""
    if isinstance(data_type, T.TimestampNTZType):
        return "timestamp"
    if isinstance(data_type, T.DecimalType):
        return f"decimal({data_type.precision},{data_type.scale})"
    return data_type.simpleString()


def target_type(name: str, catalog_type: str, id_rule: str = "contains") -> str:
    """Column type of the target's DDL (PostgreSQL-compatible spelling)."""
    t = normalize_type(catalog_type)
    sized = _SIZED.match(t)
    if is_id_name(name, id_rule):
        if t.startswith("decimal") or t in _ID_WHOLE_NUMBER_TYPES:
            return "BIGINT"
        if sized:
            return f"{sized.group(1).upper()}({sized.group(2)})"
        if t == "char":
            return "CHAR(1)"
        return "VARCHAR(30)"
    m = _DECIMAL_PS.match(t)
    if m:
        return f"NUMERIC({m.group(1)},{m.group(2)})"
    m = _DECIMAL_P.match(t)
    if m:
        return f"NUMERIC({m.group(1)},0)"
    if sized:
        return f"{sized.group(1).upper()}({sized.group(2)})"
    fixed = {
        "decimal": "NUMERIC(10,0)",
        "int": "INTEGER",
        "integer": "INTEGER",
        "bigint": "BIGINT",
        "long": "BIGINT",
        "double": "DOUBLE PRECISION",
        "float": "REAL",
        "boolean": "BOOLEAN",
        "timestamp": "TIMESTAMP",
        "date": "DATE",
        "varchar": "VARCHAR(255)",
        "string": "VARCHAR(255)",
        "char": "CHAR(1)",
        "binary": "BYTEA",
        "small": "SMALLINT",
        "array": "TEXT[]",
        "map": "JSONB",
        "struct": "JSONB",
    }
    if t in fixed:
        return fixed[t]
    if _TIMESTAMP_N.match(t):
        return "TIMESTAMP"
    return "VARCHAR(255)"


def quote_ident(name: str) -> str:
    """Double-quote an SQL identifier, doubling any quote inside it."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class ColumnSpec:
    """One catalog column."""

    name: str
    pos: int
    catalog_type: str
    id_rule: str = "contains"

    @property
    def normalized_type(self) -> str:
        return normalize_type(self.catalog_type)

    @property
    def is_id(self) -> bool:
        return is_id_name(self.name, self.id_rule)

    @property
    def data_type(self) -> T.DataType:
        return engine_type(self.name, self.catalog_type, self.id_rule)

    @property
    def type_name(self) -> str:
        return engine_type_name(self.data_type)

    @property
    def target_type(self) -> str:
        return target_type(self.name, self.catalog_type, self.id_rule)

    @property
    def is_nested(self) -> bool:
        """Array, map or struct columns, which travel as JSON text."""
        return self.normalized_type.startswith(("array", "map", "struct"))


@dataclass(frozen=True)
class TableSpec:
    """A staged table: name, staging folder and catalog columns in order."""

    name: str
    location: str
    columns: tuple[ColumnSpec, ...]
    database: str | None = None
    _by_name: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def has_marker(self) -> bool:
        """The table's first column is a change marker named op in any case."""
        return bool(self.columns) and self.columns[0].name.lower() == MARKER_NAME

    @property
    def data_columns(self) -> tuple[ColumnSpec, ...]:
        """Catalog columns without the leading marker."""
        return self.columns[1:] if self.has_marker else self.columns

    @property
    def commit_column(self) -> ColumnSpec | None:
        """The commit-time column that follows the marker, if any."""
        data = self.data_columns
        if data and data[0].name.lower() == COMMIT_COLUMN:
            return data[0]
        return None

    @property
    def key_column(self) -> ColumnSpec:
        """The source key: the first column after marker and commit time."""
        data = self.data_columns
        return data[1] if self.commit_column is not None else data[0]

    def with_id_rule(self, id_rule: str) -> TableSpec:
        """The same table, typed under another ID-name rule (``ID_RULES``)."""
        if id_rule not in ID_RULES:
            raise ValueError(f"unknown ID rule {id_rule!r}")
        return replace(self, columns=tuple(replace(c, id_rule=id_rule) for c in self.columns))

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def engine_schema(self) -> T.StructType:
        """Typed schema of the loaded rows: data columns with engine types."""
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.data_columns])

    def text_schema(self) -> T.StructType:
        """All-text positional schema for parsing a record: _c0 .. _cN."""
        return T.StructType([T.StructField(f"_c{c.pos}", T.StringType(), True) for c in self.columns])

    def target_ddl(self, schema: str = "public") -> str:
        """CREATE TABLE statement of the target, in catalog order."""
        cols = ", ".join(f"{quote_ident(c.name)} {c.target_type}" for c in self.data_columns)
        return f"CREATE TABLE {schema}.{quote_ident(self.name.lower())} ({cols})"


class Catalog:
    """All catalog entries, keyed by table name."""

    def __init__(self, tables: dict[str, TableSpec]):
        self.tables = dict(sorted(tables.items()))

    @classmethod
    def from_dataframe(cls, catalog_df: DataFrame) -> Catalog:
        """Collect a ``source_catalog``-shaped DataFrame into table specs.

        The catalog holds one row per declared column, so it is bounded by
        the schema, not by the staged data.  Repeated rows collapse.
        """
        rows = (
            catalog_df.select("table_name", "database_name", "location", "col_pos", "col_name", "col_type")
            .dropDuplicates(["table_name", "col_pos"])
            .collect()
        )
        grouped: dict[str, list] = {}
        for r in rows:
            grouped.setdefault(r["table_name"], []).append(r)
        tables = {}
        for name, cols in grouped.items():
            cols.sort(key=lambda r: r["col_pos"])
            tables[name] = TableSpec(
                name=name,
                location=cols[0]["location"],
                database=cols[0]["database_name"],
                columns=tuple(ColumnSpec(r["col_name"], int(r["col_pos"]), r["col_type"]) for r in cols),
            )
        return cls(tables)

    def __getitem__(self, name: str) -> TableSpec:
        return self.tables[name]

    def __iter__(self):
        return iter(self.tables.values())

    def __len__(self) -> int:
        return len(self.tables)

    def resolve(self, name: str) -> TableSpec | None:
        """Find a table by name, ignoring case; None when unknown."""
        if name is None:
            return None
        for t in self.tables.values():
            if t.name.lower() == name.lower():
                return t
        return None

    def by_location(self) -> dict[str, TableSpec]:
        return {t.location: t for t in self.tables.values()}

    @property
    def max_width(self) -> int:
        return max((t.width for t in self.tables.values()), default=0)

    def marked(self) -> list[TableSpec]:
        return [t for t in self.tables.values() if t.has_marker]
