"""Load targets: typed tables that receive staged rows.

Two targets share one interface:

* :class:`TableStoreTarget` keeps targets in Spark's own table store, as
  managed parquet tables of a database whose folder lies in the cluster's
  shared checkpoint folder.  Creating fails when the table exists; dropping
  removes its files; each written file holds at most ``batch_rows`` rows.
* :class:`JdbcTarget` writes a relational database over JDBC: the typed DDL
  of the catalog is executed once, then executors insert in parallel, one
  transaction per partition, ``batch_rows`` rows per insert batch.  Reads
  split on a numeric column run in parallel; Spark puts NULL keys in the
  first part, so none is lost and none repeated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stagewise.catalog import TableSpec, quote_ident
from stagewise.session import fresh_dir

log = logging.getLogger(__name__)

BATCH_ROWS = 9_900


def _spark_ddl_type(dt: T.DataType) -> str:
    if isinstance(dt, T.TimestampNTZType):
        return "TIMESTAMP_NTZ"
    return dt.simpleString().upper()


class TableStoreTarget:
    """Targets as managed tables of one database in Spark's table store."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name.lower()}`"

    def ensure_database(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name.lower()}`")

    def create(self, spec: TableSpec, location: str | None = None) -> None:
        """Create the typed table from the catalog; fail if it exists.

        With ``location`` the table holds the Parquet files of that folder.
        """
        self.ensure_database()
        cols = ", ".join(f"`{c.name}` {_spark_ddl_type(c.data_type)}" for c in spec.data_columns)
        where = f" LOCATION {_quoted(location)}" if location else ""
        self.spark.sql(f"CREATE TABLE {self._qualified(spec.name)} ({cols}) USING parquet{where}")

    def drop(self, name: str) -> None:
        self.ensure_database()
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def append(self, name: str, rows: DataFrame, batch_rows: int = BATCH_ROWS) -> None:
        """Append rows by column name; each written file holds at most
        ``batch_rows`` rows.  A failing task fails the whole write."""
        cols = [f.name for f in self.spark.table(self._qualified(name)).schema.fields]
        rows.select(*[f"`{c}`" for c in cols]).write.option("maxRecordsPerFile", batch_rows).insertInto(
            self._qualified(name)
        )

    def overwrite(self, name: str, rows: DataFrame, batch_rows: int = BATCH_ROWS, stored: bool = False) -> None:
        """Replace all rows.  ``rows`` may be computed from the target itself, unless
        they are said to be ``stored`` elsewhere, which saves writing them twice."""
        if not stored:
            path = fresh_dir(self.spark, "overwrite")
            rows.write.parquet(path)
            rows = self.spark.read.schema(rows.schema).parquet(path)
        cols = [f"`{f.name}`" for f in self.spark.table(self._qualified(name)).schema.fields]
        rows.select(cols).write.option("maxRecordsPerFile", batch_rows).insertInto(self._qualified(name), overwrite=True)

    def read(self, name: str, split_column: str | None = None, parts: int | None = None) -> DataFrame:
        """All rows of a target; parquet files are read in parallel splits."""
        return self.spark.table(self._qualified(name))

    def count(self, name: str) -> int:
        return self.read(name).count()


def _quoted(text: str) -> str:
    """Text as an SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


class JdbcTarget:
    """Targets in a relational database reached over JDBC."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        schema: str = "public",
        isolation_level: str = "REPEATABLE_READ",
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.schema = schema
        self.isolation_level = isolation_level

    def _table(self, name: str) -> str:
        if not self.schema:
            return name
        return f"{self.schema}.{quote_ident(name.lower())}"

    def execute(self, statement: str) -> None:
        """Run one DDL statement on its own connection, committed or rolled back."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                stmt.execute(statement)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def create(self, spec: TableSpec) -> None:
        """Execute the catalog's target DDL; fails if the table exists."""
        self.execute(spec.target_ddl(self.schema))

    def exists(self, name: str) -> bool:
        """Whether the database's catalog lists the table."""
        where = f"table_name = {_quoted(name.lower())}"
        if self.schema:
            where += f" AND table_schema = {_quoted(self.schema)}"
        listed = f"(SELECT table_name FROM information_schema.tables WHERE {where}) t"
        return bool(self.spark.read.jdbc(self.url, listed, properties=self.properties).take(1))

    def drop(self, name: str) -> None:
        self.execute(f"DROP TABLE IF EXISTS {self._table(name)}")

    def append(self, name: str, rows: DataFrame, batch_rows: int = BATCH_ROWS) -> None:
        (
            rows.write.option("batchsize", batch_rows)
            .option("isolationLevel", self.isolation_level)
            .jdbc(self.url, self._table(name), mode="append", properties=self.properties)
        )

    def overwrite(self, name: str, rows: DataFrame, batch_rows: int = BATCH_ROWS, stored: bool = False) -> None:
        """Replace all rows.  ``rows`` may be computed from the target itself, unless
        they are said to be ``stored`` elsewhere, which saves writing them twice."""
        if not stored:
            path = fresh_dir(self.spark, "overwrite")
            rows.write.parquet(path)
            rows = self.spark.read.schema(rows.schema).parquet(path)
        self.execute(f"DELETE FROM {self._table(name)}")
        self.append(name, rows, batch_rows)

    def read(self, name: str, split_column: str | None = None, parts: int | None = None) -> DataFrame:
        """Read a table; with ``split_column`` the read runs in ``parts``
        parallel range queries between the column's bounds."""
        if split_column is None:
            return self.spark.read.jdbc(self.url, self._table(name), properties=self.properties)
        bounds = self.spark.read.jdbc(
            self.url,
            f"(SELECT MIN({quote_ident(split_column)}) AS lo, MAX({quote_ident(split_column)}) AS hi "
            f"FROM {self._table(name)}) b",
            properties=self.properties,
        ).first()
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is None:
            return self.spark.read.jdbc(self.url, self._table(name), properties=self.properties)
        return self.spark.read.jdbc(
            self.url,
            self._table(name),
            column=split_column,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=parts or self.spark.sparkContext.defaultParallelism,
            properties=self.properties,
        )

    def count(self, name: str) -> int:
        return self.read(name).count()


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split_column: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Snapshot a whole relational source table, optionally split on a key."""
    return JdbcTarget(spark, url, properties, schema="").read(table, split_column, parts)
