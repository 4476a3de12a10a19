"""What dates that were lost in casts mean, from how their column writes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import Catalog
from stagewise.functions.casts import cast_text, strip_blanks
from stagewise.operators.cells import column_cells, select_columns

MONTHS = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

# Three parts with the same separator twice, then perhaps a time.
_PARTS = r"^([0-9]+|[A-Za-z]+)([-/. ])([0-9]+|[A-Za-z]+)\2([0-9]+)(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"


def _day(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]{1,2}$"), text.cast("int"))


def _month(text: Column) -> Column:
    """A month's number from one or two digits, its English name or the first three letters."""
    name = F.lower(text)
    by_name = F.greatest(
        F.array_position(F.lit(MONTHS), name), F.array_position(F.lit([month[:3] for month in MONTHS]), name)
    )
    return F.coalesce(_day(text), F.when(by_name > 0, by_name.cast("int")))


def readings(text: Column) -> Column:
    """Struct of the times that a text gives read day first, month first and year first.

    Each is NULL where the text, outer blanks ignored, is no real date and time in that order.
    """
    text = strip_blanks(text)
    first, second, third, hour, minute, sec = (F.regexp_extract(text, _PARTS, i) for i in (1, 3, 4, 5, 6, 7))
    times = [F.when(part == "", 0).otherwise(part.try_cast("int")) for part in (hour, minute, sec)]
    full_year = F.when(first.rlike("^[0-9]{4}$"), first.cast("int"))
    last_year = F.when(third.rlike("^[0-9]{4}$"), third.cast("int")).when(
        third.rlike("^[0-9]{2}$"), F.lit(2000) + third.cast("int")
    )

    def real(year: Column, month: Column, day: Column) -> Column:
        # A second of 60 would count as the next minute.
        return F.when(times[2] < 60, F.try_make_timestamp_ntz(year, month, day, *times))

    return F.struct(
        real(last_year, _month(second), _day(first)).alias("day_first"),
        real(last_year, _month(first), _day(second)).alias("month_first"),
        real(full_year, _month(second), _day(third)).alias("year_first"),
    )


def recovered_dates(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Every distinct text that no date or time column could take, with the time meant.

    A text that day first and month first read differently follows the order that can read
    more of its column's failing records; on a tie it stays NULL.
    """
    columns = select_columns(catalog, lambda t, c: isinstance(c.data_type, (T.DateType, T.TimestampNTZType)))
    lost = column_cells(
        staged,
        catalog,
        columns,
        {"raw_value": lambda t, c, raw: F.when(cast_text(raw, c.data_type).isNull(), raw)},
    ).filter("raw_value is not null")
    column = ["table_name", "col_name"]
    texts = lost.groupBy(*column, "raw_value").agg(F.count("*").alias("records"))
    texts = texts.withColumn("read", readings(F.col("raw_value")))
    habits = texts.groupBy(*column).agg(
        *(F.sum(F.when(F.col(f"read.{o}").isNotNull(), F.col("records")).otherwise(0)).alias(o) for o in ("day_first", "month_first"))
    )
    day, month = F.col("read.day_first"), F.col("read.month_first")
    ambiguous = day.isNotNull() & month.isNotNull() & (day != month)
    usual = F.when(F.col("day_first") > F.col("month_first"), day).when(F.col("day_first") < F.col("month_first"), month)
    meant = F.when(ambiguous, usual).otherwise(F.coalesce(day, month, F.col("read.year_first")))
    return texts.join(habits, column).select(*column, "raw_value", "records", meant.alias("recovered"))
