"""Lenient casts: the typing rules of staged text."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions import casts


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_numbers_drop_fractions_and_reject_exponents(spark):
    values = ["12.7", "12.0", " 42 ", "-3.9", "1e3", "9223372036854775808", "abc", ".5", "123.", "+7", None, "NULL", "."]
    got = run(spark, values, lambda c: casts.to_integral(c, T.LongType()))
    assert got == [12, 12, 42, -3, None, None, None, 0, 123, 7, None, None, None]


def test_int_and_smallint_ranges(spark):
    assert run(spark, ["2147483648", "2147483647"], lambda c: casts.to_integral(c, T.IntegerType())) == [None, 2147483647]
    assert run(spark, ["32768", "-32768"], lambda c: casts.to_integral(c, T.ShortType())) == [None, -32768]


def test_decimals_round_half_up_and_null_on_overflow(spark):
    values = ["1.005", "1234.5", "1e2", " 2.5 ", "n/a", "99.995", "999.995", "-0.005"]
    got = run(spark, values, lambda c: casts.to_decimal(c, 5, 2))
    assert got == [
        Decimal("1.01"), None, Decimal("100.00"), Decimal("2.50"), None, Decimal("100.00"), None, Decimal("-0.01")
    ]


def test_doubles_accept_special_words(spark):
    got = run(spark, ["NaN", "Infinity", "-inf", "1.5e3", "x", " 2 "], casts.to_double)
    assert math.isnan(got[0]) and got[1] == math.inf and got[2] == -math.inf
    assert got[3:] == [1500.0, None, 2.0]


def test_boolean_words(spark):
    values = ["Y", "0", "on", "TRUE", "no", "t", "F", "yes", "1", "2", None]
    assert run(spark, values, casts.to_boolean) == [True, False, None, True, False, True, False, True, True, None, None]


def test_timestamps_shift_offsets_to_utc(spark):
    values = [
        "2024-01-02 03:04:05.123456789",
        "2024-01-02 03:04:05+02:00",
        "2024-01-02T03:04:05Z",
        "2021-06-30",
        "02-JAN-24",
        "2024-02-30",
        "2026-02-30 10:00:00",
        "not a date",
        "2024-01-02 03:04:05 -0130",
        "2024-01-05",
    ]
    got = run(spark, values, casts.to_utc_timestamp_ntz)
    assert got == [
        dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
        dt.datetime(2024, 1, 2, 1, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2021, 6, 30),
        None,
        None,
        None,
        None,
        dt.datetime(2024, 1, 2, 4, 34, 5),
        dt.datetime(2024, 1, 5),
    ]


def test_dates_take_the_utc_day(spark):
    got = run(spark, ["2026-01-05 23:30:00-02:00", "2026-01-05"], casts.to_utc_date)
    assert got == [dt.date(2026, 1, 6), dt.date(2026, 1, 5)]


def test_cut_counts_code_points(spark):
    text = "é" * 40 + "\n"
    got = run(spark, [text, "short", None], lambda c: casts.cut(c, 30))
    assert got == ["é" * 30, "short", None]


def test_casts_never_raise_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        got = run(spark, ["x", "1e999", "2026-13-01"], lambda c: casts.to_integral(c))
        assert got == [None, None, None]
        assert run(spark, ["2026-13-01"], casts.to_utc_timestamp_ntz) == [None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "name,ctype,engine,ddl",
    [
        ("order_id", "decimal(38,10)", "bigint", "BIGINT"),
        ("paid_amount", "decimal(12,2)", "bigint", "BIGINT"),
        ("uuid", "string", "string", "VARCHAR(30)"),
        ("dept_id", "varchar(12)", "string", "VARCHAR(12)"),
        ("is_valid", "boolean", "string", "VARCHAR(30)"),
        ("width", "double", "string", "VARCHAR(30)"),
        ("price", "DECIMAL(8, 2)", "decimal(8,2)", "NUMERIC(8,2)"),
        ("units", "decimal(5)", "decimal(5,0)", "NUMERIC(5,0)"),
        ("total", "decimal", "decimal(10,0)", "NUMERIC(10,0)"),
        ("qty", "int", "int", "INTEGER"),
        ("rank", "integer", "int", "INTEGER"),
        ("ratio", "float", "double", "REAL"),
        ("born", "date", "date", "DATE"),
        ("code", "char(2)", "string", "CHAR(2)"),
        ("memo", "varchar", "string", "VARCHAR(255)"),
        ("age", "smallint", "string", "VARCHAR(255)"),
        ("capacity", "small", "smallint", "SMALLINT"),
        ("tags", "array<string>", "string", "VARCHAR(255)"),
        ("bag", "array", "string", "TEXT[]"),
        ("attrs", "map", "string", "JSONB"),
        ("blob", "binary", "string", "BYTEA"),
        ("closed", "timestamp(6)", "timestamp", "TIMESTAMP"),
        ("flag", "char", "string", "CHAR(1)"),
        ("ref_id", "char", "string", "CHAR(1)"),
        ("note_id", "varchar", "string", "VARCHAR(30)"),
    ],
)
def test_type_rules(name, ctype, engine, ddl):
    from stagewise.catalog import engine_type, engine_type_name, target_type

    assert engine_type_name(engine_type(name, ctype)) == engine
    assert target_type(name, ctype) == ddl


def test_readings_of_dates_in_other_formats(spark):
    import datetime as dt

    from stagewise.operators.dates import readings

    expected = {
        "05-JAN-26": (dt.datetime(2026, 1, 5), None, None),
        " 5 January 2026 07:08 ": (dt.datetime(2026, 1, 5, 7, 8), None, None),
        "jan/5/2026": (None, dt.datetime(2026, 1, 5), None),
        "03.04.2026 23:59:59": (dt.datetime(2026, 4, 3, 23, 59, 59), dt.datetime(2026, 3, 4, 23, 59, 59), None),
        "2026/1/31": (None, None, dt.datetime(2026, 1, 31)),
        **dict.fromkeys(
            ["2026-02-30", "26-01-31x", "1-2.2026", "1--2026", "32.1.2026", "1.1.26 24:00", "1.1.26 1:00", "1.1.26 00:00:60"]
            + ["janu-1-2026", "1.1.126", "n/a", "", None, "1-1-2026-1"],
            (None, None, None),
        ),
    }
    rows = spark.createDataFrame([(t,) for t in expected], "t string")
    got = {r.t: tuple(r.r) for r in rows.select("t", readings(F.col("t")).alias("r")).collect()}
    assert got == expected
