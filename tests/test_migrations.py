"""Folder loads, lossless loads, repairs, the cutover, and requested loads."""

import datetime as dt
import os
from dataclasses import replace

import pytest

from stagewise.catalog import Catalog, ColumnSpec, TableSpec
from stagewise.operators import constraints
from stagewise.operators.conform import typed_rows
from stagewise.operators.state import current_state_counts
from stagewise.plans import loads

STAGED = "location string, file_name string, record_no long, staged_at timestamp_ntz, record string"


def table(location, *columns):
    return TableSpec("t", location, tuple(ColumnSpec(n, i, kind) for i, (n, kind) in enumerate(columns)))


def staged_rows(spark, records, location="/t/"):
    return spark.createDataFrame([(location, "f", i, None, r) for i, r in enumerate(records)], STAGED)


def test_load_reads_the_csv_files_of_the_catalog_folder(spark, scratch):
    # Made-up files: line breaks, carriage returns and quotes inside fields, and blank lines.
    with open(f"{scratch}/a.csv", "w", newline="") as f:
        f.write('I,1,"two\r\nlines, one ""field"""\n\nI,2,plain\n')
    with open(f"{scratch}/b.csv", "w", newline="") as f:
        f.write('U,3,"a\rb\n\nc"\nI,2,plain')
    spec = table(scratch, ("op", "string"), ("k", "int"), ("note", "string"))
    target = loads.fresh_target(spark)
    report = loads.load_table(spark, Catalog({"t": spec}), None, "T", target)
    assert report.source_rows == report.target_rows == 4
    assert sorted(map(tuple, target.read("t").collect())) == [
        (1, 'two\r\nlines, one "field"'),
        (2, "plain"),
        (2, "plain"),
        (3, "a\rb\n\nc"),
    ]


def test_id_rules():
    paid = table("/t/", ("paid_amount", "decimal(8,2)"), ("trip_id", "decimal(8,0)"))
    kinds = {rule: [c.type_name for c in paid.with_id_rule(rule).columns] for rule in ("contains", "token", "off")}
    assert kinds == {
        "contains": ["bigint", "bigint"],
        "token": ["decimal(8,2)", "bigint"],
        "off": ["decimal(8,2)", "decimal(8,0)"],
    }


def test_keys_of_large_tables_are_first_tried_on_some_rows(spark, monkeypatch):
    rows = spark.range(2_000).selectExpr("id div 50 as a", "id % 50 as b", "id % 45 as c", "id div 1000 as d")
    expected, asked, count = constraints.unique_column_sets(rows), [], constraints._distinct_counts

    def counted(codes, sets):
        asked.extend(s for s in sets if len(s) > 1 and codes.count() == 2_000)
        return count(codes, sets)

    monkeypatch.setattr(constraints, "_distinct_counts", counted)
    monkeypatch.setattr(constraints, "PART_ROWS", 400)
    assert constraints.unique_column_sets(rows) == expected == [(("a", "b"), False)]
    # All columns together, and the key; sets in which many rows agree are ruled out before.
    assert set(asked) == {(0, 1, 2, 3), (0, 1)}


def test_rows_are_spread_evenly_by_budget(spark, scratch):
    from stagewise.operators.partitioning import partition_by_rows, partition_sizes

    sizes = [r["rows"] for r in partition_sizes(partition_by_rows(spark.range(0, 30_000, 1, 3))).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 3


def test_row_budget_job_writes_the_spread_rows(spark, small_dir, scratch):
    for r in loads.partition_by_row_budget_job(spark, small_dir, scratch).collect():
        folder = os.path.join(scratch, r.table_name)
        assert spark.read.parquet(folder).count() == r["rows"]
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == min(r.partitions, max(r["rows"], 1))
