"""Write transactions under limits on rows and bytes."""

import os
import random

import pytest
from pyspark.sql import functions as F

from stagewise.catalog import Catalog, ColumnSpec, TableSpec
from stagewise.operators import transactions
from stagewise.operators.partitioning import dense_row_index
from stagewise.plans import loads


def one_by_one(sizes, max_rows, max_bytes):
    """(rows, bytes) of each transaction, filled row by row."""
    found = []
    for size in sizes:
        if not found or found[-1][0] == max_rows or found[-1][1] + size > max_bytes:
            found.append([0, 0])
        found[-1][0] += 1
        found[-1][1] += size
    return [tuple(f) for f in found]


def test_cuts_equal_those_of_a_loop(spark):
    draw = random.Random(4)
    tables = {
        "even": [10] * 173,
        "mixed": [draw.choice([1, 5, 40, 99, 100, 101, 500]) for _ in range(400)],
        "huge": [1000] * 60,
        "tiny": [1] * 100,
        "one": [7],
        "chunk": [3] * 50,
    }
    rows = [(name, i, size) for name, sizes in tables.items() for i, size in enumerate(sizes)]
    draw.shuffle(rows)
    sizes = spark.createDataFrame(rows, "table_name string, index long, size long").repartition(5)
    plan = transactions.plan_transactions(sizes, max_rows=13, max_bytes=100, chunk_rows=50)
    found = plan.orderBy("table_name", "transaction_no").collect()
    for name, expected in ((name, one_by_one(s, 13, 100)) for name, s in tables.items()):
        own = [r for r in found if r.table_name == name]
        assert [(r["rows"], r.bytes) for r in own] == expected
        assert [r.transaction_no for r in own] == list(range(len(expected)))
    assert transactions.plan_transactions(sizes.limit(0)).collect() == []

    assigned = transactions.assign_transactions(sizes, plan).groupBy("table_name", "transaction_no").count()
    assert {(r.table_name, r.transaction_no, r["count"]) for r in assigned.collect()} == {
        (r.table_name, r.transaction_no, r["rows"]) for r in found
    }


def test_numbers_within_groups_follow_the_order(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id").repartitionByRange(7, "g", "id")
    numbered = dense_row_index(rows.sortWithinPartitions("g", "id"), "n", ["g"]).collect()
    assert len(numbered) == 1000 and all(r.n == r.id // 3 for r in numbered)


@pytest.mark.parametrize("rows", [0, 9_900, 25_000])
def test_exact_loads_cap_each_write(spark, scratch, rows):
    from stagewise.catalog import Catalog, ColumnSpec, TableSpec

    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.writelines(f"I,{i}\n" for i in range(rows))
    spec = TableSpec("t", scratch, (ColumnSpec("op", 0, "string"), ColumnSpec("k", 1, "int")))
    target = loads.fresh_target(spark)
    assert loads.load_table(spark, Catalog({"t": spec}), None, "t", target, exact=True).source_rows == rows
    files = [r.n for r in target.read("t").groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert sum(files) == rows and sorted(files, reverse=True) == [9_900] * (rows // 9_900) + [rows % 9_900] * (rows % 9_900 > 0)


def one_table(spark, n):
    columns = (ColumnSpec("code", 0, "STRING"), ColumnSpec("note", 1, "STRING"))
    rows = [("/t/", "LOAD1.csv", i, None, f"c{i % 70},n{i}") for i in range(n)]
    schema = "location string, file_name string, record_no long, staged_at timestamp_ntz, record string"
    return spark.createDataFrame(rows, schema), Catalog({"t": TableSpec("t", "/t/", columns)})
