"""Loads into targets, write partitioning, incremental and streaming loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stagewise.operators.partitioning import exact_row_partitions, partition_sizes, row_budget_partitions
from stagewise.plans import loads
from stagewise.sources.staged import read_catalog, read_table


@pytest.mark.parametrize(
    "rows,parts", [(0, 1), (9899, 1), (9900, 2), (19799, 2), (19800, 3), (60000, 7), (600000, 61)]
)
def test_row_budget_formula(rows, parts):
    assert row_budget_partitions(rows) == parts


def test_exact_budget_caps_every_partition(spark):
    df = spark.range(98999).repartition(64)
    parted, parts = exact_row_partitions(df)
    sizes = sorted(r["rows"] for r in partition_sizes(parted).collect())
    assert parts == 10 and sum(sizes) == 98999
    assert max(sizes) == 9900 and sizes.count(9900) == 9
    assert parted.select("id").distinct().count() == 98999


def test_create_append_replace(spark, small_dir):
    catalog = read_catalog(spark, small_dir)
    staged = read_table(spark, small_dir, "staged_records")
    spec = catalog["depots"]
    rows = loads.typed_rows(staged, spec)
    n = loads.source_row_count(staged, spec)
    target = loads.fresh_target(spark)
    loads.create_and_load(target, spec, rows, n)
    assert target.count("depots") == n
    with pytest.raises(Exception):
        loads.create_and_load(target, spec, rows, n)
    target.append("depots", rows)
    assert target.count("depots") == 2 * n
    loads.replace_load(target, spec, rows, n)
    loads.replace_load(target, spec, rows, n)
    assert target.count("depots") == n
    back = target.read("depots")
    assert dict(back.dtypes)["capacity"] == "smallint" and dict(back.dtypes)["total"] == "decimal(10,0)"


def test_partial_and_doubled_loads_do_not_match(spark):
    assert loads.LoadReport("t", 5, 5).matches
    for source, target in ((5, 4), (5, 10), (5, None), (None, None)):
        assert not loads.LoadReport("t", source, target).matches


def test_counts_tell_a_damaged_target(spark, small_dir, monkeypatch):
    def damaged(target, spec, rows, source_rows=None, exact=False):
        target.create(spec)
        target.append(spec.name, rows.unionByName(rows) if spec.name == "depots" else rows.limit(3))

    monkeypatch.setattr(loads, "create_and_load", damaged)
    report = {r.table_name: r for r in loads.reconcile_counts_job(spark, small_dir).collect()}
    assert report["depots"].target_rows == 2 * report["depots"].source_rows
    assert not report["depots"].matches and not report["staff"].matches


def test_load_job_rejects_bad_names(spark, small_dir):
    catalog = read_catalog(spark, small_dir)
    staged = read_table(spark, small_dir, "staged_records")
    for bad in ["work_orders;drop", "", "nope"]:
        with pytest.raises((ValueError, KeyError)):
            loads.load_table(spark, catalog, staged, bad, loads.fresh_target(spark))
    report = loads.load_table(spark, catalog, staged, "WORK_ORDERS", loads.fresh_target(spark))
    assert report.matches and report.table_name == "work_orders"


def test_incremental_load_survives_a_stop(spark, small_dir):
    from stagewise.plans import incremental

    catalog = read_catalog(spark, small_dir)
    staged = read_table(spark, small_dir, "staged_records")
    root = incremental.fresh_dir(spark, "incremental-test")
    cut = staged.agg(F.percentile_approx("staged_at", 0.3)).first()[0]
    incremental.incremental_load(staged, catalog, root, run_id=1, as_of=cut)

    # A second run stops after writing the targets, before the ledger.
    pending = incremental.pending_deliveries(staged, catalog, root)
    incremental.write_deliveries(staged, catalog, root, pending)
    incremental.incremental_load(staged, catalog, root, run_id=3)
    assert incremental.incremental_load(staged, catalog, root, run_id=4) == 0
    got = {r.table_name: (r.deliveries, r.rows) for r in incremental.incremental_report(spark, catalog, root).collect()}
    for spec in catalog:
        mine = staged.filter(F.col("location") == spec.location)
        deliveries = mine.select("file_name", "staged_at").distinct().count()
        rows = mine.filter("record != ''").select("file_name", "record_no", "staged_at").distinct().count()
        assert got[spec.name] == (deliveries, rows), spec.name


def test_next_in_order_splits_a_hot_key(spark):
    from stagewise.operators.ordering import with_next

    # One key holds most rows; the others have a few each.
    rows = [("hot", i) for i in range(5000)] + [(f"k{j}", i) for j in range(50) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int")
    got = with_next(df, "k", ["t"], "t", "nxt", partitions=16)
    assert got.count() == len(rows)
    bad = got.filter(
        ((F.col("k") == "hot") & (F.col("t") < 4999) & (F.col("nxt") != F.col("t") + 1))
        | ((F.col("k") != "hot") & (F.col("t") < 2) & (F.col("nxt") != F.col("t") + 1))
        | ((F.col("k") == "hot") & (F.col("t") == 4999) & F.col("nxt").isNotNull())
        | ((F.col("k") != "hot") & (F.col("t") == 2) & F.col("nxt").isNotNull())
    )
    assert bad.count() == 0
    spread = df.repartitionByRange(16, "k", "t").filter(F.col("k") == "hot").select(F.spark_partition_id()).distinct()
    assert spread.count() > 1


def test_all_tables_load_isolates_a_failing_table(spark, small_dir):
    catalog = read_catalog(spark, small_dir)
    staged = read_table(spark, small_dir, "staged_records")
    target = loads.fresh_target(spark)
    # A target that already exists makes that table's load fail.
    target.create(catalog["depots"])
    report = {r.table_name: r for r in loads.all_tables_load(spark, catalog, staged, target).collect()}
    assert len(report) == len(catalog)
    assert report["depots"].error is not None and not report["depots"].matches
    assert report["depots"].target_rows is None
    others = [r for name, r in report.items() if name != "depots"]
    assert all(r.matches and r.error is None for r in others)
