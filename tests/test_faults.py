"""Failed loads, malformed JSON, carriage returns and time zones."""

from pathlib import Path

import pytest

from stagewise.catalog import Catalog, ColumnSpec, TableSpec
from stagewise.operators.cells import catalog_tables_frame
from stagewise.operators.staging import change_volume_by_hour
from stagewise.operators.state import approx_distinct_keys, current_state_counts, orphan_references
from stagewise.plans import incremental, loads, reports
from stagewise.sources.staged import read_catalog, read_staged_records, read_table


def test_bad_name_creates_no_database(spark, small_dir):
    before = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    with pytest.raises(ValueError):
        loads.table_load_job(spark, small_dir, "bad; name")
    assert {r[0] for r in spark.sql("SHOW DATABASES").collect()} == before


def test_failed_write_is_retried_on_a_fresh_target(spark, small_dir):
    catalog, staged = read_catalog(spark, small_dir), read_table(spark, small_dir, "staged_records")
    target = loads.fresh_target(spark)
    append, calls = target.append, []

    def fails_once(name, rows, batch_rows):
        append(name, rows, batch_rows)
        calls.append(name)
        if len(calls) == 1:
            raise OSError("connection lost\nand more")

    target.append = fails_once
    first, second = loads.load_with_retries(spark, catalog, staged, "depots", target).orderBy("attempt").collect()
    assert not first.matches and first.error == "OSError: connection lost"
    assert second.matches and second.source_rows == second.target_rows > 0
    with pytest.raises(ValueError):
        loads.load_with_retries(spark, catalog, staged, "depots", target)


def test_plans_do_not_depend_on_the_number_of_cores(spark, small_dir):
    assert read_staged_records(spark, small_dir).rdd.getNumPartitions() == 1
    assert read_staged_records(spark, small_dir, parse_tasks=5).rdd.getNumPartitions() == 5


def test_orphans_are_counted_before_the_join(spark):
    child = spark.createDataFrame([("v1",)] * 50 + [("v2",), (None,)], "vehicle_id string")
    parent = spark.createDataFrame([("v2",)], "vehicle_id string")
    found = orphan_references({"trips": child}, parent).collect()
    assert [(r.table_name, r.vehicle_id, r["rows"]) for r in found] == [("trips", "v1", 50)]


def test_quarantine_loads_the_typed_rows_too(spark, small_dir):
    catalog, staged = read_catalog(spark, small_dir), read_table(spark, small_dir, "staged_records")
    target = loads.fresh_target(spark)
    lost = reports.cast_failure_quarantine_job(spark, small_dir, "work_orders", target=target)
    assert lost.count() > 0
    assert target.count("work_orders") == loads.source_row_count(staged, catalog["work_orders"])


def test_redelivery_under_another_key_is_one_change(spark):
    spec = TableSpec("t", "/t/", tuple(ColumnSpec(*c) for c in (("op", 0, "string"), ("commit_ts", 1, "timestamp"), ("k", 2, "int"))))
    catalog = Catalog({"t": spec})
    # Made-up delivery and its altered copy.
    records = [("/t/", "f", 1, None, f"I,2026-01-05 10:00:00,{key}") for key in (1, 2)]
    staged = spark.createDataFrame(
        records, "location string, file_name string, record_no long, staged_at timestamp, record string"
    )
    assert tuple(current_state_counts(staged, catalog, catalog_tables_frame(spark, catalog)).first()) == ("t", 2, 0, 1)


def test_partitioned_targets_get_one_file_per_small_partition(spark, small_dir, scratch):
    catalog = read_catalog(spark, small_dir)
    one = Catalog({"work_orders": catalog["work_orders"]})
    staged = read_staged_records(spark, small_dir, parse_tasks=6)
    loads.typed_archive_export(staged, one, f"{scratch}/archive")
    incremental.incremental_load(staged, one, f"{scratch}/state", run_id=1)
    for root in (f"{scratch}/archive/table_name=work_orders", f"{scratch}/state/targets/work_orders"):
        files = [path.parent for path in Path(root).rglob("*.parquet")]
        assert len(files) == len(set(files)) > 1
