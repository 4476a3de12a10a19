"""Read-only jobs over a folder of tables: conform, catalog, staging, tasks.

Every job takes a SparkSession and the folder holding the parquet tables
(``source_catalog``, ``staged_records``, ``task_polls``, ``load_runs``) and
returns a DataFrame.  Jobs about one table use the table named in their
signature; callers may pass another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import Catalog
from stagewise.functions.plan import filter_computed
from stagewise.operators import catalog_report, conform, quality, runs, staging, state, tasks
from stagewise.operators.cells import catalog_tables_frame
from stagewise.operators.hierarchy import manager_chains
from stagewise.operators.sampling import priority_sample
from stagewise.plans import loads
from stagewise.sources.staged import parse_table, read_catalog, read_staged, read_staged_records, read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[Catalog, DataFrame]:
    return read_catalog(spark, data_dir), read_staged_records(spark, data_dir)


# --- parsing and typing one table ------------------------------------------


def read_staged_job(spark: SparkSession, data_dir: str, table: str = "fuel_logs") -> DataFrame:
    """Every parsed record of one table as text bound to catalog order."""
    catalog, staged = _inputs(spark, data_dir)
    return read_staged(staged, catalog[table])


def drop_marker_job(spark: SparkSession, data_dir: str, table: str = "route_legs") -> DataFrame:
    """Parsed records of a marked table with only the leading marker removed."""
    catalog, staged = _inputs(spark, data_dir)
    return conform.drop_marker(parse_table(staged, catalog[table]), catalog[table])


def bind_columns_job(spark: SparkSession, data_dir: str, table: str = "holiday_calendar") -> DataFrame:
    """Parsed records of an unmarked table named by catalog position."""
    catalog, staged = _inputs(spark, data_dir)
    return conform.bind_columns(parse_table(staged, catalog[table]), catalog[table])


def cast_columns_job(spark: SparkSession, data_dir: str, table: str = "staff") -> DataFrame:
    """Typed rows of a table: cast by the catalog, strings cut to 30."""
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog[table]
    named = conform.drop_marker(parse_table(staged, spec), spec)
    return conform.cast_columns(named, spec)


def normalize_id_columns_job(spark: SparkSession, data_dir: str, table: str = "shifts") -> DataFrame:
    """Typed rows of a table whose ID-named columns include money amounts."""
    return cast_columns_job(spark, data_dir, table)


def truncate_strings_job(spark: SparkSession, data_dir: str, table: str = "audit_notes") -> DataFrame:
    """Typed rows with every string column cut to its first 30 characters."""
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog[table]
    typed = conform.cast_columns(conform.drop_marker(parse_table(staged, spec), spec), spec, max_chars=None)
    return conform.truncate_strings(typed)


def json_column_decode_job(spark: SparkSession, data_dir: str, table: str = "sensor_batches") -> DataFrame:
    """Typed rows with JSON text columns decoded to their nested types."""
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog[table]
    named = conform.drop_marker(parse_table(staged, spec), spec)
    out = conform.decode_json_columns(named, spec)
    keep = [c.name for c in spec.data_columns if c.name not in ("captured",)]
    return out.select(*keep)


# --- catalog ---------------------------------------------------------------


def catalog_type_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine type and target type of every catalog column."""
    return catalog_report.catalog_type_mapping(read_table(spark, data_dir, "source_catalog"))


def target_ddl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """CREATE TABLE statement of every catalog table's target."""
    return catalog_report.target_ddl(read_table(spark, data_dir, "source_catalog"))


def catalog_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries that would load wrongly or give invalid target DDL."""
    return catalog_report.catalog_issues(read_table(spark, data_dir, "source_catalog"))


# --- staging area ----------------------------------------------------------


def staging_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return staging.staging_inventory(staged, catalog_tables_frame(spark, catalog))


def file_skew_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return staging.file_skew_report(staged, catalog_tables_frame(spark, catalog))


def record_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with missing record numbers."""
    catalog, staged = _inputs(spark, data_dir)
    return staging.record_gap_report(staged, catalog_tables_frame(spark, catalog))


def redelivered_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.redelivered_files(read_staged_records(spark, data_dir))


def change_volume_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return staging.change_volume_by_hour(staged, catalog)


def late_change_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return staging.late_change_report(staged, catalog, catalog_tables_frame(spark, catalog))


def commit_latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return staging.commit_latency_quantiles(staged, catalog)


def change_order_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return staging.change_order_audit(staged, catalog)


# --- change replay ---------------------------------------------------------


def cdc_merge_upsert_job(spark: SparkSession, data_dir: str, table: str = "work_orders") -> DataFrame:
    """Current state of a table from its full load and change records."""
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog[table]
    return state.merge_upsert(state.typed_changes(staged, spec), spec)


def scd2_history_job(spark: SparkSession, data_dir: str, table: str = "work_orders") -> DataFrame:
    """Version history with validity intervals of every key of a table."""
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog[table]
    return state.scd2_history(
        state.typed_changes(staged, spec), spec, ["status", "labor_hours", "parts_cost"]
    )


def work_order_vehicle_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each work order with its vehicle as it was at that time."""
    catalog, staged = _inputs(spark, data_dir)
    orders, vehicles = catalog["work_orders"], catalog["vehicles"]
    versions = state.distinct_versions(state.typed_changes(staged, orders), orders)
    found = state.state_as_of(
        versions, orders, state.typed_changes(staged, vehicles), vehicles, ["depot_id", "odometer_km", "in_service"]
    )
    return found.withColumnRenamed("since", "vehicle_from")


def ledger_audit_sample_job(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Up to ``size`` current ledger entries per currency, with the amount each stands for."""
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog["ledger_entries"]
    current = state.merge_upsert(state.typed_changes(staged, spec), spec)
    entries = filter_computed(current.select("currency", "entry_id", "amount"), F.col("amount") != 0)
    return priority_sample(entries, "currency", "entry_id", "amount", size)


def deleted_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return state.deleted_keys(staged, catalog)


def current_state_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return state.current_state_counts(staged, catalog, catalog_tables_frame(spark, catalog))


def hot_keys_by_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return state.hot_keys_by_changes(staged, catalog)


def primary_key_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return state.primary_key_duplicates(staged, catalog)


def approx_distinct_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return state.approx_distinct_keys(staged, catalog)


def orphan_vehicle_refs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle references of current rows that match no current vehicle."""
    catalog, staged = _inputs(spark, data_dir)

    def current(name: str) -> DataFrame:
        spec = catalog[name]
        return state.merge_upsert(state.typed_changes(staged, spec), spec)

    children = {name: current(name) for name in ("work_orders", "fuel_logs", "sensor_batches")}
    return state.orphan_references(children, current("vehicles"), "vehicle_id")


def manager_chain_check_job(spark: SparkSession, data_dir: str, table: str = "staff") -> DataFrame:
    """Top and depth of every current employee's manager chain, or a loop."""
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog[table]
    current = state.merge_upsert(state.typed_changes(staged, spec), spec)
    return manager_chains(current, "emp_id", "manager_id")


# --- column quality --------------------------------------------------------


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.column_profile(staged, catalog)


def approx_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.approx_column_profile(staged, catalog)


def cast_failure_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.cast_failure_summary(spark, staged, catalog)


def truncation_loss_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.truncation_loss_report(staged, catalog)


def target_type_conformance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.target_type_conformance(staged, catalog)


def bad_json_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.bad_json_values(staged, catalog)


def numeric_rounding_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.numeric_rounding_loss(staged, catalog)


def inferred_text_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, staged = _inputs(spark, data_dir)
    return quality.inferred_text_types(staged, catalog)


# --- replication tasks and load runs ---------------------------------------


def extract_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.extract_gate(read_table(spark, data_dir, "task_polls"))


def stuck_tasks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.stuck_tasks(read_table(spark, data_dir, "task_polls"))


def task_duration_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.task_duration_summary(read_table(spark, data_dir, "task_polls"))


def mapping_rule_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.mapping_rules(tasks.latest_polls(read_table(spark, data_dir, "task_polls")))


def selected_table_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.selected_table_names(read_table(spark, data_dir, "task_polls"))


def check_table_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.check_table_names(read_table(spark, data_dir, "load_runs"))


def run_history_by_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    return runs.run_history_by_table(read_table(spark, data_dir, "load_runs"), catalog_tables_frame(spark, catalog))


def stale_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each table's last successful load lags behind its staged records."""
    catalog, staged = _inputs(spark, data_dir)
    return runs.stale_targets(read_table(spark, data_dir, "load_runs"), staged, catalog_tables_frame(spark, catalog))


def run_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_duration_stats(read_table(spark, data_dir, "load_runs"))


def premature_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.premature_loads(read_table(spark, data_dir, "load_runs"), read_table(spark, data_dir, "task_polls"))


def extract_load_followup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which completed extracts were loaded, how soon, and which never."""
    return runs.extract_load_followup(
        read_table(spark, data_dir, "task_polls"), read_table(spark, data_dir, "load_runs")
    )


def restart_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    return runs.restart_after_stop(read_table(spark, data_dir, "load_runs"), catalog_tables_frame(spark, catalog))


def table_name_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    return runs.table_name_resolution(
        read_table(spark, data_dir, "task_polls"),
        read_table(spark, data_dir, "load_runs"),
        catalog_tables_frame(spark, catalog),
    )


# --- quarantines -------------------------------------------------------------


def _quarantine(spark: SparkSession, rows: DataFrame, purpose: str, out_dir: str | None) -> DataFrame:
    """Write quarantined rows as parquet and return them read back."""
    from stagewise.session import fresh_dir

    path = out_dir or fresh_dir(spark, purpose)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def record_width_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine records whose field count differs from the catalog width."""
    catalog, staged = _inputs(spark, data_dir)
    bad = staging.record_width_audit(staged, catalog_tables_frame(spark, catalog))
    return _quarantine(spark, bad, "width-quarantine", out_dir)


def cast_failure_quarantine_job(
    spark: SparkSession, data_dir: str, table: str = "work_orders", out_dir: str | None = None, target=None
) -> DataFrame:
    """Quarantine every value of one table lost to its cast, with its origin.

    The typed rows are loaded regardless, into ``target`` or a fresh one.
    """
    catalog, staged = _inputs(spark, data_dir)
    spec = catalog[table]
    loads.create_and_load(target or loads.fresh_target(spark), spec, conform.typed_rows(staged, spec))
    sub = Catalog({table: spec})
    return _quarantine(spark, quality.cast_failure_quarantine(staged, sub), "cast-quarantine", out_dir)


def task_completion_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each running task's full load is expected to complete."""
    return tasks.completion_forecast(read_table(spark, data_dir, "task_polls"))
