"""Jobs equal their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pytest

from fleetreport.plans import daily, reference_sql, staged

TABLES = ["telemetry_messages", "customers", "fleet_groups", "parameter_catalogue", "staged_lines", "file_notices"]

CASES = {
    "filter_periodic": (daily.filter_periodic, reference_sql.FILTER_PERIODIC_SQL),
    "derive_columns": (daily.derive_columns, reference_sql.DERIVE_COLUMNS_SQL),
    "apply_mapping": (daily.apply_mapping, reference_sql.APPLY_MAPPING_SQL),
    "project_dimensions": (daily.project_dimensions, reference_sql.PROJECT_DIMENSIONS_SQL),
    "join_customer": (daily.join_customer, reference_sql.JOIN_CUSTOMER_SQL),
    "join_group": (daily.join_group, reference_sql.JOIN_GROUP_SQL),
    "join_subgroup": (daily.join_subgroup, reference_sql.JOIN_SUBGROUP_SQL),
    "staged_records": (daily.staged_records, reference_sql.STAGED_RECORDS_SQL),
    "rejected_messages": (daily.rejected_messages, reference_sql.REJECTED_MESSAGES_SQL),
    "unmatched_dimension_refs": (daily.unmatched_dimension_refs, reference_sql.UNMATCHED_DIMENSION_REFS_SQL),
    "report_keys": (daily.report_keys, reference_sql.REPORT_KEYS_SQL),
    "empty_report_keys": (daily.empty_report_keys, reference_sql.EMPTY_REPORT_KEYS_SQL),
    "number_report_keys": (daily.number_report_keys, reference_sql.NUMBER_REPORT_KEYS_SQL),
    "customer_name_merges": (daily.customer_name_merges, reference_sql.CUSTOMER_NAME_MERGES_SQL),
    "duplicate_group_ids": (daily.duplicate_group_ids, reference_sql.DUPLICATE_GROUP_IDS_SQL),
    "late_arrivals": (daily.late_arrivals, reference_sql.LATE_ARRIVALS_SQL),
    "repeated_messages": (daily.repeated_messages, reference_sql.REPEATED_MESSAGES_SQL),
    "samples_to_json": (daily.samples_to_json, reference_sql.SAMPLES_TO_JSON_SQL),
    "catalogue_columns": (daily.catalogue_columns, reference_sql.CATALOGUE_COLUMNS_SQL),
    "header_lines": (daily.header_lines, reference_sql.HEADER_LINES_SQL),
    "decode_file_path": (staged.decode_file_path, reference_sql.DECODE_FILE_PATH_SQL),
    "missing_notified_files": (staged.missing_notified_files, reference_sql.MISSING_NOTIFIED_FILES_SQL),
    "scan_day_partition": (daily.scan_latest_day, reference_sql.SCAN_DAY_PARTITION_SQL),
    "staged_file_inventory": (staged.staged_file_inventory, reference_sql.STAGED_FILE_INVENTORY_SQL),
    "last_record_serial": (daily.last_record_serial, reference_sql.LAST_RECORD_SERIAL_SQL),
    "serial_mismatch_reports": (daily.serial_mismatch_reports, reference_sql.SERIAL_MISMATCH_REPORTS_SQL),
    "staging_path": (daily.staging_path, reference_sql.STAGING_PATH_SQL),
    "report_file_name": (daily.report_file_name, reference_sql.REPORT_FILE_NAME_SQL),
    "report_path_collisions": (daily.report_path_collisions, reference_sql.REPORT_PATH_COLLISIONS_SQL),
    "nightly_staging_run": (daily.nightly_staging_run, reference_sql.NIGHTLY_STAGING_RUN_SQL),
    "first_record_metadata": (daily.first_record_metadata, reference_sql.FIRST_RECORD_METADATA_SQL),
    "run_summary": (daily.run_summary, reference_sql.RUN_SUMMARY_SQL),
    "ordered_series": (staged.ordered_series, reference_sql.ORDERED_SERIES_SQL),
    "skip_empty_samples": (staged.skip_empty_samples, reference_sql.SKIP_EMPTY_SAMPLES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v != v:
        return None
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="session")
def utc_spark(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(utc_spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(utc_spark, folder).collect())
    assert got == expected
