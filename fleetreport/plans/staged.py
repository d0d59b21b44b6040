"""Jobs over staged files and their arrival notices: per-line checks, per-file reports.

The staged files are given as a table of lines (file path, line number, line
text, landing time); :mod:`fleetreport.sources.files` reads the same shape
from a folder of real files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.operators import catalogue as cat
from fleetreport.operators import staged_files as sf
from fleetreport.sources import tables


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return sf.parse_staged_lines(tables.spread(tables.staged_lines(spark, folder)))


def _params(spark: SparkSession, folder: str) -> list[cat.Parameter]:
    return cat.load_parameters(tables.catalogue(spark, folder))


def file_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: status, reason, report path and content, with the summary counters."""
    params = _params(spark, folder)
    return sf.with_reports(sf.file_summaries(_parsed(spark, folder), params), params)


def ordered_series(spark: SparkSession, folder: str) -> DataFrame:
    return sf.ordered_series(_parsed(spark, folder))


def skip_empty_samples(spark: SparkSession, folder: str) -> DataFrame:
    records = _parsed(spark, folder).where(F.col("is_record"))
    return records.select("source_file", "line_no", F.coalesce(F.col("samples") == "", F.lit(False)).alias("skipped"))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    return sf.rejected_records(_parsed(spark, folder), _params(spark, folder))


def data_lines(spark: SparkSession, folder: str) -> DataFrame:
    lined = sf.staged_records_with_lines(_parsed(spark, folder), _params(spark, folder))
    return lined.select("source_file", "line_no", "line")


def pivot_parameters(spark: SparkSession, folder: str) -> DataFrame:
    lined = sf.staged_records_with_lines(_parsed(spark, folder), _params(spark, folder))
    yields = F.col("reject_reason").isNull() & ~F.col("skipped")
    return lined.where(yields).select("source_file", "line_no", "readings")


def report_status(spark: SparkSession, folder: str) -> DataFrame:
    return file_reports(spark, folder).select("source_file", "status", "reason", "records")


def report_body(spark: SparkSession, folder: str) -> DataFrame:
    params = _params(spark, folder)
    s = sf.file_summaries(_parsed(spark, folder), params)
    return s.select("source_file", sf.ordered_body(F.col("entries")).alias("body"), "data_lines")


def metadata_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sf.metadata_rows(file_reports(spark, folder))


def staged_file_reports(spark: SparkSession, folder: str) -> DataFrame:
    return file_reports(spark, folder).where(F.col("status") == "ok").select("source_file", "file_path", "content", "line_count")


def staged_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return sf.inventory(sf.line_counts(_parsed(spark, folder)))


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return sf.with_replaced(file_reports(spark, folder)).select(
        "source_file",
        "status",
        "reason",
        "file_path",
        "line_count",
        "data_lines",
        "first_ts",
        "last_ts",
        "replaced",
    )


def latest_staged_file_per_report(spark: SparkSession, folder: str) -> DataFrame:
    return sf.latest_file_per_report(file_reports(spark, folder))


def decode_file_path(spark: SparkSession, folder: str) -> DataFrame:
    return sf.notice_keys(tables.file_notices(spark, folder)).select("notice_id", "pos", "object_key", "decoded")


def missing_notified_files(spark: SparkSession, folder: str) -> DataFrame:
    keys = sf.notice_keys(tables.file_notices(spark, folder))
    paths = tables.staged_lines(spark, folder).select("file_path").distinct()
    return sf.missing_notified_files(keys, paths)


def notice_driven_reports(spark: SparkSession, folder: str) -> DataFrame:
    keys = sf.notice_keys(tables.file_notices(spark, folder))
    notified = keys.select(F.col("decoded").alias("file_path"))
    lines = tables.spread(tables.staged_lines(spark, folder)).join(notified, "file_path", "left_semi")
    params = _params(spark, folder)
    outcomes = sf.notice_outcomes(keys, sf.with_reports(sf.file_summaries(sf.parse_staged_lines(lines), params), params))
    return outcomes.select("notice_id", "pos", "object_key", "decoded_path", "found", "report_path", "status")
