"""Report composition: staged records to one CSV report per report key.

A report is metadata from its first record, three fixed header lines from the
catalogue, then one data line per record in record order.  Everything for one
report comes out of a single ``groupBy`` with partial aggregation: the first
record's metadata (``min_by``), the last serial (``max_by``), the record count
and the ordered data lines.  The data lines of one report are bounded by one
equipment-day of messages, which is what a single report file holds anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.functions.text import csv_cell, csv_field_count, is_safe_path, model_segment, path_segment
from fleetreport.operators.catalogue import Parameter, header_texts
from fleetreport.operators.samples import with_data_line
from fleetreport.operators.sequence import place_within
from fleetreport.operators.staging import order_struct, record_order, record_slice
from fleetreport.schemas import DAY_KEY_COLUMNS, KEY_COLUMNS, METADATA_LINES

METADATA_FIELDS = [field for _, field in METADATA_LINES]


def metadata_text(meta: Column, quote: bool = True) -> Column:
    """The eleven 'label,value' lines of a metadata struct, each ending in LF."""
    return F.concat(
        *[F.concat(F.lit(label + ","), F.coalesce(csv_cell(meta[field], quote), F.lit("")), F.lit("\n")) for label, field in METADATA_LINES]
    )


def header_text(params: list[Parameter], quote: bool = True, source_line: bool = False) -> str:
    """The fixed header lines of every report, each ending in LF."""
    return "".join(line + "\n" for line in header_texts(params, quote, source_line))


def ordered_body(entries: Column) -> Column:
    """Join ``array<struct<order, line>>`` into text in order, each line ending in LF."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: F.concat(e["line"], F.lit("\n"))), "")


def report_path(custname: Column, rel_smn: Column, equipmentid: Column, run_date: Column, serial: Column) -> Column:
    """``<cust>/<model>/<equip>/YYYY/MM/<serial>_YYYY-MM-DD.csv`` with every segment escaped."""
    return F.concat_ws(
        "/",
        path_segment(custname),
        model_segment(rel_smn),
        path_segment(equipmentid),
        F.date_format(run_date, "yyyy/MM"),
        F.concat(path_segment(serial), F.lit("_"), F.date_format(run_date, "yyyy-MM-dd"), F.lit(".csv")),
    )


def staging_directory(df: DataFrame) -> Column:
    """``<cust>/<model>/<equip>/YYYY/MM/DD`` of a report key, every segment escaped."""
    return F.concat_ws(
        "/",
        path_segment(F.col("custname")),
        model_segment(F.col("rel_smn")),
        path_segment(F.col("equipmentid")),
        F.date_format(F.col("run_date"), "yyyy/MM/dd"),
    )


def with_lines(staged: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Staged records with ``line`` (null when a record gives no data line) and its reject reason."""
    return with_data_line(staged, params, horse_power_col="horse_power", samples_col="samples", quote=quote)


def report_parts(staged: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """One row per report key: first-record metadata, serials, record count and ordered body."""
    entry = F.when(F.col("line").isNotNull(), F.struct("place", "line"))
    return _key_parts(record_lines(staged, params, quote), F.collect_list(entry).alias("entries"))


def _key_parts(lines: DataFrame, *more: Column) -> DataFrame:
    """Per report key of :func:`record_lines` rows: first metadata, last serial, record and data line counts."""
    return lines.groupBy(*DAY_KEY_COLUMNS).agg(
        F.min_by("meta", "place").alias("meta"),
        F.max_by("componentserialnumber", "place").alias("last_serial"),
        F.count(F.lit(1)).cast("int").alias("records"),
        F.count("line").cast("int").alias("data_lines"),
        *more,
    )


def rejected_report_reason() -> Column:
    """Why a report key gets no file: null first-record metadata or a null last serial."""
    meta_null = F.lit(False)
    for field in METADATA_FIELDS:
        meta_null = meta_null | F.col("meta")[field].isNull()
    return F.when(meta_null, F.lit("null metadata")).when(F.col("last_serial").isNull(), F.lit("null last serial"))


def equipment_reports(staged: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Complete reports of staged records: key, file_path, content, line_count; rejected keys left out."""
    parts = report_parts(staged, params, quote).where(rejected_report_reason().isNull())
    header = F.lit(header_text(params, quote))
    return parts.select(
        *DAY_KEY_COLUMNS,
        report_path(F.col("custname"), F.col("rel_smn"), F.col("equipmentid"), F.col("run_date"), F.col("last_serial")).alias(
            "file_path"
        ),
        F.concat(metadata_text(F.col("meta"), quote), header, ordered_body(F.col("entries"))).alias("content"),
        (F.lit(14) + F.col("data_lines")).cast("int").alias("line_count"),
    )


def rejected_reports(staged: DataFrame, params: list[Parameter]) -> DataFrame:
    """Report keys that get no file, with the reason."""
    parts = report_parts(staged, params)
    return parts.select(*DAY_KEY_COLUMNS, rejected_report_reason().alias("reason"), "records").where(
        F.col("reason").isNotNull()
    )


def first_record_metadata(staged: DataFrame) -> DataFrame:
    """Per report key, the metadata fields of its first record in record order."""
    meta_fields = [f for f in METADATA_FIELDS if f not in KEY_COLUMNS]
    first = staged.groupBy(*DAY_KEY_COLUMNS).agg(F.min_by(F.struct(*meta_fields), order_struct()).alias("m"))
    return first.select(*DAY_KEY_COLUMNS, *[F.col("m")[f].alias(f) for f in meta_fields])


def last_record_serial(staged: DataFrame) -> DataFrame:
    """Per report key, the serial of its last and first records and the record count."""
    order = order_struct()
    return staged.groupBy(*DAY_KEY_COLUMNS).agg(
        F.max_by(F.col("componentserialnumber"), order).alias("last_serial"),
        F.min_by(F.col("componentserialnumber"), order).alias("first_serial"),
        F.count(F.lit(1)).cast("int").alias("records"),
    )


def serial_mismatch_reports(serials: DataFrame) -> DataFrame:
    """Keys whose first and last serials are both known and differ, as after an engine swap."""
    return serials.where(
        F.col("first_serial").isNotNull() & F.col("last_serial").isNotNull() & (F.col("first_serial") != F.col("last_serial"))
    ).select(*DAY_KEY_COLUMNS, "first_serial", "last_serial")


def report_file_names(serials: DataFrame) -> DataFrame:
    """File path of every key with a last serial, and whether another key gets the same path."""
    named = serials.where(F.col("last_serial").isNotNull()).select(
        *DAY_KEY_COLUMNS,
        report_path(F.col("custname"), F.col("rel_smn"), F.col("equipmentid"), F.col("run_date"), F.col("last_serial")).alias(
            "file_path"
        ),
    )
    per_path = Window.partitionBy("file_path")
    return named.withColumn("collision", F.count(F.lit(1)).over(per_path) > 1)


def report_path_collisions(named: DataFrame) -> DataFrame:
    """Paths claimed by two or more report keys."""
    return (
        named.groupBy("file_path")
        .agg(F.count(F.lit(1)).cast("int").alias("keys"))
        .where(F.col("keys") >= 2)
    )


def staging_paths(staged: DataFrame) -> DataFrame:
    """The staging directory of every report key."""
    return staged.select(*DAY_KEY_COLUMNS).distinct().select(*DAY_KEY_COLUMNS, staging_directory(staged).alias("directory"))


def assert_unique_paths(reports: DataFrame) -> None:
    """Fail when two reports would be written to one file path."""
    clash = reports.groupBy("file_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(5).collect()
    if clash:
        raise ValueError("report paths claimed by more than one report: " + ", ".join(r.file_path for r in clash))


def _report_scope(path: Column) -> tuple[Column, Column]:
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    day = F.try_to_timestamp(F.regexp_extract(path, r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1), F.lit("yyyy-MM-dd")).cast("date")
    return folder, day


def stale_report_files(existing: DataFrame, produced: DataFrame) -> DataFrame:
    """Existing report files in a folder and day that a rerun covers, under a name the rerun no longer writes.

    ``existing`` lists file paths found under the report root; ``produced``
    holds the rerun's file paths.  Typical cause: a late message changed the
    last serial, so the day's report got a new name and the old file stayed.
    """
    e_folder, e_day = _report_scope(F.col("file_path"))
    p_folder, p_day = _report_scope(F.col("file_path"))
    old = existing.select("file_path", e_folder.alias("folder"), e_day.alias("run_date"))
    new = produced.select(F.col("file_path").alias("current_path"), p_folder.alias("folder"), p_day.alias("run_date"))
    current = new.groupBy("folder", "run_date").agg(F.array_sort(F.collect_set("current_path")).alias("current_paths"))
    covered = old.join(current, ["folder", "run_date"], "inner")
    return covered.where(~F.array_contains(F.col("current_paths"), F.col("file_path"))).select(
        "file_path", "run_date", "current_paths"
    )



def record_lines(staged: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Per staged record: report key, ``place`` in its report, metadata, serial, data line and reject reason.

    ``line`` is null when the record gives no data line; ``reject_reason`` says
    why when it was rejected rather than blank.  Written once, these rows carry
    everything the report files and quarantine tables need, so the samples
    text is parsed a single time per run and goes no further.
    """
    lined = with_lines(place_within(staged, DAY_KEY_COLUMNS, record_order(), record_slice()), params, quote)
    return lined.select(
        *DAY_KEY_COLUMNS,
        "place",
        F.struct(*[F.col(c) for c in METADATA_FIELDS]).alias("meta"),
        "frm_gen_ts",
        "componentserialnumber",
        "line",
        "reject_reason",
    )


def line_parts(lines: DataFrame) -> DataFrame:
    """Per report key of :func:`record_lines` rows: first metadata, last serial, record and data line counts.

    Only partial aggregates; the data lines themselves are not gathered.
    """
    return _key_parts(lines)


def report_heads(parts: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Per written report of :func:`line_parts` rows: key, file_path, the opening 14 lines as text, line_count."""
    accepted = parts.where(rejected_report_reason().isNull())
    return accepted.select(
        *DAY_KEY_COLUMNS,
        report_path(F.col("custname"), F.col("rel_smn"), F.col("equipmentid"), F.col("run_date"), F.col("last_serial")).alias(
            "file_path"
        ),
        F.concat(metadata_text(F.col("meta"), quote), F.lit(header_text(params, quote))).alias("head"),
        (F.lit(14) + F.col("data_lines")).cast("int").alias("line_count"),
    )


def rejected_parts(parts: DataFrame) -> DataFrame:
    """Report keys of :func:`line_parts` rows that get no file, with the reason.

    Besides those without metadata or serial these are the ones whose names make no
    usable path, such as an empty customer name.
    """
    path = report_path(F.col("custname"), F.col("rel_smn"), F.col("equipmentid"), F.col("run_date"), F.col("last_serial"))
    reason = F.coalesce(rejected_report_reason(), F.when(~is_safe_path(path), F.lit("no usable file name")))
    return parts.select(*DAY_KEY_COLUMNS, reason.alias("reason"), "records").where(F.col("reason").isNotNull())


def report_text_rows(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """(file_path, part, text) rows whose concatenation in ``part`` order is each report's content.

    ``part`` sorts the head before the data lines and the data lines in record
    order; a writer that receives a report's rows sorted by it can stream the
    file without holding the report in memory.
    """
    place_type = lines.schema["place"].dataType
    keys = heads.select(*DAY_KEY_COLUMNS, "file_path")
    body = lines.where(F.col("line").isNotNull()).join(keys, DAY_KEY_COLUMNS, "inner").select(
        "file_path",
        F.struct(F.lit(1).alias("rank"), F.col("place").alias("place")).alias("part"),
        F.concat(F.col("line"), F.lit("\n")).alias("text"),
    )
    head = heads.select(
        "file_path",
        F.struct(F.lit(0).alias("rank"), F.lit(None).cast(place_type).alias("place")).alias("part"),
        F.col("head").alias("text"),
    )
    return head.unionByName(body)


def report_line_widths(lines: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Per written report of :func:`record_lines` rows: how many lines from the header on have the wrong width.

    Every header and data line must have catalogue size + 4 fields (a label or
    blank cell, time, horse power, one cell per parameter, and the empty cell
    after the trailing comma).  Widths are counted per record and summed in a
    partial aggregation, so no report is gathered.  The three header lines are
    the same for every report and are checked as constants.
    """
    expected = len(params) + 4
    header_widths = [csv_field_count(F.lit(text)) for text in header_texts(params, quote)]
    header_wrong = sum((w != expected).cast("int") for w in header_widths)
    width = csv_field_count(F.col("line"))
    parts = _key_parts(
        lines,
        F.count(F.when(width != expected, 1)).cast("int").alias("wrong_data_lines"),
        F.min(width).alias("min_width"),
        F.max(width).alias("max_width"),
    )
    header_min = F.least(*header_widths)
    header_max = F.greatest(*header_widths)
    return parts.where(rejected_report_reason().isNull()).select(
        *DAY_KEY_COLUMNS,
        report_path(F.col("custname"), F.col("rel_smn"), F.col("equipmentid"), F.col("run_date"), F.col("last_serial")).alias(
            "file_path"
        ),
        F.lit(expected).alias("expected_fields"),
        (F.lit(len(header_widths)) + F.col("data_lines")).cast("int").alias("lines_checked"),
        (header_wrong + F.col("wrong_data_lines")).cast("int").alias("wrong_width_lines"),
        F.least(header_min, F.coalesce(F.col("min_width"), header_min)).cast("int").alias("min_fields"),
        F.greatest(header_max, F.coalesce(F.col("max_width"), header_max)).cast("int").alias("max_fields"),
    )
