"""Staged files: one JSON record per line, one file per report key and day.

The file-arrival converter turns each staged file into one CSV report.  Here
all files are handled at once: lines are parsed once per row into a VARIANT,
then a single ``groupBy(source_file)`` collects everything a report needs
(status counters, first-record metadata, last serial, ordered data lines).
A staged file holds one equipment-day, so one group is one bounded report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.functions import json_values as J
from fleetreport.functions.text import csv_cell, decode_object_key, path_segment
from fleetreport.operators.catalogue import Parameter
from fleetreport.operators.reports import METADATA_FIELDS, header_text, metadata_text, ordered_body
from fleetreport.operators.samples import with_data_line
from fleetreport.schemas import METADATA_LINES, STAGED_COLUMNS


def parse_staged_lines(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Staged lines with ``blank``, ``is_record`` (a JSON object), ``corrupt`` and the 15 fields as text.

    Input columns: the file path, ``line_no``, ``line`` and optionally
    ``landed_at``.  The line is parsed once, behind a generator, so later
    filters do not parse it again; the 15 fields are rendered through one
    lambda, which keeps the generated code small.
    """
    extra = ["landed_at"] if "landed_at" in lines.columns else []
    parsed = lines.select(
        F.col(path_col).alias("source_file"),
        "line_no",
        "line",
        *extra,
        F.explode(F.array(J.parse_json_text(F.col("line")))).alias("_v"),
    )
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    members = F.array(*[F.try_variant_get(F.col("_v"), f"$['{name}']", "variant") for name in STAGED_COLUMNS])
    rendered = parsed.select(
        "source_file",
        "line_no",
        "line",
        *extra,
        is_object.alias("_obj"),
        F.explode(F.array(F.when(is_object, F.transform(members, J.field_text)))).alias("_t"),
    )
    return rendered.select(
        "source_file",
        "line_no",
        "line",
        *extra,
        (F.col("line") == "").alias("blank"),
        ((F.col("line") != "") & F.col("_obj")).alias("is_record"),
        ((F.col("line") != "") & ~F.col("_obj")).alias("corrupt"),
        *[F.col("_t")[i].alias(name) for i, name in enumerate(STAGED_COLUMNS)],
    )


def staged_records_with_lines(parsed: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Records (parsed object lines) with reject_reason, skipped, readings and data ``line``."""
    records = parsed.where(F.col("is_record"))
    return with_data_line(records, params, horse_power_col="horse_power", samples_col="samples", quote=quote)


def rejected_records(parsed: DataFrame, params: list[Parameter]) -> DataFrame:
    """Non-blank lines that cannot give a data line, with the first failing reason."""
    corrupt = parsed.where(F.col("corrupt")).select("source_file", "line_no", F.lit("corrupt line").alias("reason"))
    lined = staged_records_with_lines(parsed, params)
    bad = lined.where(F.col("reject_reason").isNotNull()).select("source_file", "line_no", F.col("reject_reason").alias("reason"))
    return corrupt.unionByName(bad)


def file_rows(parsed: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Every staged line with its flags, the fields reports read, and the data ``line`` (null unless one is given)."""
    lined_records = staged_records_with_lines(parsed, params, quote)
    others = parsed.where(~F.col("is_record")).select(
        "source_file", "line_no", "landed_at", "blank", "corrupt", "is_record", *STAGED_COLUMNS
    )
    return lined_records.select(
        "source_file", "line_no", "landed_at", "blank", "corrupt", "is_record", *STAGED_COLUMNS, "line"
    ).unionByName(others.withColumn("line", F.lit(None).cast("string")))


def _summary_columns() -> list[Column]:
    record_order = F.when(F.col("is_record"), F.col("line_no"))
    meta = F.struct(*[F.col(f) for f in METADATA_FIELDS])
    return [
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count(F.when(F.col("blank"), 1)).cast("int").alias("blank"),
        F.count(F.when(F.col("corrupt"), 1)).cast("int").alias("corrupt"),
        F.count(F.when(F.col("is_record"), 1)).cast("int").alias("records"),
        F.max("landed_at").alias("landed_at"),
        F.min_by(meta, record_order).alias("meta"),
        F.max_by(F.col("componentserialnumber"), record_order).alias("last_serial"),
        F.count(F.col("line")).cast("int").alias("data_lines"),
        F.min(F.when(F.col("is_record"), F.col("frm_gen_ts"))).alias("first_ts"),
        F.max(F.when(F.col("is_record"), F.col("frm_gen_ts"))).alias("last_ts"),
    ]


def file_summaries(parsed: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """One row per staged file with everything its report and status need, the ordered data lines included."""
    return summaries_of_rows(file_rows(parsed, params, quote))


def summaries_of_rows(rows: DataFrame) -> DataFrame:
    """:func:`file_summaries` of :func:`file_rows` rows."""
    entry = F.when(F.col("line").isNotNull(), F.struct(F.col("line_no").alias("o"), F.col("line").alias("line")))
    return rows.groupBy("source_file").agg(*_summary_columns(), F.collect_list(entry).alias("entries"))


def file_parts(rows: DataFrame) -> DataFrame:
    """Per staged file of :func:`file_rows` rows: the summary counters and the body's byte size, nothing gathered."""
    return rows.groupBy("source_file").agg(
        *_summary_columns(),
        F.sum(F.octet_length(F.col("line")) + 1).alias("body_bytes"),
    )


def status_reason() -> Column:
    """First reason a staged file's report is rejected; null when it is written."""
    meta_null = F.lit(False)
    for field in METADATA_FIELDS:
        meta_null = meta_null | F.col("meta")[field].isNull()
    return (
        F.when(F.col("corrupt") > 0, F.lit("corrupt line"))
        .when(F.col("records") == 0, F.lit("no records"))
        .when(meta_null, F.lit("null metadata"))
        .when(F.col("last_serial").isNull(), F.lit("null last serial"))
    )


def report_name_from_staged_path(source_file: Column, serial: Column) -> Column:
    """Staged path minus its last two segments, then ``/<serial>_YYYY-MM-DD.csv`` (date from segments 4-6)."""
    segs = F.split(source_file, "/")
    n = F.size(segs)
    folder = F.array_join(F.slice(segs, F.lit(1), F.greatest(n - 2, F.lit(0))), "/")
    day = F.concat_ws("-", F.get(segs, 3), F.get(segs, 4), F.get(segs, 5))
    return F.concat(folder, F.lit("/"), path_segment(serial), F.lit("_"), day, F.lit(".csv"))


def with_reports(summaries: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Add status, reason, file_path, content and line_count (the last three null when rejected)."""
    s = summaries.withColumn("reason", status_reason())
    ok = F.col("reason").isNull()
    header = F.lit(header_text(params, quote))
    return s.withColumns(
        {
            "status": F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")),
            "file_path": F.when(ok, report_name_from_staged_path(F.col("source_file"), F.col("last_serial"))),
            "content": F.when(ok, F.concat(metadata_text(F.col("meta"), quote), header, ordered_body(F.col("entries")))),
            "line_count": F.when(ok, F.lit(14) + F.col("data_lines")).cast("int"),
        }
    )


def with_report_heads(parts: DataFrame, params: list[Parameter], quote: bool = True) -> DataFrame:
    """Add status, reason, file_path, head (the opening 14 lines), line_count and bytes to :func:`file_parts` rows."""
    s = parts.withColumn("reason", status_reason())
    ok = F.col("reason").isNull()
    head = F.concat(metadata_text(F.col("meta"), quote), F.lit(header_text(params, quote)))
    return s.withColumns(
        {
            "status": F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")),
            "file_path": F.when(ok, report_name_from_staged_path(F.col("source_file"), F.col("last_serial"))),
            "head": F.when(ok, head),
            "line_count": F.when(ok, F.lit(14) + F.col("data_lines")).cast("int"),
        }
    ).withColumn(
        "bytes", F.when(ok, F.octet_length(F.col("head")) + F.coalesce(F.col("body_bytes"), F.lit(0))).cast("bigint")
    )


def file_text_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """(file_path, part, text) rows of the ``chosen`` files' reports; concatenated in ``part`` order they are the content.

    ``chosen`` holds :func:`with_report_heads` rows of the files to publish.
    """
    names = chosen.select("source_file", "file_path")
    body = rows.where(F.col("line").isNotNull()).join(names, "source_file", "inner").select(
        "file_path",
        F.struct(F.lit(1).alias("rank"), F.col("line_no").alias("line_no")).alias("part"),
        F.concat(F.col("line"), F.lit("\n")).alias("text"),
    )
    head = chosen.select(
        "file_path",
        F.struct(F.lit(0).alias("rank"), F.lit(None).cast(rows.schema["line_no"].dataType).alias("line_no")).alias("part"),
        F.col("head").alias("text"),
    )
    return head.unionByName(body)


def with_replaced(reports: DataFrame) -> DataFrame:
    """Add ``replaced``: another written file with the same file_path landed later (ties: has the greater source_file)."""
    written = F.col("status") == "ok"
    rank = F.when(written, F.struct(F.col("landed_at"), F.col("source_file")))
    # Rejected files have no path; each is a group of its own, so that they don't meet in one task.
    group = F.when(written, F.col("file_path")).otherwise(F.concat(F.lit("/"), F.col("source_file")))
    newest = F.max(rank).over(Window.partitionBy(group))
    return reports.withColumn("replaced", F.coalesce(rank != newest, F.lit(False)))


def line_counts(parsed: DataFrame) -> DataFrame:
    """Per staged file: its lines, the blank and the corrupt ones, and its arrival time."""
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count_if("blank").cast("int").alias("blank"),
        F.count_if("corrupt").cast("int").alias("corrupt"),
        F.max("landed_at").alias("landed_at"),
    )


def latest_file_per_report(reports: DataFrame) -> DataFrame:
    """One row per report path: the winning staged file and how many files name it."""
    rank = F.struct(F.col("landed_at"), F.col("source_file"))
    return (
        reports.where(F.col("status") == "ok")
        .groupBy("file_path")
        .agg(F.max_by(F.col("source_file"), rank).alias("source_file"), F.count(F.lit(1)).cast("int").alias("candidates"))
    )


def ordered_series(parsed: DataFrame) -> DataFrame:
    """Records ranked by generation time within their file, and whether the file was written in that order."""
    records = parsed.where(F.col("is_record")).select("source_file", "line_no", "frm_gen_ts")
    by_time = Window.partitionBy("source_file").orderBy(F.col("frm_gen_ts").asc_nulls_first(), F.col("line_no"))
    by_line = Window.partitionBy("source_file").orderBy("line_no")
    ranked = records.withColumns(
        {"seq": F.row_number().over(by_time).cast("int"), "_line_rank": F.row_number().over(by_line)}
    )
    whole_file = Window.partitionBy("source_file")
    return ranked.withColumn("in_order", F.bool_and(F.col("seq") == F.col("_line_rank")).over(whole_file)).drop("_line_rank")


def metadata_rows(reports: DataFrame, quote: bool = True) -> DataFrame:
    """The eleven metadata lines of every written report as (source_file, line_no, text) rows."""
    lines = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("line_no"),
                F.concat(F.lit(label + ","), F.coalesce(csv_cell(F.col("meta")[field], quote), F.lit(""))).alias("text"),
            )
            for i, (label, field) in enumerate(METADATA_LINES)
        ]
    )
    return reports.where(F.col("status") == "ok").select("source_file", F.inline(lines))


def inventory(parsed_summaries: DataFrame) -> DataFrame:
    """Key and date read from each staged path, with line counts and arrival time."""
    segs = F.split(F.col("source_file"), "/")
    file_date = F.try_to_timestamp(
        F.concat_ws("-", F.get(segs, 3), F.get(segs, 4), F.get(segs, 5)), F.lit("yyyy-MM-dd")
    ).cast("date")
    return parsed_summaries.select(
        "source_file",
        F.get(segs, 0).alias("customer"),
        F.get(segs, 1).alias("model"),
        F.get(segs, 2).alias("equipment"),
        file_date.alias("file_date"),
        "lines",
        "blank",
        "corrupt",
        "landed_at",
    )


def notice_keys(notices: DataFrame) -> DataFrame:
    """One row per notice and key position, with the key percent-decoded once ('+' kept)."""
    return notices.select(
        "notice_id", "event_time", F.posexplode("object_keys").alias("pos", "object_key")
    ).select("notice_id", "event_time", F.col("pos").cast("int"), "object_key", decode_object_key(F.col("object_key")).alias("decoded"))


def notice_outcomes(keys: DataFrame, reports: DataFrame) -> DataFrame:
    """Each notified key joined to the staged file it names and that file's report outcome."""
    files = reports.select(F.col("source_file").alias("_sf"), F.col("file_path").alias("report_path"), "status")
    joined = keys.join(files, keys["decoded"] == files["_sf"], "left")
    found = F.col("_sf").isNotNull()
    return joined.select(
        "notice_id",
        "pos",
        "object_key",
        F.col("decoded").alias("decoded_path"),
        found.alias("found"),
        F.col("report_path"),
        F.when(~found, F.lit("missing")).when(F.col("status") == "ok", F.lit("written")).otherwise(F.lit("rejected")).alias("status"),
        "event_time",
    )


def missing_notified_files(keys: DataFrame, staged_paths: DataFrame) -> DataFrame:
    """Decoded notice paths that name no staged file, with notice counts and first event time."""
    missing = keys.join(staged_paths, keys["decoded"] == staged_paths["file_path"], "left_anti")
    return missing.groupBy(F.col("decoded").alias("decoded_path")).agg(
        F.count_distinct("notice_id").cast("int").alias("notices"), F.min("event_time").alias("first_event")
    )
