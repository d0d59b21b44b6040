"""Jobs over landed messages: staging, quarantine, keys, readings and daily reports.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected except the bounded parameter catalogue and,
where a job needs a default parameter, one chosen row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.functions import json_values as J
from fleetreport.functions.text import folder_day, previous_day
from fleetreport.operators import catalogue as cat
from fleetreport.operators import dimensions as dims
from fleetreport.operators import reports as rep
from fleetreport.operators import samples as smp
from fleetreport.operators import staging as stg
from fleetreport.operators.sequence import number_within
from fleetreport.schemas import DAY_KEY_COLUMNS, KEY_COLUMNS, STAGED_COLUMNS
from fleetreport.sources import tables


def _inputs(spark: SparkSession, folder: str):
    return tables.messages(spark, folder), tables.customers(spark, folder), tables.fleet_groups(spark, folder)


def parameters(spark: SparkSession, folder: str) -> list[cat.Parameter]:
    return cat.load_parameters(tables.catalogue(spark, folder))


# -- typing, filtering, deriving ------------------------------------------------


def apply_mapping(spark: SparkSession, folder: str) -> DataFrame:
    typed = stg.apply_mapping(tables.messages(spark, folder))
    return typed.select("uuid", "source_file", "numberofsamples", "fuel_rating", "mode_counter", "horse_power", "samples")


def filter_periodic(spark: SparkSession, folder: str, token: str = stg.PERIODIC_TOKEN) -> DataFrame:
    return stg.filter_periodic(tables.messages(spark, folder), token).select("uuid", "source_file", "datasamplingconfigid")


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    derived = stg.derive_columns(stg.filter_periodic(tables.messages(spark, folder)))
    return derived.select("uuid", "source_file", "group_id", "subgroup_id", "calibration", "reject_reason")


def project_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return dims.project_dimensions(tables.customers(spark, folder), tables.fleet_groups(spark, folder))


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    m, c, _ = _inputs(spark, folder)
    joined = stg.join_customer(stg.good_rows(stg.derived_messages(m)), c)
    return joined.select("uuid", "source_file", "cust_id", "custname")


def join_group(spark: SparkSession, folder: str) -> DataFrame:
    m, c, g = _inputs(spark, folder)
    joined = stg.join_group(stg.join_customer(stg.good_rows(stg.derived_messages(m)), c), g)
    return joined.select("uuid", "source_file", "group_id", "group_name")


def join_subgroup(spark: SparkSession, folder: str) -> DataFrame:
    m, c, g = _inputs(spark, folder)
    return stg.enriched_messages(m, c, g).select("uuid", "source_file", "group_name", "subgroup_id", "subgroup_name")


def staged_records(spark: SparkSession, folder: str) -> DataFrame:
    return stg.staged_records(*_inputs(spark, folder))


def samples_to_json(spark: SparkSession, folder: str) -> DataFrame:
    m = tables.messages(spark, folder)
    return m.select(
        "uuid",
        "source_file",
        F.col("samples").alias("samples_text"),
        J.parse_json_text(F.col("samples")).isNotNull().alias("valid"),
    )


# -- staging and quarantine -------------------------------------------------------


def nightly_staging_run(spark: SparkSession, folder: str, run_date: date | None = None) -> DataFrame:
    """Staged records numbered per report key; every folder day unless ``run_date`` is given."""
    numbered = stg.nightly_staging_run(*_inputs(spark, folder), run_date=run_date)
    return numbered.select(*STAGED_COLUMNS, "run_date", "seq")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    return stg.rejected_messages(*_inputs(spark, folder)).select("uuid", "source_file", "run_date", "reason")


def unmatched_dimension_refs(spark: SparkSession, folder: str) -> DataFrame:
    return stg.unmatched_dimension_refs(*_inputs(spark, folder))


def report_keys(spark: SparkSession, folder: str) -> DataFrame:
    return stg.report_keys(*_inputs(spark, folder)).select(*DAY_KEY_COLUMNS, "has_records")


def empty_report_keys(spark: SparkSession, folder: str) -> DataFrame:
    return stg.empty_report_keys(stg.report_keys(*_inputs(spark, folder)))


def number_report_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = stg.report_keys(*_inputs(spark, folder)).select(*DAY_KEY_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in ["equipmentid", "custname", "rel_smn", "run_date"]]
    by_equipment = F.coalesce("equipmentid", F.lit(""))
    return number_within(keys, [], order, by_equipment, name="groupnum").withColumn("groupnum", F.col("groupnum").cast("bigint"))


def filter_equipment(
    spark: SparkSession, folder: str, cust: str | None = None, smn: str | None = None, equip: str | None = None
) -> DataFrame:
    """One equipment series; by default the key with the most staged rows."""
    staged = stg.staged_records(*_inputs(spark, folder))
    if cust is None or smn is None or equip is None:
        top = stg.busiest_key(staged)
        if top is None:
            return staged.select(*KEY_COLUMNS, "frm_gen_ts", "componentserialnumber", "run_date").limit(0)
        cust, smn, equip = top.custname, top.rel_smn, top.equipmentid
    return stg.filter_equipment(staged, cust, smn, equip).select(
        *KEY_COLUMNS, "frm_gen_ts", "componentserialnumber", "run_date"
    )


# -- samples ----------------------------------------------------------------------


def parse_samples(spark: SparkSession, folder: str) -> DataFrame:
    return smp.parse_samples(tables.spread(tables.messages(spark, folder)))


def first_sample(spark: SparkSession, folder: str) -> DataFrame:
    return smp.first_sample(tables.spread(tables.messages(spark, folder)))


def parameter_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return smp.parameter_lookup(tables.spread(tables.messages(spark, folder)))


def render_values(spark: SparkSession, folder: str) -> DataFrame:
    return smp.render_values(tables.spread(tables.messages(spark, folder)))


def uncatalogued_spns(spark: SparkSession, folder: str) -> DataFrame:
    return smp.uncatalogued_spns(tables.spread(tables.messages(spark, folder)), parameters(spark, folder))


def _readable_records(spark: SparkSession, folder: str) -> tuple[DataFrame, list[cat.Parameter]]:
    params = parameters(spark, folder)
    m, c, g = _inputs(spark, folder)
    staged = stg.staged_records(tables.spread(m), c, g, keep_ids=True)
    # Filter on the cheap condition behind a data line, not on the line itself,
    # so the rendering expressions are evaluated once, in the projection.
    lined = rep.with_lines(staged, params).where(F.col("reject_reason").isNull() & ~F.col("skipped"))
    return lined, params


def equipment_readings(spark: SparkSession, folder: str) -> DataFrame:
    lined, _ = _readable_records(spark, folder)
    return lined.select(
        "uuid",
        "source_file",
        "custname",
        "group_name",
        "subgroup_name",
        "rel_smn",
        "equipmentid",
        "run_date",
        F.col("_sv.sample_time").alias("sample_time"),
        "horse_power",
        "readings",
    )


def readings_long(spark: SparkSession, folder: str) -> DataFrame:
    """Readings unpivoted against the catalogue; catalogue labels come from a literal, not a join."""
    lined, params = _readable_records(spark, folder)
    labels = F.array(
        *[F.struct(F.lit(p.position).alias("position"), F.lit(p.spn).alias("spn"), F.lit(p.unit).alias("unit")) for p in params]
    )
    paired = lined.select(
        "uuid",
        "source_file",
        "custname",
        "rel_smn",
        "equipmentid",
        "run_date",
        F.col("_sv.sample_time").alias("sample_time"),
        F.explode(F.arrays_zip(labels.alias("p"), F.col("readings").alias("v"))).alias("z"),
    )
    return paired.select(
        "uuid",
        "source_file",
        "custname",
        "rel_smn",
        "equipmentid",
        "run_date",
        "sample_time",
        F.col("z.p.position").cast("int").alias("position"),
        F.col("z.p.spn").alias("spn"),
        F.col("z.p.unit").alias("unit"),
        F.col("z.v").alias("value"),
    )


# -- per-report facts ---------------------------------------------------------------


def first_record_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return rep.first_record_metadata(stg.staged_records(*_inputs(spark, folder)))


def last_record_serial(spark: SparkSession, folder: str) -> DataFrame:
    return rep.last_record_serial(stg.staged_records(*_inputs(spark, folder)))


def serial_mismatch_reports(spark: SparkSession, folder: str) -> DataFrame:
    return rep.serial_mismatch_reports(last_record_serial(spark, folder))


def staging_path(spark: SparkSession, folder: str) -> DataFrame:
    return rep.staging_paths(stg.staged_records(*_inputs(spark, folder)))


def report_file_name(spark: SparkSession, folder: str) -> DataFrame:
    return rep.report_file_names(last_record_serial(spark, folder))


def report_path_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return rep.report_path_collisions(rep.report_file_names(last_record_serial(spark, folder)))


# -- reports ------------------------------------------------------------------------


def daily_report_run(spark: SparkSession, folder: str, run_date: date | None = None) -> DataFrame:
    """Reports of one run date, or of every folder day present when ``run_date`` is None."""
    m, c, g = _inputs(spark, folder)
    staged = stg.staged_records(stg.for_run_date(m, run_date), c, g)
    return rep.equipment_reports(staged, parameters(spark, folder))


def equipment_reports(spark: SparkSession, folder: str) -> DataFrame:
    return rep.equipment_reports(stg.staged_records(*_inputs(spark, folder)), parameters(spark, folder))


def report_line_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily report: lines from the header on whose field count is not catalogue size + 4."""
    params = parameters(spark, folder)
    return rep.report_line_widths(rep.record_lines(stg.staged_records(*_inputs(spark, folder)), params), params)


def backfill_reports(spark: SparkSession, folder: str) -> DataFrame:
    return equipment_reports(spark, folder).select(*DAY_KEY_COLUMNS, "file_path", "line_count")


def _day_bounds(m: DataFrame) -> tuple[date | None, date | None]:
    """First and last folder day present; files whose path does not start with a date are ignored."""
    day = folder_day(F.col("source_file"))
    row = m.select(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    return row.lo, row.hi


def customer_report_rerun(
    spark: SparkSession,
    folder: str,
    customer: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Reports of one customer name over [first_day, last_day].

    Only that customer's master rows and the range's folders are read, so other
    customers' messages never enter the plan.  Defaults: the customer name
    with the most messages and every folder day present.
    """
    m, c, g = _inputs(spark, folder)
    if customer is None:
        top = (
            stg.join_customer(m.select("cust_id"), c)
            .groupBy("custname")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("custname").isNotNull())
            .orderBy(F.col("n").desc(), "custname")
            .first()
        )
        if top is None:
            return rep.equipment_reports(stg.staged_records(m.limit(0), c, g), parameters(spark, folder))
        customer = top.custname
    if first_day is None or last_day is None:
        lo, hi = _day_bounds(m)
        first_day = first_day or lo or previous_day(spark)
        last_day = last_day or hi or previous_day(spark)
    return rerun_for_customer(m, c, g, parameters(spark, folder), customer, first_day, last_day)


def customer_records(messages, customers, groups, customer: str, first_day: date, last_day: date) -> DataFrame:
    """Staged records whose custname is ``customer`` and whose folder day lies in the closed range.

    The day range is a range filter on ``source_file`` that reaches the scan.
    """
    lo = first_day.strftime("%Y/%m/%d/")
    hi = (last_day + timedelta(days=1)).strftime("%Y/%m/%d/")
    in_range = messages.where((F.col("source_file") >= lo) & (F.col("source_file") < hi))
    mine = customers.where(F.col("customer_account_name") == customer)
    return stg.staged_records(in_range, mine, groups)


def rerun_for_customer(messages, customers, groups, params, customer: str, first_day: date, last_day: date) -> DataFrame:
    """Reports whose custname is ``customer`` and whose run date lies in the closed range."""
    return rep.equipment_reports(customer_records(messages, customers, groups, customer, first_day, last_day), params)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder day: landed, periodic, rejected and staged rows; report keys, reports, rejected reports."""
    return summarise_runs(*_inputs(spark, folder))


def summarise_runs(m: DataFrame, c: DataFrame, g: DataFrame) -> DataFrame:
    """The run summary of the given landed messages, one row per folder day."""
    landed = (
        stg.with_run_date(m)
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count(F.when(F.col("datasamplingconfigid").contains(stg.PERIODIC_TOKEN), 1)).alias("periodic"),
        )
    )
    rejected = stg.rejected_messages(m, c, g).groupBy("run_date").agg(F.count(F.lit(1)).alias("rejected"))
    staged = stg.staged_records(m, c, g)
    per_key = staged.groupBy(*DAY_KEY_COLUMNS).agg(
        F.min_by(F.struct(*[F.col(f) for f in rep.METADATA_FIELDS]), stg.order_struct()).alias("meta"),
        F.max_by(F.col("componentserialnumber"), stg.order_struct()).alias("last_serial"),
        F.count(F.lit(1)).alias("records"),
    )
    per_day = per_key.groupBy("run_date").agg(
        F.sum("records").alias("staged"),
        F.count(F.lit(1)).alias("report_keys"),
        F.count(F.when(rep.rejected_report_reason().isNull(), 1)).alias("reports"),
    )
    out = landed.join(rejected, "run_date", "left").join(per_day, "run_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_date",
        F.col("landed").cast("bigint").alias("landed"),
        F.col("periodic").cast("bigint").alias("periodic"),
        F.coalesce(F.col("rejected"), zero).cast("bigint").alias("rejected"),
        F.coalesce(F.col("staged"), zero).cast("bigint").alias("staged"),
        F.coalesce(F.col("report_keys"), zero).cast("bigint").alias("report_keys"),
        F.coalesce(F.col("reports"), zero).cast("bigint").alias("reports"),
        (F.coalesce(F.col("report_keys"), zero) - F.coalesce(F.col("reports"), zero)).cast("bigint").alias("rejected_reports"),
    )


# -- message-level checks -----------------------------------------------------------


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """uuids on two or more rows; identical when the smallest and largest whole rows are equal.

    Most messages arrive once, so the repeated uuids are found first and only their rows are compared.
    """
    m = tables.messages(spark, folder)
    row = F.struct(*[F.col(c) for c in m.columns])
    repeated = m.groupBy("uuid").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("uuid")
    return (
        m.join(repeated, "uuid", "left_semi")
        .groupBy("uuid")
        .agg(
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.count_distinct("source_file").cast("int").alias("files"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .select("uuid", "copies", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    m = tables.messages(spark, folder)
    gen_day = F.try_to_timestamp(F.substring("frm_gen_ts", 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    days = m.select(
        folder_day(F.col("source_file")).alias("folder_day"),
        gen_day.alias("gen_day"),
        (F.col("is_data_replay") == "true").alias("replay"),
    )
    return (
        days.where(F.col("gen_day") < F.col("folder_day"))
        .groupBy("folder_day", "gen_day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("replay"), 1)).alias("replays"))
    )


def scan_day_partition(spark: SparkSession, folder: str, run_date: date | None = None) -> DataFrame:
    """Rows landed in one day's folder; yesterday's by default.

    The folder prefix becomes a pushed-down string filter on the Parquet scan,
    so row groups of other days are skipped.
    """
    m = tables.messages(spark, folder)
    run_date = run_date or previous_day(spark)
    return stg.for_run_date(m, run_date).select("uuid", "source_file", "frm_gen_ts", F.lit(run_date).alias("run_date"))


def scan_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed in the latest day's folder that there is, for tables that are no longer written to."""
    return scan_day_partition(spark, folder, _day_bounds(tables.messages(spark, folder))[1])


# -- master data --------------------------------------------------------------------


def customer_name_merges(spark: SparkSession, folder: str) -> DataFrame:
    return dims.customer_name_merges(tables.customers(spark, folder))


def duplicate_group_ids(spark: SparkSession, folder: str) -> DataFrame:
    return dims.duplicate_group_ids(tables.fleet_groups(spark, folder))


def catalogue_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalogue_columns(tables.catalogue(spark, folder))


def header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cat.header_lines(tables.catalogue(spark, folder))



def stale_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report files written earlier from staged files that a rerun from the messages no longer produces."""
    from fleetreport.plans import staged

    earlier = staged.staged_file_reports(spark, folder).select("file_path")
    rerun = equipment_reports(spark, folder).select("file_path")
    return rep.stale_report_files(earlier, rerun)


def equipment_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per equipment and folder day: rows landed, periodic, staged, giving a data line, and reports written.

    Shows where an equipment's messages drop out between landing and the
    report, so gaps in a day's report can be traced to filtering, master data
    or unusable samples.  Equipment is identified by its id as landed.
    """
    m, c, g = _inputs(spark, folder)
    params = parameters(spark, folder)
    landed = (
        stg.with_run_date(m)
        .groupBy("equipmentid", "run_date")
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count(F.when(F.col("datasamplingconfigid").contains(stg.PERIODIC_TOKEN), 1)).alias("periodic"),
        )
    )
    per_key = rep.line_parts(rep.record_lines(stg.staged_records(m, c, g), params))
    staged = per_key.groupBy("equipmentid", "run_date").agg(
        F.sum("records").alias("staged"),
        F.sum("data_lines").alias("data_lines"),
        F.count(F.when(rep.rejected_report_reason().isNull(), 1)).alias("reports"),
    )
    zero = F.lit(0).cast("bigint")
    out = landed.join(staged, ["equipmentid", "run_date"], "left")
    return out.select(
        "equipmentid",
        "run_date",
        F.col("landed").cast("bigint"),
        F.col("periodic").cast("bigint"),
        F.coalesce(F.col("staged"), zero).cast("bigint").alias("staged"),
        F.coalesce(F.col("data_lines"), zero).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("reports"), zero).cast("bigint").alias("reports"),
    )
