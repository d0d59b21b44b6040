"""Staging: landed messages to typed, enriched, keyed staged records.

The steps are plain column expressions and broadcast joins, so the whole chain
from the message scan to a staged record runs in one stage without a shuffle;
only numbering a report's records (``seq``) needs data movement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.json_values import double_text
from fleetreport.functions.text import folder_day
from fleetreport.operators.dimensions import customer_names, group_names
from fleetreport.operators.sequence import number_within
from fleetreport.schemas import (
    DAY_KEY_COLUMNS,
    KEY_COLUMNS,
    MESSAGE_COLUMNS,
    NUMBER_TO_TEXT_FIELDS,
    PERIODIC_TOKEN,
    STAGED_COLUMNS,
)

# Columns that identify a landed row; carried next to the message fields.
ROW_ID_COLUMNS = ["uuid", "source_file", "landed_at"]

# Reasons a periodic message cannot be derived, in check order.
DERIVE_REASONS = ("no group", "no subgroup", "no ecm_code", "no ecm_rev")


def with_run_date(messages: DataFrame) -> DataFrame:
    """Add ``run_date``: the landing folder day of each row's source file."""
    return messages.withColumn("run_date", folder_day(F.col("source_file")))


def apply_mapping(messages: DataFrame) -> DataFrame:
    """Type the 44 message fields to the staging schema.

    Three integer fields become decimal text and ``horse_power`` becomes the
    shortest text that reads back as the same double; ``samples`` stays the
    message's JSON text.  Row identity columns are kept when present.
    """
    extra = [c for c in ROW_ID_COLUMNS + ["run_date"] if c in messages.columns and c not in MESSAGE_COLUMNS]
    cols = []
    for name in MESSAGE_COLUMNS:
        if name in NUMBER_TO_TEXT_FIELDS:
            cols.append(F.col(name).cast("string").alias(name))
        elif name == "horse_power":
            cols.append(double_text(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return messages.select(*cols, *extra)


def filter_periodic(df: DataFrame, token: str = PERIODIC_TOKEN) -> DataFrame:
    """Rows whose sampling configuration id contains ``token`` (case-sensitive; null fails)."""
    return df.where(F.col("datasamplingconfigid").contains(token))


def _missing(arr: Column) -> Column:
    return arr.isNull() | (F.size(arr) == 0)


def derive_reason() -> Column:
    """First reason a periodic message lacks a group, subgroup or calibration part."""
    return (
        F.when(_missing(F.col("group_ids")), F.lit("no group"))
        .when(_missing(F.col("sub_group_ids")), F.lit("no subgroup"))
        .when(F.col("ecm_code").isNull(), F.lit("no ecm_code"))
        .when(F.col("ecm_rev").isNull(), F.lit("no ecm_rev"))
    )


def derive_columns(df: DataFrame) -> DataFrame:
    """Add group_id, subgroup_id (first array elements), calibration and reject_reason."""
    return df.withColumns(
        {
            "group_id": F.get(F.col("group_ids"), 0),
            "subgroup_id": F.get(F.col("sub_group_ids"), 0),
            "calibration": F.concat(F.col("ecm_code"), F.lit("."), F.col("ecm_rev")),
            "reject_reason": derive_reason(),
        }
    )


def derived_messages(messages: DataFrame, token: str = PERIODIC_TOKEN) -> DataFrame:
    """Periodic, typed, derived messages with their folder day; rejects still included."""
    return derive_columns(apply_mapping(filter_periodic(with_run_date(messages), token)))


def good_rows(derived: DataFrame) -> DataFrame:
    return derived.where(F.col("reject_reason").isNull())


def join_customer(derived: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join on cust_id = customer_id, adding custname."""
    dim = customer_names(customers)
    return derived.join(dim, derived["cust_id"] == dim["customer_id"], "inner").drop("customer_id")


def join_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner join group_id to the group table, adding group_name; repeated ids multiply rows."""
    dim = group_names(groups).withColumnRenamed("group_id", "_gid")
    return df.join(dim, df["group_id"] == dim["_gid"], "inner").drop("_gid")


def join_subgroup(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner join subgroup_id to the same group table in its second role, adding subgroup_name."""
    dim = group_names(groups).select(F.col("group_id").alias("_sgid"), F.col("group_name").alias("subgroup_name"))
    return df.join(dim, df["subgroup_id"] == dim["_sgid"], "inner").drop("_sgid")


def enriched_messages(messages: DataFrame, customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Good derived rows joined to customer, group and subgroup (inner joins)."""
    return join_subgroup(join_group(join_customer(good_rows(derived_messages(messages)), customers), groups), groups)


def null_key(cols: list[str] = KEY_COLUMNS) -> Column:
    """True when any report key part is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def staged_records(messages: DataFrame, customers: DataFrame, groups: DataFrame, keep_ids: bool = False) -> DataFrame:
    """The 15-field staged records plus run_date; rows with a null key part are left out.

    With ``keep_ids`` the row identity columns (uuid, source_file, landed_at) follow.
    """
    enriched = enriched_messages(messages, customers, groups).where(~null_key())
    extra = ROW_ID_COLUMNS if keep_ids else []
    return enriched.select(*STAGED_COLUMNS, "run_date", *extra)


def record_order() -> list[Column]:
    """Order of a report's records: generation time text, then samples, then the other fields."""
    rest = [c for c in STAGED_COLUMNS if c not in ("frm_gen_ts", "samples")]
    return [F.col(c).asc_nulls_first() for c in ["frm_gen_ts", "samples", *rest]]


def record_slice() -> Column:
    """The hour of a record's generation time as text, which cuts a busy key into slices that follow the record order."""
    return F.coalesce(F.substring("frm_gen_ts", 1, 13), F.lit(""))


def order_struct() -> Column:
    """The record order as one comparable struct (struct comparison is field by field, nulls first)."""
    rest = [c for c in STAGED_COLUMNS if c not in ("frm_gen_ts", "samples")]
    return F.struct(*[F.col(c) for c in ["frm_gen_ts", "samples", *rest]])


def for_run_date(messages: DataFrame, run_date) -> DataFrame:
    """Rows landed in the folder of ``run_date``; the prefix filter reaches the Parquet scan."""
    if run_date is None:
        return messages
    return messages.where(F.col("source_file").startswith(run_date.strftime("%Y/%m/%d/")))


def nightly_staging_run(
    messages: DataFrame, customers: DataFrame, groups: DataFrame, run_date=None, keep_ids: bool = False
) -> DataFrame:
    """Staged records of one folder day (all days when ``run_date`` is None), numbered by ``seq``."""
    staged = staged_records(for_run_date(messages, run_date), customers, groups, keep_ids=keep_ids)
    return number_within(staged, DAY_KEY_COLUMNS, record_order(), record_slice())


def rejected_messages(messages: DataFrame, customers: DataFrame, groups: DataFrame, run_date=None) -> DataFrame:
    """Periodic rows that never reach a staged record, each with its first reason.

    Master-data matches are tested against distinct ids, so a repeated group id
    cannot multiply a rejected row.
    """
    derived = derived_messages(for_run_date(messages, run_date))
    cust = customer_names(customers).select(F.col("customer_id").alias("_cid"), "custname")
    gids = groups.select(F.col("group_id").alias("_gid")).distinct()
    sgids = gids.select(F.col("_gid").alias("_sgid"))
    checked = (
        derived.join(cust, derived["cust_id"] == cust["_cid"], "left")
        .join(gids, F.col("group_id") == gids["_gid"], "left")
        .join(sgids, F.col("subgroup_id") == sgids["_sgid"], "left")
    )
    reason = (
        F.coalesce(
            F.col("reject_reason"),
            F.when(F.col("_cid").isNull(), F.lit("unknown customer"))
            .when(F.col("_gid").isNull(), F.lit("unknown group"))
            .when(F.col("_sgid").isNull(), F.lit("unknown subgroup"))
            .when(null_key(), F.lit("null key")),
        )
    )
    return checked.select(*ROW_ID_COLUMNS, "run_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def unmatched_dimension_refs(messages: DataFrame, customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Counts of good derived rows dropped for a missing customer, group or subgroup, per folder day."""
    rejected = rejected_messages(messages, customers, groups)
    names = {"unknown customer": "customer", "unknown group": "group", "unknown subgroup": "subgroup"}
    missing = F.coalesce(*[F.when(F.col("reason") == k, F.lit(v)) for k, v in names.items()])
    return (
        rejected.select("run_date", missing.alias("missing"))
        .where(F.col("missing").isNotNull())
        .groupBy("run_date", "missing")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def report_keys(messages: DataFrame, customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (custname, rel_smn, equipmentid, run_date) after the customer join, with has_records.

    A key has records when at least one of its rows also matches a group and a
    subgroup and has no null key part; the flags come from the same pass.
    """
    derived = good_rows(derived_messages(messages))
    joined = join_customer(derived, customers)
    gids = groups.select(F.col("group_id").alias("_gid")).distinct()
    sgids = gids.select(F.col("_gid").alias("_sgid"))
    flagged = joined.join(gids, F.col("group_id") == gids["_gid"], "left").join(
        sgids, F.col("subgroup_id") == sgids["_sgid"], "left"
    )
    has_group = F.col("_gid").isNotNull()
    has_sub = has_group & F.col("_sgid").isNotNull()
    staged = has_sub & ~null_key()
    return flagged.groupBy(*DAY_KEY_COLUMNS).agg(
        F.bool_or(staged).alias("has_records"),
        F.bool_or(has_group).alias("_any_group"),
        F.bool_or(has_sub).alias("_any_sub"),
    )


def empty_report_keys(keys_with_flags: DataFrame) -> DataFrame:
    """Keys of :func:`report_keys` without records, with the reason no record was staged."""
    reason = (
        F.when(~F.col("_any_group"), F.lit("no group"))
        .when(~F.col("_any_sub"), F.lit("no subgroup"))
        .otherwise(F.lit("null key"))
    )
    return keys_with_flags.where(~F.col("has_records")).select(*DAY_KEY_COLUMNS, reason.alias("reason"))


def filter_equipment(staged: DataFrame, cust: str, smn: str, equip: str) -> DataFrame:
    """One equipment series: exact, case-sensitive equality on the three key parts."""
    return staged.where((F.col("custname") == cust) & (F.col("rel_smn") == smn) & (F.col("equipmentid") == equip))


def busiest_key(staged: DataFrame):
    """The key with the most staged rows (ties: smallest key text), as a Row or None."""
    return (
        staged.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), *[F.col(c).asc() for c in KEY_COLUMNS])
        .first()
    )
