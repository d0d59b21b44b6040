"""Operators over the ``samples`` JSON text of a message or staged record.

The text is parsed once per row into a VARIANT; every later step (kind,
first sample, parameter blocks, pivot, data line) reads that parsed value with
native expressions, so no Python runs per row and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.functions import json_values as J
from fleetreport.functions.text import csv_cell, csv_cells
from fleetreport.operators.catalogue import Parameter

# Reasons a record yields no data line, in the order they are checked.
RECORD_REJECT_REASONS = (
    "no samples",
    "samples invalid",
    "samples not array",
    "samples empty",
    "no dateTimestamp",
    "no block list",
    "no horse_power",
)


def sample_view(samples: Column) -> Column:
    """Struct describing a samples text: kind, sample count and the parts of sample 0."""

    def from_parsed(parsed: Column) -> Column:
        return J.let(
            J.as_array(parsed),
            lambda arr: J.let(
                J.as_object(F.get(arr, 0)),
                lambda first: J.let(
                    first["convertedEquipmentParameters"],
                    lambda block_list: _view(samples, parsed, arr, first, block_list),
                ),
            ),
        )

    return J.let(J.parse_readings_json(samples), from_parsed)


def _view(samples: Column, parsed: Column, arr: Column, first: Column, block_list: Column) -> Column:
    blocks = J.as_array(block_list)
    has_time = F.coalesce(F.map_contains_key(first, F.lit("dateTimestamp")), F.lit(False))
    time_value = first["dateTimestamp"]
    return F.struct(
        J.samples_kind(samples, parsed, arr).alias("kind"),
        F.when(arr.isNotNull(), F.size(arr)).alias("n_samples"),
        first.isNotNull().alias("first_is_object"),
        has_time.alias("has_time"),
        F.when(has_time, F.coalesce(J.render_value(time_value), F.lit("None"))).alias("sample_time"),
        (block_list.isNotNull() & ~F.coalesce(F.is_variant_null(block_list), F.lit(False))).alias("has_block_list"),
        blocks.alias("blocks"),
        F.when(blocks.isNotNull(), F.size(blocks)).alias("n_blocks"),
    )


def with_sample_view(df: DataFrame, samples_col: str = "samples", name: str = "_sv") -> DataFrame:
    """Add the parsed view of ``samples_col`` as struct column ``name``.

    The view is produced by a generator over a one-element array so that
    filters on its fields are not pushed below it and the JSON is parsed once.
    """
    return df.select("*", F.explode(F.array(sample_view(F.col(samples_col)))).alias(name))


def record_reject_reason(view: Column, horse_power: Column) -> Column:
    """First reason a record cannot give a data line; null when it can or when samples is ''."""
    return (
        F.when(view["kind"] == "null", F.lit("no samples"))
        .when(view["kind"] == "blank", F.lit(None))
        .when(view["kind"] == "invalid", F.lit("samples invalid"))
        .when(view["kind"] == "not_array", F.lit("samples not array"))
        .when(view["kind"] == "empty", F.lit("samples empty"))
        .when(~view["has_time"], F.lit("no dateTimestamp"))
        .when(~view["has_block_list"], F.lit("no block list"))
        .when(horse_power.isNull(), F.lit("no horse_power"))
    ).cast("string")


def readings(view: Column, params: list[Parameter]) -> Column:
    """One rendered reading per catalogue parameter ('' when no block holds it).

    Readings outside the catalogue are dropped first; each remaining key is
    rendered once and looked up through a map, so the cost per record grows
    with the keys it holds, not with keys times catalogue size.
    """
    if not params:
        return F.array().cast("array<string>")
    wanted = F.array(*[F.lit(p.spn) for p in params])

    def from_entries(entries: Column) -> Column:
        kept = F.filter(entries, lambda e: F.array_contains(wanted, e["key"]))
        rendered = F.transform(
            J.distinct_last_readings(kept),
            lambda r: F.struct(r["spn"].alias("key"), F.coalesce(J.render_value(r["value"]), F.lit("None")).alias("value")),
        )
        # Bound with let: an expression used inside a lambda would otherwise be
        # evaluated again for every catalogue entry.
        return J.let(
            F.map_from_entries(rendered),
            lambda lookup: F.transform(wanted, lambda s: F.coalesce(F.try_element_at(lookup, s), F.lit(""))),
        )

    return J.let(F.coalesce(J.reading_entries(view["blocks"]), F.array()), from_entries)


def data_line(view: Column, horse_power: Column, reading_values: Column, quote: bool = True) -> Column:
    """Report data line without its line end: blank cell, sample time, horse power, readings, trailing ','."""
    cells = F.array_join(F.concat(csv_cells(reading_values, quote), F.array(F.lit(""))), ",")
    return F.concat(
        F.lit(","),
        csv_cell(view["sample_time"], quote),
        F.lit(","),
        csv_cell(horse_power, quote),
        F.lit(","),
        cells,
    )


def with_data_line(
    df: DataFrame,
    params: list[Parameter],
    horse_power_col: str = "horse_power",
    samples_col: str = "samples",
    quote: bool = True,
) -> DataFrame:
    """Add ``reject_reason``, ``skipped``, ``readings`` and ``line`` (null when no data line)."""
    viewed = with_sample_view(df, samples_col)
    v = F.col("_sv")
    hp = F.col(horse_power_col)
    reason = record_reject_reason(v, hp)
    out = viewed.withColumns(
        {
            "reject_reason": reason,
            "skipped": v["kind"] == "blank",
        }
    )
    yields = F.col("reject_reason").isNull() & ~F.col("skipped")
    out = out.withColumn("readings", F.when(yields, readings(v, params)))
    out = out.withColumn("line", F.when(yields, data_line(v, hp, F.col("readings"), quote)))
    return out


# ---------------------------------------------------------------------------
# Message-level views of the samples text


def parse_samples(messages: DataFrame) -> DataFrame:
    """Kind of every message's samples text and its sample count."""
    return with_sample_view(messages.select("uuid", "source_file", "samples")).select(
        "uuid",
        "source_file",
        F.col("_sv.kind").alias("kind"),
        F.when(F.col("_sv.kind") == "array", F.col("_sv.n_samples")).alias("n_samples"),
    )


def first_sample(messages: DataFrame) -> DataFrame:
    """Time and block count of sample 0 for messages whose samples is a non-empty array."""
    viewed = with_sample_view(messages.select("uuid", "source_file", "samples"))
    return viewed.where(F.col("_sv.kind") == "array").select(
        "uuid",
        "source_file",
        F.when(F.col("_sv.first_is_object"), F.lit("object")).otherwise(F.lit("other")).alias("sample_kind"),
        F.col("_sv.has_time").alias("has_time"),
        F.col("_sv.sample_time").alias("sample_time"),
        F.col("_sv.n_blocks").alias("n_blocks"),
    )


def parameter_lookup(messages: DataFrame, *carried: str) -> DataFrame:
    """One row per distinct parameter key of sample 0, valued from the last block holding it.

    The message columns named in ``carried`` come first, ``uuid`` and ``source_file`` unless others are given.
    """
    carried = carried or ("uuid", "source_file")
    viewed = with_sample_view(messages.select(*carried, "samples"))
    viewed = viewed.where((F.col("_sv.kind") == "array") & F.col("_sv.first_is_object"))
    found = viewed.select(
        *carried,
        F.explode(J.distinct_last_readings(J.reading_entries(F.coalesce(F.col("_sv.blocks"), F.array())))).alias("r"),
    )
    return found.select(*carried, F.col("r.spn").alias("spn"), J.render_value(F.col("r.value")).alias("value"))


def render_values(messages: DataFrame) -> DataFrame:
    """Every reading occurrence in sample 0's blocks with its JSON type and report text."""
    viewed = with_sample_view(messages.select("uuid", "source_file", "samples"))
    blocks = viewed.select("uuid", "source_file", F.posexplode(F.col("_sv.blocks")).alias("block_pos", "block"))
    params = blocks.select(
        "uuid", "source_file", "block_pos", F.explode(J.block_parameters(F.col("block"))).alias("spn", "value")
    )
    return params.select(
        "uuid",
        "source_file",
        F.col("block_pos").cast("int"),
        "spn",
        J.json_type(F.col("value")).alias("json_type"),
        J.render_value(F.col("value")).alias("rendered"),
    )


def uncatalogued_spns(messages: DataFrame, params: list[Parameter]) -> DataFrame:
    """Parameter keys found in any sample that the catalogue does not list."""
    known = [p.spn for p in params]
    arr = J.as_array(J.parse_json_text(F.col("samples")))
    keys = F.flatten(
        F.transform(
            F.coalesce(arr, F.array()),
            lambda s: F.coalesce(
                F.transform(J.reading_entries(J.as_array(J.as_object(s)["convertedEquipmentParameters"])), lambda e: e["key"]),
                F.array().cast("array<string>"),
            ),
        )
    )
    per_row = messages.select(J.let(keys, lambda ks: F.filter(ks, lambda k: ~k.isin(known)) if known else ks).alias("keys"))
    per_key = per_row.select(
        F.explode(
            J.let(
                F.col("keys"),
                lambda ks: F.transform(
                    F.array_distinct(ks), lambda k: F.struct(k.alias("spn"), F.size(F.filter(ks, lambda x: x == k)).alias("n"))
                ),
            )
        ).alias("o")
    )
    return per_key.groupBy(F.col("o.spn").alias("spn")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("o.n")).cast("bigint").alias("occurrences")
    )
