"""Jobs that show the condition of engines and of the links that deliver their messages.

All go by the time a message was generated or a sample was taken, so neither
late nor repeated messages change what they say about an engine.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetreport.functions.text import folder_day, generated_at
from fleetreport.operators.quantiles import FEW_SLICES, quantiles
from fleetreport.operators.readings import sample_numbers
from fleetreport.operators.samples import parameter_lookup
from fleetreport.operators.staging import filter_periodic
from fleetreport.sources import tables

FAULT_SAMPLING = "FaultSnapshot"

# More windows let fewer readings count for two stretches, but leave more of a busy piece of equipment to one task.
WINDOWS_IN_STRETCH = 2

# The legs of a message's way, each with the columns that tell when it began and ended.
LEGS = {
    "sent": ("frm_gen_ts", "comm_ts"),
    "received": ("comm_ts", "frm_rcvd_ts"),
    "enriched": ("frm_rcvd_ts", "enrich_process_end_ts"),
    "landed": ("enrich_process_end_ts", "landed_at"),
    "total": ("frm_gen_ts", "landed_at"),
}


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, telematics partner and leg: how many messages took it, and their delays in seconds.

    Every delivery counts, also repeated ones.  Where clocks disagree a delay can be negative.
    """
    messages = tables.messages(spark, folder)
    texts = sorted({name for leg in LEGS.values() for name in leg} - {"landed_at"})
    timed = messages.select(
        folder_day(F.col("source_file")).alias("folder_day"), "telematicspartnername", "landed_at", *[generated_at(F.col(c)).alias(c) for c in texts]
    )
    delays = [
        F.struct(F.lit(leg).alias("leg"), ((F.unix_micros(end) - F.unix_micros(start)) / 1e6).alias("delay")) for leg, (start, end) in LEGS.items()
    ]
    group = ["folder_day", "telematicspartnername"]
    legs = timed.where("folder_day is not null").select(*group, F.inline(F.array(*delays)))
    found = quantiles(legs, [*group, "leg"], "delay", {"median_s": 50, "p95_s": 95})
    return found.select(*group, "leg", F.col("rows").alias("messages"), "median_s", "p95_s", F.col("greatest").alias("longest_s"))


def peer_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """How far each piece of equipment reads from the others of its service model, for every parameter.

    ``level`` is the middle of its own numbers, ``usual`` the middle of all levels of the
    model and ``spread`` the middle distance from it, so that each piece of equipment
    weighs the same.  ``deviation`` counts in spreads and is null where there is none.
    """
    equipment = ["equipmentid", "rel_smn"]
    numbers = sample_numbers(tables.spread(tables.messages(spark, folder)), tables.catalogue(spark, folder), *equipment, by_day=True)
    # Equal numbers of a day lie side by side; the last one in order of time tells how many there are.
    equal = Window.partitionBy(*equipment, "day", "spn", "number").orderBy("time")
    counted = numbers.select("*", F.row_number().over(equal).alias("times"), F.lead("time").over(equal).alias("next")).where("next is null")
    levels = quantiles(counted, [*equipment, "spn"], "number", {"level": 50}, "times", FEW_SLICES)
    # A model has one level for each piece of equipment.
    peers = "over (partition by rel_smn, spn)"
    return (
        levels.withColumn("usual", F.expr(f"percentile_disc(0.5) within group (order by level) {peers}"))
        .withColumn("distance", F.abs(F.col("level") - F.col("usual")))
        .withColumn("spread", F.expr(f"percentile_disc(0.5) within group (order by distance) {peers}"))
        .withColumn("peers", F.expr(f"count(*) {peers}"))
        .withColumn("deviation", F.try_divide(F.col("level") - F.col("usual"), F.col("spread")))
        .select("equipmentid", "rel_smn", "spn", "level", "usual", "spread", "peers", "deviation")
    )


def _slopes(days: Column) -> Column:
    """Change per day between every two of the (day, level) entries, which are in order of time."""

    def from_day(first: Column, place: Column) -> Column:
        later = F.slice(days, place + 2, F.size(days))
        return F.transform(later, lambda last: (last["level"] - first["level"]) / F.date_diff(last["day"], first["day"]))

    return F.flatten(F.transform(days, from_day))


def parameter_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether an engine's parameter rises or falls from day to day, from the middle value of each day.

    Every two days are compared: ``rises`` and ``falls`` count the pairs, and ``slope_per_day``
    is the middle of their slopes, which single odd days do not move.  What meets in one
    place is one number for each day of an engine's life.
    """
    engine = ["equipmentid", "componentserialnumber"]
    numbers = sample_numbers(tables.spread(tables.messages(spark, folder)), tables.catalogue(spark, folder), *engine, by_day=True)
    levels = numbers.groupBy(*engine, "spn", "day").agg(F.expr("percentile_disc(0.5) within group (order by number)").alias("level"))
    series = levels.groupBy(*engine, "spn").agg(F.array_sort(F.collect_list(F.struct("day", "level"))).alias("series")).where("size(series) > 1")
    sloped = series.withColumn("slopes", F.array_sort(_slopes(F.col("series"))))
    middle = (F.expr("slopes[(size(slopes) - 1) div 2]") + F.expr("slopes[size(slopes) div 2]")) / 2
    return sloped.select(
        *engine,
        "spn",
        F.col("series")[0]["day"].alias("first_day"),
        F.element_at("series", -1)["day"].alias("last_day"),
        F.size("series").alias("days"),
        F.size(F.filter("slopes", lambda s: s > 0)).cast("long").alias("rises"),
        F.size(F.filter("slopes", lambda s: s < 0)).cast("long").alias("falls"),
        middle.alias("slope_per_day"),
    )


def fault_lead_up(spark: SparkSession, folder: str, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """For every fault snapshot, what the equipment last read on each catalogue parameter within ``window`` before it.

    Time is cut into stretches of a few windows.  A reading that faults of the next
    stretch may still ask for is given to that one too, so every fault finds all it needs
    in its own stretch.  There faults are sorted among the readings and take the latest one
    that precedes them: no fault is ever paired with all the readings of its window, and
    busy equipment is split by stretch.
    """
    length = window // timedelta(microseconds=1)

    def stretch(micros: Column) -> Column:
        return F.floor(micros / (WINDOWS_IN_STRETCH * length))

    at = F.unix_micros("at")
    dated = tables.messages(spark, folder).withColumn("at", generated_at(F.col("frm_gen_ts"))).where("equipmentid is not null and at is not null")
    found = parameter_lookup(filter_periodic(tables.spread(dated)), "equipmentid", "at", "uuid")

    parameter = F.struct("position", F.col("spn").cast("string").alias("spn"), "name", "unit")
    listed = tables.catalogue(spark, folder).agg(F.collect_list(parameter)).scalar()
    wanted = found.where(F.array_contains(listed["spn"], F.col("spn")))
    readings = wanted.select("*", F.explode(F.sequence(stretch(at), stretch(at + length))).alias("stretch"), F.lit(False).alias("is_fault"))
    faults = dated.where(F.col("datasamplingconfigid") == FAULT_SAMPLING).select("uuid", "equipmentid", "at").distinct()
    asked = faults.select("*", F.inline(F.array_distinct(listed)), stretch(at).alias("stretch"), F.lit(True).alias("is_fault"))

    # Dealt out without the parameter, what one message holds stays together and compresses well.
    dealt = readings.unionByName(asked, allowMissingColumns=True).repartition("equipmentid", "stretch")
    reading = F.when(~F.col("is_fault"), F.struct("at", "uuid", "value")).alias("reading")
    fault = F.when(F.col("is_fault"), F.struct("uuid", "position", "name", "unit")).alias("fault")
    events = dealt.select("equipmentid", "stretch", "spn", "at", reading, fault)
    # A reading taken at the instant of a fault comes after it.
    before = Window.partitionBy("equipmentid", "stretch", "spn").orderBy("at", F.col("reading").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_window = F.unix_micros("latest.at") >= at - length
    return (
        events.withColumn("latest", F.max("reading").over(before))
        .where("fault is not null")
        .withColumn("latest", F.when(in_window, F.col("latest")))
        .select(
            "fault.uuid", "equipmentid", F.col("at").alias("fault_at"), "fault.position", "spn", "fault.name", "fault.unit",
            "latest.value", F.col("latest.at").alias("read_at"), F.col("latest.uuid").alias("reading_uuid"),
        )
    )
