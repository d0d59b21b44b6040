"""Reads published CSV reports back into a table of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetreport.session import configure
from fleetreport.sources.files import relative_path

# First cells of the header records that name, number and give the unit of each reading.
NAMES, SPNS, UNITS = "Parameter Name", "SPN", "Units"
# Cells before the readings of a record: a label or an empty cell, the sample time and the horse power.
LEADING_CELLS = 3


def _widest_report(spark: SparkSession, root: str) -> int:
    """How many cells the longest parameter header below ``root`` has; ids hold no commas."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    width = lines.where(F.col("value").startswith(f"{SPNS},,")).agg(F.max(F.size(F.split("value", ",")))).first()[0]
    return width or LEADING_CELLS


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row for each reading in the reports below ``root`` that is not empty.

    Returns ``file_path`` (below ``root``), ``record_no`` (from 1, in the order of the
    file), ``custname, rel_smn, equipmentid, serial, sample_time, horse_power, spn, name,
    unit, value``.  Cells are text as published, with edge spaces; quoted cells may
    hold commas, doubled quotes and line breaks.  Which readings a file has, and their
    names and units, come from its own header records, so reports of different
    catalogues can lie side by side.

    Spark's CSV parser streams a file record by record, so a report of any length takes
    little memory.  Files and folders whose names start with ``_`` or ``.`` are left out, as
    in all of Spark's scans.
    """
    configure(spark)
    root = root.rstrip("/")
    names = [f"c{i}" for i in range(_widest_report(spark, root))]
    records = (
        spark.read.schema(", ".join(f"{name} string" for name in names))
        .options(recursiveFileLookup=True, multiLine=True, lineSep="\n", quote='"', escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxColumns=len(names) + 1)
        .csv(root)
        .select(
            relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
            F.monotonically_increasing_id().alias("place"),
            F.coalesce("c0", F.lit("")).alias("label"),
            F.array(*names).alias("cells"),
        )
    )
    # A file is read by one task from its first record to its last, so places rise by one within it.
    of_file = Window.partitionBy("file_path")

    def header(label: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col("cells"))).over(of_file)

    def text(cells: Column | str, place: int) -> Column:
        return F.coalesce(F.get(cells, F.lit(place)), F.lit(""))

    data = records.select(
        "*",
        (F.col("place") - F.min(F.when(F.col("label") == "", F.col("place"))).over(of_file) + 1).cast("int").alias("record_no"),
        text(header("Customer_Name"), 1).alias("custname"),
        text(header("SMN"), 1).alias("rel_smn"),
        text(header("ESN"), 1).alias("serial"),
        F.arrays_zip(header(SPNS).alias("spn"), header(NAMES).alias("name"), header(UNITS).alias("unit"), F.col("cells").alias("value")).alias("readings"),
    ).where("label = ''")
    readings = F.slice("readings", LEADING_CELLS + 1, len(names))
    return data.select(
        "file_path",
        "record_no",
        "custname",
        "rel_smn",
        F.get(F.reverse(F.split("file_path", "/")), F.lit(3)).alias("equipmentid"),
        "serial",
        text("cells", 1).alias("sample_time"),
        text("cells", 2).alias("horse_power"),
        F.inline(readings),
    ).where("value <> '' and spn is not null")
