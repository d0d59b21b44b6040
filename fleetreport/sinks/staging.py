"""Write staged records as one JSON-lines file per report key, in the staging layout.

Records are shuffled once by their file path and sorted by ``seq`` within
each partition; the file sink streams each key's lines into its file, so no
key's records are gathered in memory.  File names are fixed per key, so a
rerun replaces exactly the keys it writes and leaves all others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.reports import staging_directory
from fleetreport.schemas import DAY_KEY_COLUMNS, STAGED_COLUMNS
from fleetreport.sinks.files import write_clustered_lines

# Name of the single file in each key's staging folder.
STAGED_FILE_NAME = "records.json"


def staged_json_line() -> F.Column:
    """A staged record as one JSON object with all 15 fields, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in STAGED_COLUMNS]), {"ignoreNullFields": "false"})


def write_staged_files(numbered: DataFrame, root: str) -> DataFrame:
    """Write numbered staged records under ``root``; returns one row per written key folder."""
    with_paths = numbered.select(
        "*",
        staging_directory(numbered).alias("directory"),
        staged_json_line().alias("_line"),
    ).withColumn("_file", F.concat(F.col("directory"), F.lit("/" + STAGED_FILE_NAME)))
    write_clustered_lines(with_paths, root, "_file", "_line", ["seq"])
    return written_folders(numbered)


def written_folders(numbered: DataFrame) -> DataFrame:
    """Per key: its folder, record count and the first and last generation times in seq order."""
    return numbered.groupBy(*DAY_KEY_COLUMNS).agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.min_by("frm_gen_ts", "seq").alias("first_frm_gen_ts"),
        F.max_by("frm_gen_ts", "seq").alias("last_frm_gen_ts"),
    ).select(
        *DAY_KEY_COLUMNS,
        staging_directory(numbered).alias("directory"),
        "records",
        "first_frm_gen_ts",
        "last_frm_gen_ts",
    )
