"""The parameter catalogue: which readings a report shows, in which order, with which labels.

The catalogue is configuration of bounded size (a few dozen rows).  It is read
once on the driver so that the per-record pivot becomes a fixed list of native
column expressions: no join, no shuffle, one pass over the records.  A size
check keeps an oversized table from being pulled to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.text import csv_cell, py_csv_cell

# Upper bound on catalogue rows; each row becomes one report column.
MAX_CATALOGUE_ROWS = 10_000


@dataclass(frozen=True)
class Parameter:
    position: int
    spn: str
    name: str
    unit: str
    source_addr: int


def catalogue_columns(catalogue: DataFrame) -> DataFrame:
    """The catalogue as given: position, spn, name, unit, source_addr."""
    return catalogue.select(
        F.col("position").cast("int"),
        F.col("spn").cast("string"),
        F.col("name").cast("string"),
        F.col("unit").cast("string"),
        F.col("source_addr").cast("int"),
    )


def load_parameters(catalogue: DataFrame) -> list[Parameter]:
    """Catalogue rows in report column order, checked against MAX_CATALOGUE_ROWS."""
    rows = catalogue_columns(catalogue).orderBy("position").limit(MAX_CATALOGUE_ROWS + 1).collect()
    if len(rows) > MAX_CATALOGUE_ROWS:
        raise ValueError(f"parameter catalogue has more than {MAX_CATALOGUE_ROWS} rows")
    return [Parameter(r.position, r.spn, r.name, r.unit, r.source_addr) for r in rows]


def header_texts(params: list[Parameter], quote: bool = True, source_line: bool = False) -> list[str]:
    """Report lines 12 to 14 (and optionally the source-address line), without line ends."""
    def joined(values):
        return "".join(py_csv_cell(str(v), quote) + "," for v in values)

    lines = [
        "Parameter Name,DLA Timestamp,Horse_Power," + joined(p.name for p in params),
        "SPN,,," + joined(p.spn for p in params),
        "Units,,," + joined(p.unit for p in params),
    ]
    if source_line:
        lines.append("Source Address,,," + joined(p.source_addr for p in params))
    return lines


def header_lines(catalogue: DataFrame, quote: bool = True, source_line: bool = False) -> DataFrame:
    """The fixed header lines as rows (line_no 12..14), computed by Spark from the catalogue."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "name", "spn", "unit", "source_addr")))

    def joined(field):
        return F.concat(
            F.array_join(F.transform(ordered, lambda p: F.concat(csv_cell(p[field].cast("string"), quote), F.lit(","))), ""),
        )

    specs = [
        (12, F.lit("Parameter Name,DLA Timestamp,Horse_Power,"), "name"),
        (13, F.lit("SPN,,,"), "spn"),
        (14, F.lit("Units,,,"), "unit"),
    ]
    if source_line:
        specs.append((15, F.lit("Source Address,,,"), "source_addr"))
    agg = catalogue_columns(catalogue).agg(
        F.array(*[F.struct(F.lit(n).alias("line_no"), F.concat(prefix, joined(field)).alias("text")) for n, prefix, field in specs]).alias("lines")
    )
    return agg.select(F.inline("lines"))
