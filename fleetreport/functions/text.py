"""Text column functions: CSV cells, path segments, dates in paths, URL keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force a CSV cell to be quoted (RFC 4180).
_CSV_SPECIAL = r'[,"\r\n]'
_EMPTY_OR_DOTS = r"(^|/)\.{0,2}(/|$)"

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def csv_cell(c: Column, quote: bool = True) -> Column:
    """A CSV cell: wrapped in double quotes, inner quotes doubled, when it holds , " or a line break."""
    if not quote:
        return c
    return F.when(
        c.rlike(_CSV_SPECIAL),
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(c)


def csv_cells(values: Column, quote: bool = True) -> Column:
    """:func:`csv_cell` of each text of an array; one look at all of them tells whether any needs quotes."""
    if not quote:
        return values
    return F.when(F.array_join(values, "").rlike(_CSV_SPECIAL), F.transform(values, lambda v: csv_cell(v))).otherwise(values)


def py_csv_cell(value: str, quote: bool = True) -> str:
    """Driver-side twin of :func:`csv_cell` for configuration text such as catalogue labels."""
    if quote and any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields of one CSV line; commas inside quoted cells are not counted."""
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def path_segment(c: Column) -> Column:
    """Escape one path segment: '%' -> %25, '/' -> %2F, and a dots-only segment gets every dot as %2E."""
    escaped = F.replace(F.replace(c, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    return F.when(c.rlike(r"^\.+$"), F.replace(c, F.lit("."), F.lit("%2E"))).otherwise(escaped)


def is_safe_path(path: Column) -> Column:
    """True for paths below a folder: not absolute, and without empty, '.' and '..' segments."""
    return F.coalesce(~path.rlike(_EMPTY_OR_DOTS), F.lit(False))


def model_segment(rel_smn: Column) -> Column:
    """Folder name of a service model: spaces become '_' before escaping."""
    return path_segment(F.replace(rel_smn, F.lit(" "), F.lit("_")))


def folder_day(source_file: Column) -> Column:
    """Landing folder day of a landed file: its first ten characters read as yyyy/MM/dd."""
    return F.try_to_timestamp(F.substring(source_file, 1, 10), F.lit("yyyy/MM/dd")).cast("date")


def generated_at(text: Column) -> Column:
    """The instant of a generation time; UTC where it names no zone, null where it is no time."""
    return F.when(text.rlike(_TIME), F.try_to_timestamp(F.when(text.rlike(_ZONE), text).otherwise(F.concat(text, F.lit("Z")))))


def decode_object_key(key: Column) -> Column:
    """Percent-decode an object key as UTF-8 once; '+' stays '+'; malformed keys come back unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(key, F.lit("+"), F.lit("%2B"))), key)


def previous_day(spark) -> date:
    """Yesterday in the session time zone: the default run date of the nightly jobs."""
    from pyspark.sql import functions as F

    return spark.range(1).select(F.date_sub(F.current_date(), 1).alias("d")).first().d
