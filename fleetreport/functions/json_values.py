"""Column functions that parse message JSON and render values as report text.

Everything here is a native Spark expression over the VARIANT type, so the
work stays inside the JVM and runs where the data is.  Report cells print
readings the way a Python program prints a parsed JSON value:

* a string verbatim, ``true``/``false`` as ``True``/``False``, null as ``None``;
* an integer as written;
* a fraction or exponent number as the shortest decimal that reads back as the
  same double, ``.0`` on whole values and exponent form (``3e-07``, ``1e+16``)
  below 1e-4 or from 1e16;
* arrays and objects as compact JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_text(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when it is not valid JSON."""
    return F.try_parse_json(text)


# A JSON string token (unrolled, possessive: no deep regex recursion on long
# strings) or a number token starting with -0.
_STRING_OR_MINUS_ZERO = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-0(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)'
# A marked number token that is a negative zero with a fraction or exponent.
_MARKED_FLOAT_MINUS_ZERO = "\u0001-0(?:\\.0+|(?:\\.0*)?[eE][-+]?[0-9]+)\u0002"


def parse_readings_json(text: Column) -> Column:
    """Parse samples JSON, keeping the sign of a negative zero such as ``-0.0``.

    The VARIANT parser stores ``-0.0`` as a decimal, which has no negative
    zero, while the report prints it as ``-0.0``.  Number tokens that are a
    negative zero are rewritten outside strings to an exponent form that the
    parser keeps as a double; other text is untouched.  Dates such as
    ``2024-06-01`` do not count, so hardly any text has to be searched for tokens.
    """
    marked = F.regexp_replace(text, _STRING_OR_MINUS_ZERO, "$1\u0001$2\u0002")
    widened = F.regexp_replace(marked, _MARKED_FLOAT_MINUS_ZERO, "-0.0e-999")
    cleaned = F.regexp_replace(widened, "[\u0001\u0002]", "")
    minus_zero = text.contains("-0.") | text.contains("-0e") | text.contains("-0E")
    return F.try_parse_json(F.when(minus_zero, cleaned).otherwise(text))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for other values."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for other values."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def variant_text(v: Column) -> Column:
    """A JSON string value as text; null for anything else."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_type(v: Column) -> Column:
    """JSON type name of a value: string, number, boolean, null, array or object."""
    t = F.schema_of_variant(v)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; keeps expression trees small."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _float_text_from_parts(s: Column) -> Column:
    """Python float text of a number given as decimal or E-notation text."""
    def from_groups(sign, int_part, frac_part, exp_text):
        exponent = F.coalesce(exp_text.try_cast("int"), F.lit(0))
        return let(
            F.concat(int_part, frac_part),
            lambda all_digits: let(
                F.regexp_replace(all_digits, r"^0+", ""),
                lambda no_lead: let(
                    F.regexp_replace(no_lead, r"0+$", ""),
                    lambda digits: let(
                        F.length(int_part) + exponent - (F.length(all_digits) - F.length(no_lead)),
                        lambda point: _format_python_float(sign == "-", digits, point),
                    ),
                ),
            ),
        )

    return let(
        F.regexp_extract(s, r"^([-+]?)", 1),
        lambda sign: let(
            F.regexp_extract(s, r"^[-+]?([0-9]*)", 1),
            lambda int_part: let(
                F.regexp_extract(s, r"^[-+]?[0-9]*\.([0-9]*)", 1),
                lambda frac_part: from_groups(sign, int_part, frac_part, F.regexp_extract(s, r"[eE]([-+]?[0-9]+)$", 1)),
            ),
        ),
    )


def _format_python_float(negative: Column, digits: Column, point: Column) -> Column:
    """Lay out significant ``digits`` with the decimal point after ``point`` digits."""
    n = F.length(digits)
    e10 = point - 1
    mantissa = F.when(n > 1, F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), digits.substr(F.lit(2), n))).otherwise(digits)
    exp_digits = F.abs(e10).cast("string")
    scientific = F.concat(
        mantissa,
        F.lit("e"),
        F.when(e10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e10) < 10, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
    )
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    )
    unsigned = F.when(n == 0, F.lit("0.0")).when((e10 < -4) | (e10 >= 16), scientific).otherwise(plain)
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), unsigned)


def _significant_digits(s: Column) -> Column:
    digits = F.regexp_replace(F.regexp_extract(s, r"^[-+]?([0-9.]*)", 1), r"\.", "")
    return F.length(F.regexp_replace(F.regexp_replace(digits, r"^0+", ""), r"0+$", ""))


def float_text(s: Column) -> Column:
    """Python ``repr`` of a float given as number text (decimal or E-notation).

    Up to 15 significant digits a decimal reads back exactly, so the digits are
    kept as they are; longer inputs are first rounded through a double.
    """
    return let(
        s,
        lambda x: F.when(_plain_and_exact(x), _trim_fraction(x)).when(
            x.isNotNull(),
            F.when(_significant_digits(x) > 15, _float_text_from_parts(shortest_scientific(x.try_cast("double")))).otherwise(
                _float_text_from_parts(x)
            ),
        ),
    )


def shortest_scientific(d: Column) -> Column:
    """The shortest of the 15, 16 and 17 significant-digit forms of a double that reads back as it.

    ``cast(double as string)`` on older JVMs can print one digit more than
    needed; the nearest decimal with fewer digits is tried first instead.
    """
    forms = [F.format_string(f"%.{k}e", d) for k in (14, 15, 16)]
    return F.when(forms[0].cast("double") == d, forms[0]).when(forms[1].cast("double") == d, forms[1]).otherwise(forms[2])


def _plain_and_exact(x: Column) -> Column:
    """Plain decimal text of at most 15 digits between 1e-4 and 1e16: it already is the shortest form."""
    return (F.length(x) <= 16) & x.rlike(r"^-?[0-9]+\.[0-9]+$") & ~x.rlike(r"^-?0\.0000")


def _trim_fraction(x: Column) -> Column:
    """Drop trailing fraction zeros, keeping one digit after the point: 76.50 -> 76.5, 100.00 -> 100.0."""
    trimmed = F.regexp_replace(x, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def double_text(d: Column) -> Column:
    """Python ``repr`` of a DOUBLE column, e.g. 620.0 -> '620.0', 1e16 -> '1e+16'."""

    def from_double(v: Column) -> Column:
        plain = v.cast("string")
        return F.when(_plain_and_exact(plain), _trim_fraction(plain)).when(
            v.isNotNull(), _float_text_from_parts(shortest_scientific(v))
        )

    return let(d, from_double)


def render_value(v: Column) -> Column:
    """Report text of one JSON value (see the module docstring); null stays null."""
    return let(F.struct(v.alias("v"), F.schema_of_variant(v).alias("t")), lambda b: _render(b["v"], b["t"]))


def _render(v: Column, t: Column) -> Column:
    dec_precision = F.regexp_extract(t, r"^DECIMAL\((\d+),", 1).try_cast("int")
    dec_scale = F.regexp_extract(t, r"^DECIMAL\(\d+,(\d+)\)", 1).try_cast("int")
    as_text = v.cast("string")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t == "VOID", F.lit("None"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), as_text)
        # The parser keeps integers that overflow a long as scale-0 decimals,
        # while whole fractions such as 100.0 come back as short scale-0 decimals.
        .when((dec_scale == 0) & (dec_precision >= 19), as_text)
        .when(t.startswith("DECIMAL"), float_text(as_text))
        .when(t.isin("DOUBLE", "FLOAT"), double_text(F.try_variant_get(v, "$", "double")))
        .when(t.startswith("ARRAY") | t.startswith("OBJECT"), F.to_json(v))
        .otherwise(as_text)
    )


def field_text(v: Column) -> Column:
    """A record field as text: strings verbatim, other values rendered; null if absent or null."""
    return F.when(~F.is_variant_null(v), render_value(v))


def samples_kind(samples: Column, parsed: Column, arr: Column) -> Column:
    """Classify samples text, given its parsed value and elements: null, blank, invalid, not_array, empty or array."""
    return (
        F.when(samples.isNull(), F.lit("null"))
        .when(samples == "", F.lit("blank"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(arr.isNull(), F.lit("not_array"))
        .when(F.size(arr) == 0, F.lit("empty"))
        .otherwise(F.lit("array"))
    )


def block_parameters(block: Column) -> Column:
    """The ``parameters`` object of a block as a map; null unless block and member are objects."""
    return F.try_variant_get(block, "$.parameters", "map<string,variant>")


def reading_entries(blocks: Column) -> Column:
    """All (key, value) readings of a block list, in block order.

    Blocks that are not objects holding an object ``parameters`` member are
    passed over; a key repeated inside one object was already resolved to its
    last value by the parser.
    """
    return F.flatten(F.transform(F.filter(F.transform(blocks, block_parameters), lambda p: p.isNotNull()), F.map_entries))


def distinct_last_readings(entries: Column) -> Column:
    """One (spn, value) per distinct key, the value from the last block holding it."""

    def last_of(es: Column, keys: Column) -> Column:
        return F.transform(
            keys,
            lambda k: F.struct(
                k.alias("spn"),
                F.element_at(F.filter(es, lambda e: e["key"] == k), -1)["value"].alias("value"),
            ),
        )

    def per_key(es: Column) -> Column:
        as_they_are = F.transform(es, lambda e: F.struct(e["key"].alias("spn"), e["value"].alias("value")))
        # Keys repeat only between blocks, and most samples have one.
        return let(
            F.array_distinct(F.transform(es, lambda e: e["key"])),
            lambda keys: F.when(F.size(keys) == F.size(es), as_they_are).otherwise(last_of(es, keys)),
        )

    # Bound once: ``entries`` is read inside a lambda that runs per key.
    return let(entries, per_key)
