"""Report text of JSON values equals what Python prints for the parsed value."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetreport.functions import json_values as J
from fleetreport.functions.text import csv_cells

SPECIAL = [6.646445789876159e16, 0.0, -0.0, 1.5, 100.0, 1e16, 1e15, 9999999999999998.0, 1e-4, 1e-5, 3e-07, 12345678.9, 0.1, 2.5e-300, 1.7976931348623157e308]


def _render_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rendered = df.select("i", J.render_value(J.parse_readings_json(F.col("t"))).alias("r")).collect()
    return [r.r for r in sorted(rendered, key=lambda r: r.i)]


def _python(text):
    v = json.loads(text)
    if v is None:
        return "None"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v if isinstance(v, str) else repr(v)


def test_special_numbers(spark):
    texts = [json.dumps(x) for x in SPECIAL] + ["1.50", "100", "-0", "7", "1E2", "0.00010", "true", "false", "null", '"1.50"']
    assert _render_all(spark, texts) == [_python(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=-1e15, max_value=1e15, allow_subnormal=False), min_size=1, max_size=60))
def test_random_floats(spark, values):
    texts = [json.dumps(v) for v in values]
    assert _render_all(spark, texts) == [repr(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-(10**30), max_value=10**30), min_size=1, max_size=20))
def test_random_integers(spark, values):
    texts = [str(v) for v in values]
    assert _render_all(spark, texts) == texts


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_random_strings_are_verbatim(spark, values):
    texts = [json.dumps(v) for v in values]
    assert _render_all(spark, texts) == values


def test_negative_zero_inside_strings_is_untouched(spark):
    # Made-up readings: a string that looks like a negative zero, and real negative zeros.
    text = '[{"a": "x:-0.0,", "b": -0.0, "c": -0, "d": -0.0e3}]'
    parsed = spark.createDataFrame([(text,)], "t string").select(
        F.transform(
            F.map_values(J.as_object(F.get(J.as_array(J.parse_readings_json(F.col("t"))), 0))), J.render_value
        ).alias("r")
    ).first().r
    assert parsed == ["x:-0.0,", "-0.0", "0", "-0.0"]
    assert not math.copysign(1, -0.0) > 0


def test_cells_of_a_line_are_quoted_one_by_one(spark):
    rows = [([],), (["1", "", "2.5"],), (["a,b", "", 'say "x"', "1"],), (["1\n2", "3"],)]
    got = spark.createDataFrame(rows, "cells array<string>").select(csv_cells(F.col("cells"))).collect()
    assert [r[0] for r in got] == [[], ["1", "", "2.5"], ['"a,b"', "", '"say ""x"""', "1"], ['"1\n2"', "3"]]


def test_a_key_repeated_between_blocks_keeps_its_last_value(spark):
    text = '[{"parameters":{"1":"2024-06-01","2":-0.0}},{"parameters":null},7,{"parameters":{"2":5,"3":-0}}]'
    found = J.distinct_last_readings(J.reading_entries(J.as_array(J.parse_readings_json(F.lit(text)))))
    got = spark.range(1).select(F.explode(found).alias("r")).select("r.spn", J.render_value(F.col("r.value"))).collect()
    assert [tuple(r) for r in got] == [("1", "2024-06-01"), ("2", "5"), ("3", "0")]
