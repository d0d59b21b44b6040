"""Condition and delivery jobs against plain Python over the same messages."""

import json
import math
import os
from datetime import date, datetime
from itertools import combinations

import pytest

from fleetreport.operators.quantiles import FEW_SLICES, SLICES, quantiles
from fleetreport.plans import condition


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def day_of(text, form="%Y-%m-%d"):
    try:
        return datetime.strptime(text, form).date() if len(text) == 10 else None
    except ValueError:
        return None


def test_parameter_drift_shuffles_the_numbers_once(spark, small, capsys):
    condition.parameter_drift(spark, small).explain()
    # The second shuffle brings the days of an engine together.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_fault_lead_up_across_stretches(spark, tmp_path, capsys):
    # Made-up messages: all come twice, some lack a key or samples, and a new stretch begins with June 2nd.
    def message(uuid, equipment, at, kind, values=None):
        samples = values and json.dumps([{"convertedEquipmentParameters": [{"parameters": values}]}])
        return uuid, equipment, at, kind, samples

    messages = [
        message("r1", "A", "2024-06-01T05:00:00Z", "Periodic1", {"7": 1}),
        message("r2", "A", "2024-06-01T06:00:00Z", "Periodic1", {"7": 2, "9": 5}),
        message("r3", "A", "2024-06-02T00:00:00Z", "Periodic1", {"8": None}),
        message("r4", None, "2024-06-02T05:00:00Z", "Periodic1", {"7": 4}),
        message("r5", "A", "2024-06-02T05:00:00Z", "Periodic1"),
        message("f1", "A", "2024-06-02T00:00:00Z", "FaultSnapshot"),
        message("f2", "A", "2024-06-02T06:00:00Z", "FaultSnapshot"),
        message("f3", "A", "2024-06-02T06:00:01Z", "FaultSnapshot"),
        message("f4", None, "2024-06-02T06:00:00Z", "FaultSnapshot"),
        message("f5", "A", "no time", "FaultSnapshot"),
    ]
    columns = "uuid string, equipmentid string, frm_gen_ts string, datasamplingconfigid string, samples string"
    spark.createDataFrame(messages * 2, columns).write.parquet(f"{tmp_path}/telemetry_messages.parquet")
    listed = [(1, "7", "speed", None), (1, "7", "speed", None), (2, "8", "load", "%"), (3, None, "none", "")]
    spark.createDataFrame(listed, "position int, spn string, name string, unit string").write.parquet(f"{tmp_path}/parameter_catalogue.parquet")

    found = condition.fault_lead_up(spark, str(tmp_path))
    assert sorted((r.uuid, r.position, r.value, r.reading_uuid) for r in found.collect()) == [
        ("f1", 1, "2", "r2"), ("f1", 2, None, None), ("f1", 3, None, None),
        ("f2", 1, "2", "r2"), ("f2", 2, "None", "r3"), ("f2", 3, None, None),
        ("f3", 1, None, None), ("f3", 2, "None", "r3"), ("f3", 3, None, None),
    ]
    condition.fault_lead_up(spark, str(tmp_path)).explain()
    # One shuffle makes the faults distinct, one brings them and the readings together.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("times, slices", [(None, SLICES), ("count", SLICES), ("count", FEW_SLICES)])
def test_quantiles_of_odd_groups(spark, times, slices):
    # Made-up values: a null key, ties, one value only, nulls, far outliers and the widest range of doubles.
    groups = {
        None: [3.0, 1.0, 2.0, 2.0],
        "one": [7.5],
        "ties": [1.0] * 50 + [2.0] * 50,
        "outlier": [float(i) for i in range(999)] + [1e12],
        "widest": [-1.7e308, 0.0, 5e-324, 1.7e308],
    }
    rows = [(key, value, i % 2) for key, own in groups.items() for i, value in enumerate(own)] + [("ties", None, 0), ("nothing", None, 0)]
    values = spark.createDataFrame(rows, "k string, v double, part int")
    # Counted in two parts, equal values still take two rows.
    given = values.groupBy("k", "v", "part").count() if times else values
    found = quantiles(given, ["k"], "v", {"low": 1, "mid": 50, "high": 95, "top": 100}, times, slices).collect()
    assert {r.k for r in found} == set(groups)
    for r in found:
        own = sorted(groups[r.k])
        assert (r.rows, r.greatest) == (len(own), own[-1])
        assert [r.low, r.mid, r.high, r.top] == [own[math.ceil(len(own) * p / 100) - 1] for p in (1, 50, 95, 100)]


def test_quantiles_work_out_the_values_once_and_never_broadcast_them(spark, capsys):
    # Made-up numbers: a table that looks tiny holds very many values in its lists.
    numbers = spark.range(4).selectExpr("id as k", "explode(sequence(1, 50000)) as n").selectExpr("k", "cast(n as double) as v")
    found = quantiles(numbers, ["k"], "v", {"mid": 50})
    found.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [(k, 50000, 50000.0, 25000.0) for k in range(4)]
    found.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_quantiles_shuffle_counted_values_once(spark, capsys):
    values = spark.range(9000).selectExpr("id % 9 as k", "cast(id as double) as v", "1L as n")
    found = quantiles(values, ["k"], "v", {"mid": 50}, "n", FEW_SLICES)
    assert sorted(map(tuple, found.collect())) == [(k, 1000, 8991.0 + k, 4491.0 + k) for k in range(9)]
    found.explain()
    final = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    # The values, what their slices hold, the slices looked for, and the result.
    assert final.count("+- Exchange hashpartitioning") == 4 and final.count("ReusedExchange") == 1
