"""Reports from the Spark jobs equal reports built one record at a time in plain Python."""

import os

import pandas as pd
import pytest

import brute_force as B
from fleetreport.plans import daily, staged


def _records(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet")).to_dict("records")


def _none(v):
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def _messages(folder):
    rows = _records(folder, "telemetry_messages")
    for r in rows:
        for k, v in r.items():
            if hasattr(v, "tolist"):
                r[k] = v.tolist()
            elif v is not None and not isinstance(v, (list, str)):
                r[k] = _none(v)
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_staged_file_reports_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected, rejected = B.staged_file_reports(_records(folder, "staged_lines"), _records(folder, "parameter_catalogue"))
    got = {r.source_file: (r.file_path, r.content, r.line_count) for r in staged.staged_file_reports(spark, folder).collect()}
    assert got == expected
    status = {r.source_file: r.reason for r in staged.report_status(spark, folder).collect() if r.status != "ok"}
    assert status == rejected


def test_staged_file_reports_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    expected, rejected = B.staged_file_reports(_records(folder, "staged_lines"), _records(folder, "parameter_catalogue"))
    got = {r.source_file: (r.file_path, r.content, r.line_count) for r in staged.staged_file_reports(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_daily_reports_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    recs = B.staged_from_messages(
        _messages(folder), _records(folder, "customers"), _records(folder, "fleet_groups")
    )
    expected = B.daily_reports(recs, _records(folder, "parameter_catalogue"))
    got = {
        (r.custname, r.rel_smn, r.equipmentid, r.run_date.isoformat()): (r.file_path, r.content, r.line_count)
        for r in daily.daily_report_run(spark, folder).collect()
    }
    assert set(got) == set(expected)
    diff = [k for k in expected if got[k] != expected[k]]
    assert not diff, diff[:3]
