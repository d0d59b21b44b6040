"""The physical plans keep to their design: JVM-only expressions, broadcast dimensions, few shuffles."""

import re

from fleetreport.plans import daily, staged


def _plan(df):
    df.limit(1).collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_reports_plan(spark, medium):
    plan = _plan(daily.daily_report_run(spark, medium))
    assert "EvalPython" not in plan
    assert len(re.findall(r"BroadcastHashJoin", plan)) == 3
    # Records are put in order by hourly slices of a key, then each report gathers its lines without the samples text.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    gathered = [line for line in plan.split("\n") if "collect_list" in line]
    assert gathered and not any("samples" in line for line in gathered)
    assert "StringContains(datasamplingconfigid,Periodic1)" in plan


def test_scan_prunes_columns(spark, medium):
    plan = _plan(daily.rejected_messages(spark, medium))
    scan = [line for line in plan.split("\n") if "telemetry_messages" in line][0]
    assert "samples" not in scan.split("ReadSchema")[1]


def test_staged_reports_have_no_python(spark, medium):
    plan = _plan(staged.staged_file_reports(spark, medium))
    assert "EvalPython" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
