"""Coverage counts agree with the jobs they summarise."""

from pyspark.sql import functions as F

from fleetreport.plans import daily
from fleetreport.sources import tables


def test_coverage_totals(spark, medium):
    cov = daily.equipment_daily_coverage(spark, medium)
    totals = cov.agg(*[F.sum(c).alias(c) for c in ["landed", "periodic", "staged", "data_lines", "reports"]]).first()
    assert totals.landed == tables.messages(spark, medium).count()
    assert totals.periodic == daily.filter_periodic(spark, medium).count()
    assert totals.staged == daily.staged_records(spark, medium).count()
    assert totals.data_lines == daily.equipment_readings(spark, medium).count()
    assert totals.reports == daily.daily_report_run(spark, medium).count()
    assert cov.where((F.col("landed") < F.col("periodic")) | (F.col("staged") < F.col("data_lines"))).count() == 0
    assert cov.groupBy("equipmentid", "run_date").count().where("count > 1").count() == 0
