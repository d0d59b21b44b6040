"""Skew-safe numbering equals row_number over the key, also when one key holds most rows."""

import random

import pytest
from pyspark.sql import functions as F
from fleetreport.plans import daily


@pytest.fixture(params=["true", "false"])
def exchange_reuse(request, spark):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_staging_numbers_every_record(spark, medium, exchange_reuse):
    staged = daily.nightly_staging_run(spark, medium)
    keys = ["custname", "rel_smn", "equipmentid", "run_date"]
    assert staged.count() == daily.staged_records(spark, medium).count()
    per_key = staged.groupBy(*keys).agg(F.count("*").alias("n"), F.countDistinct("seq").alias("seqs"), F.max("seq").alias("last"))
    assert per_key.where("n <> seqs or n <> last").count() == 0
