"""Choosing one equipment series, and the day that nightly jobs take when none is given."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from fleetreport.functions.text import previous_day
from fleetreport.operators.staging import filter_equipment


def test_only_the_exact_series_is_selected(spark):
    # Made-up keys that differ in case, spaces and underscores.
    keys = [("Acme", "MV 45", "E1"), ("acme", "MV 45", "E1"), ("Acme", "MV_45", "E1"), ("Acme", "MV 45", "E1 "), ("Acme", "MV 45", None)]
    staged = spark.createDataFrame([(*key, n) for n, key in enumerate(keys + keys[:1])], "custname string, rel_smn string, equipmentid string, n int")
    assert sorted(r.n for r in filter_equipment(staged, "Acme", "MV 45", "E1").collect()) == [0, 5]


def test_previous_day_follows_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):
            spark.conf.set("spark.sql.session.timeZone", name)
            earliest = datetime.now(ZoneInfo(name)).date()
            found = previous_day(spark)
            assert earliest <= found + timedelta(days=1) <= datetime.now(ZoneInfo(name)).date()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
