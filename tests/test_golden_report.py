"""A small hand-built day of messages and the exact reports it must give.

All names, serials and readings below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import Row

from fleetreport.operators import catalogue as cat
from fleetreport.operators import reports as rep
from fleetreport.operators import staging as stg
from fleetreport.schemas import LANDING_SCHEMA
from pyspark.sql import types as T

DAY = "2020/06/01/00/a.json"

BASE = dict(
    cust_id=1, rel_smn="QX 60", equipmentid="EQ1", vin="VIN1", telematicsdeviceid="DEV1",
    group_ids=["10", "99"], sub_group_ids=["11"], ecm_code="AB1", ecm_rev="02", nominal_torque="9000",
    fuel_rating=7, horse_power=450.5, datasamplingconfigid="Periodic1", componentserialnumber="S1",
)

CATALOGUE = [(1, "100", "Oil, Pressure", "kPa", 0), (2, "110", "Coolant", "°C", 0), (3, "190", "Speed", "rpm", 0)]


def _msg(uuid, ts, samples, **over):
    row = {f.name: None for f in LANDING_SCHEMA.fields}
    row.update(BASE)
    row.update(uuid=uuid, frm_gen_ts=ts, samples=samples)
    row.update(over)
    return row


def _frames(spark, messages):
    schema = T.StructType(LANDING_SCHEMA.fields + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())])
    rows = [dict(m, source_file=m.get("source_file", DAY), landed_at=dt.datetime(2020, 6, 2)) for m in messages]
    msgs = spark.createDataFrame([Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows], schema)
    customers = spark.createDataFrame([(1, "Acme, Inc."), (2, "Acme, Inc."), (3, None)], "customer_id bigint, customer_account_name string")
    groups = spark.createDataFrame([("10", "North"), ("11", 'Pit "1"'), ("12", "South")], "group_id string, group_name string")
    catalogue = spark.createDataFrame(CATALOGUE, "position int, spn string, name string, unit string, source_addr int")
    return msgs, customers, groups, cat.load_parameters(catalogue)


def _reports(spark, messages):
    msgs, customers, groups, params = _frames(spark, messages)
    staged = stg.staged_records(msgs, customers, groups)
    return {(r.rel_smn, r.equipmentid): r for r in rep.equipment_reports(staged, params).collect()}


HEADER = (
    'Parameter Name,DLA Timestamp,Horse_Power,"Oil, Pressure",Coolant,Speed,\n'
    "SPN,,,100,110,190,\n"
    "Units,,,kPa,°C,rpm,\n"
)


def test_golden_report(spark):
    s1 = '[{"dateTimestamp": "2020-06-01T10:00:00Z", "convertedEquipmentParameters": [{"parameters": {"100": 1.50, "999": 1}}, {"parameters": {"100": "2,5", "190": -0.0}}]}, {"dateTimestamp": "later"}]'
    s2 = '[{"dateTimestamp": 7, "convertedEquipmentParameters": ["junk", {"parameters": {"110": true, "110": null}}, {"nope": 1}]}]'
    messages = [
        _msg("m2", "2020-06-01T11:00:00Z", s2, componentserialnumber="S2"),
        _msg("m1", "2020-06-01T10:00:00Z", s1),
        _msg("m3", "2020-06-01T12:00:00Z", "", componentserialnumber="S3"),
        _msg("m4", "2020-06-01T09:00:00Z", "[]"),
        _msg("m5", "2020-06-01T13:00:00Z", s1, datasamplingconfigid="periodic1"),
    ]
    got = _reports(spark, messages)
    assert set(got) == {("QX 60", "EQ1")}
    r = got[("QX 60", "EQ1")]
    expected = (
        'Customer_Name,"Acme, Inc."\n'
        + "Group_Name,North\n"
        + 'SubGroup_Name,"Pit ""1"""\n'
        + "SubGroup_ID,11\n"
        + "SMN,QX 60\n"
        + "ESN,S1\n"
        + "VIN,VIN1\n"
        + "ECM_Code,AB1.02\n"
        + "Nominal_torque,9000\n"
        + "Fuel_Rating,7\n"
        + "Telematics_Device,DEV1\n"
        + HEADER
        + ',2020-06-01T10:00:00Z,450.5,"2,5",,-0.0,\n'
        + ",7,450.5,,None,,\n"
    )
    assert r.content == expected
    assert r.line_count == 16
    # The last record names the file even though its empty samples give no data line.
    assert r.file_path == "Acme, Inc./QX_60/EQ1/2020/06/S3_2020-06-01.csv"
    assert r.run_date == dt.date(2020, 6, 1)


def test_rejected_and_colliding_keys(spark):
    good = '[{"dateTimestamp": "t", "convertedEquipmentParameters": []}]'
    messages = [
        _msg("a", "1", good, rel_smn="MV 45", equipmentid="E9"),
        _msg("b", "1", good, rel_smn="MV_45", equipmentid="E9"),
        _msg("c", "1", good, equipmentid="E2", vin=None),
        _msg("d", "1", good, equipmentid="E3"),
        _msg("d2", "2", good, equipmentid="E3", componentserialnumber=None),
        _msg("e", "1", good, equipmentid="E4", cust_id=3),
        _msg("f", "1", good, equipmentid="E5", group_ids=[]),
        _msg("g", "1", good, equipmentid="E6", sub_group_ids=["404"]),
        _msg("h", "1", good, equipmentid="E7", datasamplingconfigid="SC_Periodic10"),
    ]
    got = _reports(spark, messages)
    assert set(got) == {("MV 45", "E9"), ("MV_45", "E9"), ("QX 60", "E7")}
    assert got[("MV 45", "E9")].file_path == got[("MV_45", "E9")].file_path
    assert got[("QX 60", "E7")].content.endswith(HEADER + ",t,450.5,,,,\n")
    msgs, customers, groups, params = _frames(spark, messages)
    reasons = {r.uuid: r.reason for r in stg.rejected_messages(msgs, customers, groups).collect()}
    assert reasons == {"e": "null key", "f": "no group", "g": "unknown subgroup"}
    staged = stg.staged_records(msgs, customers, groups)
    bad = {(r.equipmentid, r.reason) for r in rep.rejected_reports(staged, params).collect()}
    assert bad == {("E2", "null metadata"), ("E3", "null last serial")}
    with pytest.raises(ValueError):
        rep.assert_unique_paths(rep.equipment_reports(staged, params))


def test_repeated_group_ids_multiply_rows(spark):
    msgs, customers, _, params = _frames(spark, [_msg("a", "1", "")])
    groups = spark.createDataFrame([("10", "North"), ("10", "North old"), ("11", "Pit"), ("11", "Pit old")], "group_id string, group_name string")
    assert stg.staged_records(msgs, customers, groups).count() == 4
    assert stg.rejected_messages(msgs, customers, groups).count() == 0


def test_seq_orders_by_text_time_then_samples(spark):
    messages = [
        _msg("a", "2020-06-01T10:00:00Z", "b"),
        _msg("b", None, "z"),
        _msg("c", "2020-06-01T10:00:00Z", "a"),
        _msg("d", "2020-06-01 09:00:00", "a"),
    ]
    msgs, customers, groups, _ = _frames(spark, messages)
    rows = stg.nightly_staging_run(msgs, customers, groups).orderBy("seq").collect()
    assert [(r.frm_gen_ts, r.samples, r.seq) for r in rows] == [
        (None, "z", 1),
        ("2020-06-01 09:00:00", "a", 2),
        ("2020-06-01T10:00:00Z", "a", 3),
        ("2020-06-01T10:00:00Z", "b", 4),
    ]
