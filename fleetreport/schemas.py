"""Schemas and fixed names of the telemetry data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 44 message fields of a landed telemetry message, in mapping order, with
# the type each one has in the landing files.
MESSAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("messageformatversion", T.StringType()),
    ("telematicspartnername", T.StringType()),
    ("customerreference", T.StringType()),
    ("componentserialnumber", T.StringType()),
    ("equipmentid", T.StringType()),
    ("vin", T.StringType()),
    ("telematicsdeviceid", T.StringType()),
    ("additionalsourceids", T.ArrayType(T.StringType())),
    ("datasamplingconfigid", T.StringType()),
    ("dataencryptionschemeid", T.StringType()),
    ("numberofsamples", T.IntegerType()),
    ("samples", T.StringType()),
    ("rel_smn", T.StringType()),
    ("rel_vin", T.StringType()),
    ("comp_type", T.StringType()),
    ("in_serv_loc", T.IntegerType()),
    ("inactive_suppress_time", T.IntegerType()),
    ("fuel_rating", T.IntegerType()),
    ("nominal_torque", T.StringType()),
    ("horse_power", T.DoubleType()),
    ("mode_counter", T.IntegerType()),
    ("frame_mode", T.StringType()),
    ("oper_mode", T.StringType()),
    ("ecm_code", T.StringType()),
    ("ecm_rev", T.StringType()),
    ("group_ids", T.ArrayType(T.StringType())),
    ("sub_group_ids", T.ArrayType(T.StringType())),
    ("cust_id", T.LongType()),
    ("region", T.StringType()),
    ("cpl", T.StringType()),
    ("appl_code", T.StringType()),
    ("frm_rcvd_ts", T.StringType()),
    ("frm_gen_ts", T.StringType()),
    ("comm_ts", T.StringType()),
    ("enrich_process_end_ts", T.StringType()),
    ("dbequipid", T.LongType()),
    ("uuid", T.StringType()),
    ("totalfuelconsumption", T.StringType()),
    ("totalenginehour", T.StringType()),
    ("packageid", T.StringType()),
    ("is_data_replay", T.StringType()),
    ("cust_equip_id", T.StringType()),
    ("equip_market", T.StringType()),
    ("automated_email_flag", T.StringType()),
]

MESSAGE_COLUMNS = [name for name, _ in MESSAGE_FIELDS]

# Declared schema of a landing file line; samples is kept as its raw JSON text.
LANDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MESSAGE_FIELDS])

# Fields whose staged type is text although they arrive as numbers.
NUMBER_TO_TEXT_FIELDS = ["numberofsamples", "fuel_rating", "mode_counter"]

# The 15 fields of a staged record, in file order.
STAGED_COLUMNS = [
    "custname",
    "group_name",
    "subgroup_name",
    "subgroup_id",
    "rel_smn",
    "componentserialnumber",
    "vin",
    "calibration",
    "nominal_torque",
    "fuel_rating",
    "telematicsdeviceid",
    "horse_power",
    "frm_gen_ts",
    "equipmentid",
    "samples",
]

# A report is keyed by customer name, service model and equipment, per day.
KEY_COLUMNS = ["custname", "rel_smn", "equipmentid"]
DAY_KEY_COLUMNS = KEY_COLUMNS + ["run_date"]

# Report metadata block: (label, staged field), in report line order.
METADATA_LINES: list[tuple[str, str]] = [
    ("Customer_Name", "custname"),
    ("Group_Name", "group_name"),
    ("SubGroup_Name", "subgroup_name"),
    ("SubGroup_ID", "subgroup_id"),
    ("SMN", "rel_smn"),
    ("ESN", "componentserialnumber"),
    ("VIN", "vin"),
    ("ECM_Code", "calibration"),
    ("Nominal_torque", "nominal_torque"),
    ("Fuel_Rating", "fuel_rating"),
    ("Telematics_Device", "telematicsdeviceid"),
]

# Token a sampling configuration id must contain to be staged.
PERIODIC_TOKEN = "Periodic1"

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("spn", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("unit", T.StringType(), False),
        T.StructField("source_addr", T.IntegerType(), False),
    ]
)
