"""Reference SQL (DuckDB dialect) stating what some jobs return, over the same tables as views.

Each constant computes the same rows as the job of the same name in
:mod:`fleetreport.plans.daily` or :mod:`fleetreport.plans.staged`; the test
suite runs both and compares the row multisets.
"""

# Rows of periodic messages with derived parts and the first failing reason.
DERIVED_SQL = """
    SELECT *,
           CASE WHEN group_ids IS NULL OR len(group_ids) = 0 THEN 'no group'
                WHEN sub_group_ids IS NULL OR len(sub_group_ids) = 0 THEN 'no subgroup'
                WHEN ecm_code IS NULL THEN 'no ecm_code'
                WHEN ecm_rev IS NULL THEN 'no ecm_rev' END AS reject_reason,
           group_ids[1] AS group_id, sub_group_ids[1] AS subgroup_id,
           ecm_code || '.' || ecm_rev AS calibration,
           CAST(strptime(substr(source_file, 1, 10), '%Y/%m/%d') AS DATE) AS run_date
    FROM telemetry_messages
    WHERE contains(datasamplingconfigid, 'Periodic1')
"""

FILTER_PERIODIC_SQL = """
SELECT uuid, source_file, datasamplingconfigid FROM telemetry_messages
WHERE contains(datasamplingconfigid, 'Periodic1')
"""

DERIVE_COLUMNS_SQL = f"""
SELECT uuid, source_file, group_id, subgroup_id, calibration, reject_reason FROM ({DERIVED_SQL})
"""

APPLY_MAPPING_SQL = """
SELECT uuid, source_file, CAST(numberofsamples AS VARCHAR) AS numberofsamples,
       CAST(fuel_rating AS VARCHAR) AS fuel_rating, CAST(mode_counter AS VARCHAR) AS mode_counter,
       CAST(horse_power AS VARCHAR) AS horse_power, samples
FROM telemetry_messages
"""

PROJECT_DIMENSIONS_SQL = """
SELECT 'customer' AS kind, CAST(customer_id AS VARCHAR) AS id, customer_account_name AS name FROM customers
UNION ALL
SELECT 'group', group_id, group_name FROM fleet_groups
"""

JOIN_CUSTOMER_SQL = f"""
SELECT d.uuid, d.source_file, d.cust_id, c.customer_account_name AS custname
FROM ({DERIVED_SQL}) d JOIN customers c ON d.cust_id = c.customer_id
WHERE d.reject_reason IS NULL
"""

JOIN_GROUP_SQL = f"""
SELECT d.uuid, d.source_file, d.group_id, g.group_name
FROM ({DERIVED_SQL}) d JOIN customers c ON d.cust_id = c.customer_id
JOIN fleet_groups g ON d.group_id = g.group_id
WHERE d.reject_reason IS NULL
"""

JOIN_SUBGROUP_SQL = f"""
SELECT d.uuid, d.source_file, g.group_name, d.subgroup_id, s.group_name AS subgroup_name
FROM ({DERIVED_SQL}) d JOIN customers c ON d.cust_id = c.customer_id
JOIN fleet_groups g ON d.group_id = g.group_id
JOIN fleet_groups s ON d.subgroup_id = s.group_id
WHERE d.reject_reason IS NULL
"""

STAGED_RECORDS_SQL = f"""
SELECT c.customer_account_name AS custname, g.group_name, s.group_name AS subgroup_name, d.subgroup_id, d.rel_smn,
       d.componentserialnumber, d.vin, d.calibration, d.nominal_torque, CAST(d.fuel_rating AS VARCHAR) AS fuel_rating,
       d.telematicsdeviceid, CAST(d.horse_power AS VARCHAR) AS horse_power, d.frm_gen_ts, d.equipmentid, d.samples,
       d.run_date
FROM ({DERIVED_SQL}) d JOIN customers c ON d.cust_id = c.customer_id
JOIN fleet_groups g ON d.group_id = g.group_id
JOIN fleet_groups s ON d.subgroup_id = s.group_id
WHERE d.reject_reason IS NULL AND c.customer_account_name IS NOT NULL AND d.rel_smn IS NOT NULL
  AND d.equipmentid IS NOT NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT uuid, source_file, run_date, reason FROM (
  SELECT d.uuid, d.source_file, d.run_date,
         COALESCE(d.reject_reason,
           CASE WHEN c.customer_id IS NULL THEN 'unknown customer'
                WHEN d.group_id NOT IN (SELECT group_id FROM fleet_groups) OR d.group_id IS NULL THEN 'unknown group'
                WHEN d.subgroup_id NOT IN (SELECT group_id FROM fleet_groups) OR d.subgroup_id IS NULL
                     THEN 'unknown subgroup'
                WHEN c.customer_account_name IS NULL OR d.rel_smn IS NULL OR d.equipmentid IS NULL THEN 'null key'
           END) AS reason
  FROM ({DERIVED_SQL}) d LEFT JOIN customers c ON d.cust_id = c.customer_id
) WHERE reason IS NOT NULL
"""

UNMATCHED_DIMENSION_REFS_SQL = f"""
SELECT run_date, missing, count(*) AS rows FROM (
  SELECT run_date, CASE reason WHEN 'unknown customer' THEN 'customer' WHEN 'unknown group' THEN 'group'
                               WHEN 'unknown subgroup' THEN 'subgroup' END AS missing
  FROM ({REJECTED_MESSAGES_SQL})
) WHERE missing IS NOT NULL GROUP BY run_date, missing
"""

REPORT_KEYS_SQL = f"""
SELECT c.customer_account_name AS custname, d.rel_smn, d.equipmentid, d.run_date,
       bool_or(COALESCE(g.ok, false) AND COALESCE(s.ok, false) AND c.customer_account_name IS NOT NULL AND d.rel_smn IS NOT NULL
               AND d.equipmentid IS NOT NULL) AS has_records
FROM ({DERIVED_SQL}) d JOIN customers c ON d.cust_id = c.customer_id
LEFT JOIN (SELECT DISTINCT group_id, true AS ok FROM fleet_groups) g ON d.group_id = g.group_id
LEFT JOIN (SELECT DISTINCT group_id, true AS ok FROM fleet_groups) s ON d.subgroup_id = s.group_id
WHERE d.reject_reason IS NULL
GROUP BY ALL
"""

EMPTY_REPORT_KEYS_SQL = f"""
SELECT c.customer_account_name AS custname, d.rel_smn, d.equipmentid, d.run_date,
       CASE WHEN NOT bool_or(g.group_id IS NOT NULL) THEN 'no group'
            WHEN NOT bool_or(g.group_id IS NOT NULL AND s.group_id IS NOT NULL) THEN 'no subgroup'
            ELSE 'null key' END AS reason
FROM ({DERIVED_SQL}) d JOIN customers c ON d.cust_id = c.customer_id
LEFT JOIN (SELECT DISTINCT group_id FROM fleet_groups) g ON d.group_id = g.group_id
LEFT JOIN (SELECT DISTINCT group_id FROM fleet_groups) s ON d.subgroup_id = s.group_id
WHERE d.reject_reason IS NULL
GROUP BY ALL
HAVING NOT bool_or(g.group_id IS NOT NULL AND s.group_id IS NOT NULL AND c.customer_account_name IS NOT NULL
                   AND d.rel_smn IS NOT NULL AND d.equipmentid IS NOT NULL)
"""

NUMBER_REPORT_KEYS_SQL = f"""
SELECT custname, rel_smn, equipmentid, run_date,
       row_number() OVER (ORDER BY equipmentid NULLS FIRST, custname NULLS FIRST, rel_smn NULLS FIRST,
                                   run_date NULLS FIRST) AS groupnum
FROM ({REPORT_KEYS_SQL})
"""

CUSTOMER_NAME_MERGES_SQL = """
SELECT customer_account_name, count(DISTINCT customer_id) AS ids, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM customers WHERE customer_account_name IS NOT NULL
GROUP BY customer_account_name HAVING count(DISTINCT customer_id) >= 2
"""

DUPLICATE_GROUP_IDS_SQL = """
SELECT group_id, count(*) AS copies, list_sort(list(DISTINCT group_name) FILTER (WHERE group_name IS NOT NULL)) AS names
FROM fleet_groups GROUP BY group_id HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT folder_day, gen_day, count(*) AS rows, count(*) FILTER (WHERE is_data_replay = 'true') AS replays FROM (
  SELECT CAST(strptime(substr(source_file, 1, 10), '%Y/%m/%d') AS DATE) AS folder_day,
         CAST(try_strptime(substr(frm_gen_ts, 1, 10), '%Y-%m-%d') AS DATE) AS gen_day, is_data_replay
  FROM telemetry_messages
) WHERE gen_day < folder_day GROUP BY folder_day, gen_day
"""

REPEATED_MESSAGES_SQL = """
SELECT uuid, count(*) AS copies, count(DISTINCT source_file) AS files, count(DISTINCT m) = 1 AS identical
FROM telemetry_messages m GROUP BY uuid HAVING count(*) >= 2
"""

DECODE_FILE_PATH_SQL = """
SELECT notice_id, CAST(k.pos - 1 AS INTEGER) AS pos, k.object_key, url_decode(k.object_key) AS decoded
FROM file_notices, LATERAL (SELECT unnest(object_keys) AS object_key, generate_subscripts(object_keys, 1) AS pos) k
"""

MISSING_NOTIFIED_FILES_SQL = f"""
SELECT d.decoded AS decoded_path, count(DISTINCT d.notice_id) AS notices, min(n.event_time) AS first_event
FROM ({DECODE_FILE_PATH_SQL}) d JOIN file_notices n USING (notice_id)
WHERE d.decoded NOT IN (SELECT file_path FROM staged_lines)
GROUP BY d.decoded
"""

CATALOGUE_COLUMNS_SQL = "SELECT position, spn, name, unit, source_addr FROM parameter_catalogue"

HEADER_LINES_SQL = """
SELECT 12 AS line_no, 'Parameter Name,DLA Timestamp,Horse_Power,' || string_agg(name || ',', '' ORDER BY position) AS text
FROM parameter_catalogue
UNION ALL
SELECT 13, 'SPN,,,' || string_agg(spn || ',', '' ORDER BY position) FROM parameter_catalogue
UNION ALL
SELECT 14, 'Units,,,' || string_agg(unit || ',', '' ORDER BY position) FROM parameter_catalogue
"""

SAMPLES_TO_JSON_SQL = """
SELECT uuid, source_file, samples AS samples_text, COALESCE(json_valid(samples), false) AS valid FROM telemetry_messages
"""

# The registered job reads the latest folder day present in the table.
SCAN_DAY_PARTITION_SQL = """
WITH last_day AS (
    SELECT max(try_strptime(substr(source_file, 1, 10), '%Y/%m/%d')) AS d FROM telemetry_messages
)
SELECT uuid, source_file, frm_gen_ts, CAST(d AS DATE) AS run_date
FROM telemetry_messages, last_day
WHERE starts_with(source_file, strftime(d, '%Y/%m/%d/'))
"""

STAGED_FILE_INVENTORY_SQL = """
SELECT file_path AS source_file,
       split_part(file_path, '/', 1) AS customer,
       split_part(file_path, '/', 2) AS model,
       split_part(file_path, '/', 3) AS equipment,
       CAST(try_strptime(split_part(file_path, '/', 4) || '-' || split_part(file_path, '/', 5) || '-'
                         || split_part(file_path, '/', 6), '%Y-%m-%d') AS DATE) AS file_date,
       CAST(count(*) AS INTEGER) AS lines,
       CAST(count(*) FILTER (WHERE line = '') AS INTEGER) AS blank,
       CAST(count(*) FILTER (WHERE line <> '' AND NOT coalesce(json_valid(line) AND json_type(line) = 'OBJECT', false))
            AS INTEGER) AS corrupt,
       max(landed_at) AS landed_at
FROM staged_lines
GROUP BY file_path
"""

# Staged records numbered per report key and day: frm_gen_ts, then samples, then the other staged columns, nulls first.
STAGED_SEQ_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY custname, rel_smn, equipmentid, run_date
    ORDER BY frm_gen_ts NULLS FIRST, samples NULLS FIRST, custname NULLS FIRST, group_name NULLS FIRST,
             subgroup_name NULLS FIRST, subgroup_id NULLS FIRST, rel_smn NULLS FIRST, componentserialnumber NULLS FIRST,
             vin NULLS FIRST, calibration NULLS FIRST, nominal_torque NULLS FIRST, fuel_rating NULLS FIRST,
             telematicsdeviceid NULLS FIRST, horse_power NULLS FIRST, equipmentid NULLS FIRST) AS seq
FROM ({STAGED_RECORDS_SQL})
"""

LAST_RECORD_SERIAL_SQL = f"""
WITH s AS ({STAGED_SEQ_SQL}),
k AS (SELECT custname, rel_smn, equipmentid, run_date, max(seq) AS records FROM s GROUP BY ALL)
SELECT k.custname, k.rel_smn, k.equipmentid, k.run_date, l.componentserialnumber AS last_serial,
       f.componentserialnumber AS first_serial, CAST(k.records AS INTEGER) AS records
FROM k
JOIN s l ON l.custname = k.custname AND l.rel_smn = k.rel_smn AND l.equipmentid = k.equipmentid
        AND l.run_date = k.run_date AND l.seq = k.records
JOIN s f ON f.custname = k.custname AND f.rel_smn = k.rel_smn AND f.equipmentid = k.equipmentid
        AND f.run_date = k.run_date AND f.seq = 1
"""

SERIAL_MISMATCH_REPORTS_SQL = f"""
SELECT custname, rel_smn, equipmentid, run_date, first_serial, last_serial FROM ({LAST_RECORD_SERIAL_SQL})
WHERE first_serial IS NOT NULL AND last_serial IS NOT NULL AND first_serial <> last_serial
"""


def _segment(text: str) -> str:
    """One escaped path segment: '%' as %25 and '/' as %2F; a dots-only segment has every dot as %2E."""
    return (
        f"(CASE WHEN regexp_matches({text}, '^\\.+$') THEN replace({text}, '.', '%2E') "
        f"ELSE replace(replace({text}, '%', '%25'), '/', '%2F') END)"
    )


# custname / model with spaces as '_' / equipmentid, each escaped.
_KEY_FOLDER = " || '/' || ".join([_segment("custname"), _segment("replace(rel_smn, ' ', '_')"), _segment("equipmentid")])

STAGING_PATH_SQL = f"""
SELECT DISTINCT custname, rel_smn, equipmentid, run_date,
       {_KEY_FOLDER} || '/' || strftime(run_date, '%Y/%m/%d') AS directory
FROM ({STAGED_RECORDS_SQL})
"""

REPORT_FILE_NAME_SQL = f"""
WITH named AS (
    SELECT custname, rel_smn, equipmentid, run_date,
           {_KEY_FOLDER} || '/' || strftime(run_date, '%Y/%m') || '/' || {_segment('last_serial')} || '_'
           || strftime(run_date, '%Y-%m-%d') || '.csv' AS file_path
    FROM ({LAST_RECORD_SERIAL_SQL}) WHERE last_serial IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY file_path) > 1 AS collision FROM named
"""

REPORT_PATH_COLLISIONS_SQL = f"""
SELECT file_path, CAST(count(*) AS INTEGER) AS keys FROM ({REPORT_FILE_NAME_SQL}) GROUP BY file_path HAVING count(*) >= 2
"""

NIGHTLY_STAGING_RUN_SQL = STAGED_SEQ_SQL

FIRST_RECORD_METADATA_SQL = f"""
SELECT custname, rel_smn, equipmentid, run_date, group_name, subgroup_name, subgroup_id, componentserialnumber, vin,
       calibration, nominal_torque, fuel_rating, telematicsdeviceid
FROM ({STAGED_SEQ_SQL}) WHERE seq = 1
"""

# A report is written when its first record has all eleven metadata values and its last record a serial.
RUN_SUMMARY_SQL = f"""
WITH days AS (
    SELECT CAST(try_strptime(substr(source_file, 1, 10), '%Y/%m/%d') AS DATE) AS run_date, count(*) AS landed,
           count(*) FILTER (WHERE contains(datasamplingconfigid, 'Periodic1')) AS periodic
    FROM telemetry_messages GROUP BY 1
),
rej AS (SELECT run_date, count(*) AS rejected FROM ({REJECTED_MESSAGES_SQL}) GROUP BY 1),
stg AS (
    SELECT run_date, count(*) AS staged, count(DISTINCT (custname, rel_smn, equipmentid)) AS report_keys
    FROM ({STAGED_RECORDS_SQL}) GROUP BY 1
),
rep AS (
    SELECT f.run_date, count(*) AS reports
    FROM ({FIRST_RECORD_METADATA_SQL}) f JOIN ({LAST_RECORD_SERIAL_SQL}) l USING (custname, rel_smn, equipmentid, run_date)
    WHERE l.last_serial IS NOT NULL AND f.group_name IS NOT NULL AND f.subgroup_name IS NOT NULL
      AND f.subgroup_id IS NOT NULL AND f.componentserialnumber IS NOT NULL AND f.vin IS NOT NULL
      AND f.calibration IS NOT NULL AND f.nominal_torque IS NOT NULL AND f.fuel_rating IS NOT NULL
      AND f.telematicsdeviceid IS NOT NULL
    GROUP BY 1
)
SELECT d.run_date, d.landed, d.periodic, coalesce(rej.rejected, 0) AS rejected, coalesce(stg.staged, 0) AS staged,
       coalesce(stg.report_keys, 0) AS report_keys, coalesce(rep.reports, 0) AS reports,
       coalesce(stg.report_keys, 0) - coalesce(rep.reports, 0) AS rejected_reports
FROM days d LEFT JOIN rej USING (run_date) LEFT JOIN stg USING (run_date) LEFT JOIN rep USING (run_date)
WHERE d.run_date IS NOT NULL
"""

# Staged lines that are JSON objects; a member is its string value, or its JSON text when it is another type.
STAGED_OBJECTS_SQL = """
SELECT file_path AS source_file, line_no, line,
       CASE json_type(line, '$.frm_gen_ts') WHEN 'VARCHAR' THEN json_extract_string(line, '$.frm_gen_ts')
            WHEN 'NULL' THEN NULL ELSE CAST(json_extract(line, '$.frm_gen_ts') AS VARCHAR) END AS frm_gen_ts,
       json_type(line, '$.samples') = 'VARCHAR' AND json_extract_string(line, '$.samples') = '' AS empty_samples
FROM staged_lines
WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

ORDERED_SERIES_SQL = f"""
WITH ranked AS (
    SELECT source_file, line_no, frm_gen_ts,
           row_number() OVER (PARTITION BY source_file ORDER BY frm_gen_ts NULLS FIRST, line_no) AS seq,
           row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS pos
    FROM ({STAGED_OBJECTS_SQL})
)
SELECT source_file, line_no, frm_gen_ts, CAST(seq AS INTEGER) AS seq,
       bool_and(seq = pos) OVER (PARTITION BY source_file) AS in_order
FROM ranked
"""

SKIP_EMPTY_SAMPLES_SQL = f"""
SELECT source_file, line_no, coalesce(empty_samples, false) AS skipped FROM ({STAGED_OBJECTS_SQL})
"""
