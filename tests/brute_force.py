"""Plain-Python versions of the report rules, used to check the Spark jobs row by row.

They follow the written rules one record at a time with the standard ``json``
module, which keeps the last value of a repeated key and prints values the way
the reports expect (``repr`` of floats, ``True``/``False``, ``None``).
"""

from __future__ import annotations

import json

METADATA = [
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


def render(v):
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def field(rec, name):
    v = rec.get(name)
    return None if v is None else render(v)


def cell(s):
    if any(ch in s for ch in ',"\r\n'):
        return '"' + s.replace('"', '""') + '"'
    return s


def escape_segment(s):
    if s and set(s) == {"."}:
        return s.replace(".", "%2E")
    return s.replace("%", "%25").replace("/", "%2F")


def data_line(rec, spns):
    """(reason, line): reason None and line None for '' samples; line None when rejected."""
    samples = field(rec, "samples")
    if samples is None:
        return "no samples", None
    if samples == "":
        return None, None
    try:
        arr = json.loads(samples)
    except ValueError:
        return "samples invalid", None
    if not isinstance(arr, list):
        return "samples not array", None
    if not arr:
        return "samples empty", None
    s0 = arr[0]
    if not isinstance(s0, dict) or "dateTimestamp" not in s0:
        return "no dateTimestamp", None
    if s0.get("convertedEquipmentParameters") is None:
        return "no block list", None
    hp = field(rec, "horse_power")
    if hp is None:
        return "no horse_power", None
    blocks = s0["convertedEquipmentParameters"]
    last = {}
    if isinstance(blocks, list):
        for b in blocks:
            if isinstance(b, dict) and isinstance(b.get("parameters"), dict):
                last.update(b["parameters"])
    readings = ["" if s not in last else render(last[s]) for s in spns]
    line = "," + cell(render(s0["dateTimestamp"])) + "," + cell(hp) + "," + "".join(cell(r) + "," for r in readings)
    return None, line


def header(catalogue):
    rows = sorted(catalogue, key=lambda r: r["position"])
    return (
        "Parameter Name,DLA Timestamp,Horse_Power," + "".join(cell(r["name"]) + "," for r in rows) + "\n"
        + "SPN,,," + "".join(cell(r["spn"]) + "," for r in rows) + "\n"
        + "Units,,," + "".join(cell(r["unit"]) + "," for r in rows) + "\n"
    )


def staged_file_reports(lines, catalogue):
    """{source_file: (file_path, content, line_count)} for written reports, plus {source_file: reason} rejects."""
    spns = [r["spn"] for r in sorted(catalogue, key=lambda r: r["position"])]
    head = header(catalogue)
    files = {}
    for row in lines:
        files.setdefault(row["file_path"], []).append(row)
    written, rejected = {}, {}
    for path, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        records, corrupt = [], False
        for r in rows:
            if r["line"] == "":
                continue
            try:
                obj = json.loads(r["line"])
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                corrupt = True
                continue
            records.append(obj)
        if corrupt:
            rejected[path] = "corrupt line"
            continue
        if not records:
            rejected[path] = "no records"
            continue
        meta = [field(records[0], f) for _, f in METADATA]
        if any(v is None for v in meta):
            rejected[path] = "null metadata"
            continue
        serial = field(records[-1], "componentserialnumber")
        if serial is None:
            rejected[path] = "null last serial"
            continue
        body = []
        for rec in records:
            _, line = data_line(rec, spns)
            if line is not None:
                body.append(line + "\n")
        content = "".join(f"{label},{cell(v)}\n" for (label, _), v in zip(METADATA, meta)) + head + "".join(body)
        segs = path.split("/")
        name = "/".join(segs[:-2]) + "/" + escape_segment(serial) + "_" + "-".join(segs[3:6]) + ".csv"
        written[path] = (name, content, 14 + len(body))
    return written, rejected


def staged_from_messages(messages, customers, groups, token="Periodic1"):
    """Staged records (dicts with the 15 fields and run_date) built one message at a time."""
    names = {c["customer_id"]: c["customer_account_name"] for c in customers}
    group_rows = {}
    for g in groups:
        group_rows.setdefault(g["group_id"], []).append(g["group_name"])
    out = []
    for m in messages:
        dsc = m["datasamplingconfigid"]
        if dsc is None or token not in dsc:
            continue
        gids, sgids = m["group_ids"], m["sub_group_ids"]
        if gids is None or len(gids) == 0 or sgids is None or len(sgids) == 0:
            continue
        if m["ecm_code"] is None or m["ecm_rev"] is None:
            continue
        if m["cust_id"] is None or m["cust_id"] not in names:
            continue
        custname = names[m["cust_id"]]
        for gname in group_rows.get(gids[0], []):
            for sgname in group_rows.get(sgids[0], []):
                if custname is None or m["rel_smn"] is None or m["equipmentid"] is None:
                    continue
                hp = m["horse_power"]
                out.append(
                    {
                        "custname": custname,
                        "group_name": gname,
                        "subgroup_name": sgname,
                        "subgroup_id": sgids[0],
                        "rel_smn": m["rel_smn"],
                        "componentserialnumber": m["componentserialnumber"],
                        "vin": m["vin"],
                        "calibration": m["ecm_code"] + "." + m["ecm_rev"],
                        "nominal_torque": m["nominal_torque"],
                        "fuel_rating": None if m["fuel_rating"] is None else str(int(m["fuel_rating"])),
                        "telematicsdeviceid": m["telematicsdeviceid"],
                        "horse_power": None if hp is None else repr(float(hp)),
                        "frm_gen_ts": m["frm_gen_ts"],
                        "equipmentid": m["equipmentid"],
                        "samples": m["samples"],
                        "run_date": m["source_file"][:10].replace("/", "-"),
                    }
                )
    return out


ORDER_FIELDS = [
    "frm_gen_ts", "samples", "custname", "group_name", "subgroup_name", "subgroup_id", "rel_smn",
    "componentserialnumber", "vin", "calibration", "nominal_torque", "fuel_rating", "telematicsdeviceid",
    "horse_power", "equipmentid",
]


def record_order(rec):
    return tuple((rec[f] is not None, rec[f] or "") for f in ORDER_FIELDS)


def daily_reports(staged, catalogue):
    """{(custname, rel_smn, equipmentid, run_date): (file_path, content, line_count)} for written reports."""
    spns = [r["spn"] for r in sorted(catalogue, key=lambda r: r["position"])]
    head = header(catalogue)
    keys = {}
    for rec in staged:
        keys.setdefault((rec["custname"], rec["rel_smn"], rec["equipmentid"], rec["run_date"]), []).append(rec)
    out = {}
    for key, recs in keys.items():
        recs.sort(key=record_order)
        meta = [recs[0][f] for _, f in METADATA]
        serial = recs[-1]["componentserialnumber"]
        if any(v is None for v in meta) or serial is None:
            continue
        body = [line + "\n" for _, line in (data_line(r, spns) for r in recs) if line is not None]
        content = "".join(f"{label},{cell(v)}\n" for (label, _), v in zip(METADATA, meta)) + head + "".join(body)
        cust, smn, equip, day = key
        y, mo, d = day.split("-")
        path = "/".join(
            [escape_segment(cust), escape_segment(smn.replace(" ", "_")), escape_segment(equip), y, mo,
             f"{escape_segment(serial)}_{day}.csv"]
        )
        out[key] = (path, content, 14 + len(body))
    return out


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    return "array" if isinstance(v, list) else "object"


def _loads(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def sample_rows(messages, catalogue_spns):
    """Per message: parse_samples, first_sample, parameter_lookup, render_values and uncatalogued rows."""
    kinds, firsts, lookups, renders = [], [], [], []
    unknown = {}
    for m in messages:
        uid, src, text = m["uuid"], m["source_file"], m["samples"]
        ok, arr = _loads(text)
        if text is None:
            kind = "null"
        elif text == "":
            kind = "blank"
        elif not ok:
            kind = "invalid"
        elif not isinstance(arr, list):
            kind = "not_array"
        elif not arr:
            kind = "empty"
        else:
            kind = "array"
        kinds.append((uid, src, kind, len(arr) if kind == "array" else None))
        if kind != "array":
            continue
        seen = {}
        for s in arr:
            if isinstance(s, dict) and isinstance(s.get("convertedEquipmentParameters"), list):
                for b in s["convertedEquipmentParameters"]:
                    if isinstance(b, dict) and isinstance(b.get("parameters"), dict):
                        for k in b["parameters"]:
                            seen[k] = seen.get(k, 0) + 1
        for k, n in seen.items():
            if k not in catalogue_spns:
                u = unknown.setdefault(k, [0, 0])
                u[0] += 1
                u[1] += n
        s0 = arr[0]
        is_obj = isinstance(s0, dict)
        has_time = is_obj and "dateTimestamp" in s0
        blocks = s0.get("convertedEquipmentParameters") if is_obj else None
        firsts.append(
            (uid, src, "object" if is_obj else "other", has_time, render(s0["dateTimestamp"]) if has_time else None,
             len(blocks) if isinstance(blocks, list) else None)
        )
        if not is_obj:
            continue
        last = {}
        if isinstance(blocks, list):
            for pos, b in enumerate(blocks):
                if isinstance(b, dict) and isinstance(b.get("parameters"), dict):
                    for k, v in b["parameters"].items():
                        last[k] = v
                        renders.append((uid, src, pos, k, json_type(v), render(v)))
        for k, v in last.items():
            lookups.append((uid, src, k, render(v)))
    uncatalogued = [(k, v[0], v[1]) for k, v in unknown.items()]
    return kinds, firsts, lookups, renders, uncatalogued


def staged_line_rows(lines, catalogue):
    """rejected_records, ordered_series, data_lines, skip_empty_samples and inventory rows of staged lines."""
    spns = [r["spn"] for r in sorted(catalogue, key=lambda r: r["position"])]
    files = {}
    for row in lines:
        files.setdefault(row["file_path"], []).append(row)
    rejected, ordered, data, skipped, inventory = [], [], [], [], []
    for path, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        records = []
        blank = corrupt = 0
        for r in rows:
            if r["line"] == "":
                blank += 1
                continue
            try:
                obj = json.loads(r["line"])
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                corrupt += 1
                rejected.append((path, r["line_no"], "corrupt line"))
                continue
            records.append((r["line_no"], obj))
            reason, line = data_line(obj, spns)
            if reason is not None:
                rejected.append((path, r["line_no"], reason))
            data.append((path, r["line_no"], line))
            skipped.append((path, r["line_no"], field(obj, "samples") == ""))
        by_time = sorted(records, key=lambda x: ((field(x[1], "frm_gen_ts") is not None, field(x[1], "frm_gen_ts") or ""), x[0]))
        in_order = [ln for ln, _ in by_time] == [ln for ln, _ in records]
        for seq, (ln, obj) in enumerate(by_time, start=1):
            ordered.append((path, ln, field(obj, "frm_gen_ts"), seq, in_order))
        segs = path.split("/")
        try:
            import datetime as _dt

            day = _dt.date(int(segs[3]), int(segs[4]), int(segs[5]))
        except (ValueError, IndexError):
            day = None
        inventory.append((path, segs[0], segs[1], segs[2], day, len(rows), blank, corrupt))
    return rejected, ordered, data, skipped, inventory
