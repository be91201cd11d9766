"""Plain-Python statement of the publish and load rules, used as the brute-force check.

It follows Python's json module and datetime directly, one record at a time,
so the Spark expressions can be compared with it on whole test tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

WIRE_KEYS = ["Turbine_ID", "Nacelle_Position", "Wind_direction", "Ambient_Air_temp", "Bearing_Temp",
             "BladePitchAngle", "GearBoxSumpTemp", "Generator_Speed", "Hub_Speed", "Power", "Wind_Speed",
             "GearTemp", "GeneratorTemp", "Timestamp"]
COLUMNS = ["turbine_id", "nacelle_position", "wind_direction", "ambient_air_temp", "bearing_temp",
           "blade_pitch_angle", "gearbox_sump_temp", "generator_speed", "hub_speed", "power", "wind_speed",
           "gear_temp", "generator_temp", "timestamp"]
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity")
TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
SOURCE_TZ = timezone(timedelta(hours=-6))


def strip_line(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return line.strip()


def is_json(text: str) -> bool:
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def _measure(v):
    """(ok, value) for a measure."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return True, float(v)
    return False, None


def _time(v):
    if v is None:
        return True, None
    if not isinstance(v, str) or not TIME.fullmatch(v):
        return False, None
    try:
        local = datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False, None
    return True, local.replace(tzinfo=SOURCE_TZ).astimezone(timezone.utc).replace(tzinfo=None)


def _label(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def reading(text: str):
    """(outcome, row dict) for a cleaned, valid JSON text."""
    obj = json.loads(text)
    if not isinstance(obj, dict):
        return "not_an_object", None
    row = {}
    bad_number = bad_time = False
    for key, col in zip(WIRE_KEYS, COLUMNS):
        v = obj.get(key)
        if col == "turbine_id":
            row[col] = _label(v)
        elif col == "timestamp":
            ok, row[col] = _time(v)
            bad_time |= not ok
        else:
            ok, row[col] = _measure(v)
            bad_number |= not ok
    if bad_number:
        return "bad_number", None
    if bad_time:
        return "bad_timestamp", None
    return "stored", row


def message_outcome(value: bytes | None):
    if value is None:
        return "null_payload", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    if not is_json(text):
        return "invalid_json", None
    return reading(text.strip(" \t\n\r"))


def line_status(line: str):
    clean = strip_line(line)
    if not clean:
        return "blank", None
    if not is_json(clean):
        return "invalid_json", None
    outcome, row = reading(clean)
    return ("ok" if outcome == "stored" else outcome), row


def same_double(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
