"""JSON of any structure, and repaired messages, against plain Python. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import daily, telemetry
from fleetlens.schemas import schema_of

T0 = dt.datetime(2025, 1, 1)
LINES = ['{"a": {"b c": [1, {"x": null, "é.": [[true], []]}, "s", 2.5, {"x": 1}]}, "": "q", "n": -1e3}', ' {"n": "\\u00e9\\n", "a": 1, "o": {}}\n',
         '{"a": 1} junk', "[1]", "", None, '{"a": {"b c": [3, 4]}}', "{}", '{"a.b": 1, "a": {"b": 2}}']


def walk(value, path, numbered):
    items = value.items() if isinstance(value, dict) else enumerate(value)
    for key, inner in items:
        if isinstance(value, dict):
            here = key if path is None else f"{path}.{key}"
        else:
            here = path + (f"[{key}]" if numbered else "[]")
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(inner), "number")
        yield here, kind, inner
        if kind in ("object", "array"):
            yield from walk(inner, here, numbered)


def objects():
    for i, line in enumerate(LINES):
        try:
            value = json.loads(line or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            yield i, value


GOOD = {"deviceid": "d", "timestamp": 1735689600.5, "I": 1, "U": 2, "Tm": 3}
FAULTY = [  # payload, key attribute, reading after repair (None: stays in quarantine)
    (GOOD | {"deviceid": None}, "k", ("k", 1735689600.5, 1, 2, 3)), (GOOD | {"deviceid": 5}, "k", ("k", 1735689600.5, 1, 2, 3)),
    (GOOD | {"deviceid": ""}, "", None), (GOOD | {"deviceid": ""}, None, None), (GOOD | {"timestamp": "1735689600.5"}, None, ("d", 1735689600.5, 1, 2, 3)),
    (GOOD | {"timestamp": 1735689600500}, None, ("d", 1735689600.5, 1, 2, 3)), (GOOD | {"timestamp": 5}, None, None),
    (GOOD | {"Tm": "-1.5e1", "I": None}, None, ("d", 1735689600.5, None, 2, -15)), (GOOD | {"Tm": "3\n"}, None, None), (GOOD | {"Tm": " 3"}, None, None),
    (GOOD | {"Tm": "03"}, None, None), (GOOD | {"Tm": True}, None, None), ({"deviceid": "d"}, "k", None),
    ({"timestamp": "1735689600500", "U": "7"}, "k", ("k", 1735689600.5, None, 7, None))]


def test_repaired_messages_move_once(spark):
    rows = [(f"m{i}", attr, T0 + dt.timedelta(days=i % 3), json.dumps(payload)) for i, (payload, attr, _) in enumerate(FAULTY)]
    rows += [("good", None, T0, json.dumps(GOOD)), ("cut", "k", T0, '{"deviceid": '), rows[0]]
    messages, root = spark.createDataFrame(rows, schema_of("messages")), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily.run_days(spark, messages, root)
    rejects = telemetry.reject_messages(messages).count()
    expected = sorted((f"m{i}", *after) for i, (_, _, after) in enumerate([*FAULTY]) if after) + [("m0", *FAULTY[0][2])]
    for _ in range(2):
        found = daily.recover_rejects(spark, root).collect()
        assert sorted(((r.msg_id, r.deviceid, r.ts_epoch, r.I, r.U, r.Tm) for r in found), key=str) == sorted(expected, key=str)
        assert {r.msg_id: r.reason for r in found}["m5"] == "bad_timestamp"
        assert spark.read.parquet(f"{root}/quarantine").count() == rejects - len(expected)
        assert daily.daily_averages(spark, root).agg(F.sum("readings")).first()[0] == len(expected) + 1


def test_a_repeated_key_keeps_the_last_value(spark):
    text = '{"deviceid": "a", "timestamp": 1735689600, "Tm": 1, "Tm": 2, "deviceid": "b"}'
    found = telemetry.parse_readings(spark.createDataFrame([("m", None, T0, text)], schema_of("messages"))).collect()
    assert [(r.deviceid, r.Tm) for r in found] == [("b", 2.0)]
