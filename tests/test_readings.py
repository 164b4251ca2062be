"""Payload decoding checked against a brute-force classifier built on Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import telemetry as tm
from fleetlens.sources.tables import load

LO, HI = 946684800, 4102444800


def classify(payload: str):
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    dev = obj.get("deviceid")
    if not isinstance(dev, str) or dev == "":
        return "missing_deviceid", None
    ts = obj.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return "missing_timestamp", None
    if not (LO <= ts < HI) or (isinstance(ts, float) and math.isnan(ts)):
        return "bad_timestamp", None
    for m in ("I", "U", "Tm"):
        v = obj.get(m)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "bad_metric", None
    vals = {m: (None if obj.get(m) is None else float(obj[m])) for m in ("I", "U", "Tm")}
    return None, (dev, float(ts), vals)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_classification_matches_python_json(spark, request, which):
    d = request.getfixturevalue(which)
    msgs = load(spark, d, "messages")
    got = tm.classify_messages(msgs).select("msg_id", "payload", "reason", "deviceid", "ts_epoch", "I", "U", "Tm") \
        .toPandas()
    assert len(got) == msgs.count()
    for row in got.itertuples(index=False):
        reason, vals = classify(row.payload)
        assert row.reason == reason, (row.payload, row.reason, reason)
        if vals is not None:
            dev, ts, metrics = vals
            assert row.deviceid == dev
            assert row.ts_epoch == ts
            for m in ("I", "U", "Tm"):
                x = getattr(row, m)
                if metrics[m] is None:
                    assert x is None or pd.isna(x)
                else:
                    assert x == metrics[m], (row.payload, m, x, metrics[m])


def test_every_message_is_valid_or_rejected_once(spark, odd_dir):
    msgs = load(spark, odd_dir, "messages")
    assert tm.parse_readings(msgs).count() + tm.reject_messages(msgs).count() == msgs.count()


def test_event_time_within_a_microsecond(spark, small_dir):
    r = tm.parse_readings(load(spark, small_dir, "messages"))
    worst = r.select(F.max(F.abs(F.unix_micros("event_time") - F.col("ts_epoch") * 1e6))).first()[0]
    assert worst <= 1.0


# Made-up payloads for the window and missing-value cases: device a over two minutes, device b
# without temperature, and three lines that must be rejected.
FIXTURE_LINES = [
    '{"timestamp": 1591131600.0, "deviceid": "a", "I": 10, "U": 220, "Tm": 100}',
    '{"timestamp": 1591131659.75, "deviceid": "a", "I": 30, "Tm": 120}',
    '{"timestamp": 1591131660.0, "deviceid": "a", "I": 50, "U": 230, "Tm": 80}',
    '{"timestamp": 1591131610.5, "deviceid": "b", "I": 5, "U": 210, "extra": 1}',
    '{"timestamp": 1591131611.0, "I": 1}',
    '{"deviceid": "c", "I": 1}',
    '{broken',
]


@pytest.fixture()
def fixture_messages(spark):
    rows = [(f"m{i}", None, dt.datetime(2020, 6, 2, 21, 5), p) for i, p in enumerate(FIXTURE_LINES)]
    return spark.createDataFrame(rows, "msg_id STRING, device_attr STRING, delivered_at TIMESTAMP, payload STRING")


def test_fixture_window_averages(spark, fixture_messages):
    r = tm.parse_readings(fixture_messages)
    assert r.count() == 4
    avg = {(x.deviceid, x.window_start.strftime("%H:%M")): x for x in tm.window_averages(r).collect()}
    a0, a1, b0 = avg[("a", "21:00")], avg[("a", "21:01")], avg[("b", "21:00")]
    assert (a0.I, a0.U, a0.Tm, a0.readings) == (20.0, 220.0, 110.0, 2)
    assert (a1.I, a1.U, a1.Tm) == (50.0, 230.0, 80.0)
    assert (b0.I, b0.U, b0.Tm, b0.Tm_count) == (5.0, 210.0, 0.0, 0)


def test_fixture_summary_and_label(spark, fixture_messages):
    r = tm.parse_readings(fixture_messages)
    s = {x.deviceid: (x["count"], x.temp_avr) for x in tm.device_summary(r).collect()}
    assert s == {"a": (3, 100.0), "b": (1, None)}
    labels = {x.label for x in tm.label_windows(r, prefix="p").collect()}
    assert "p-202006022100-202006022101.json" in labels


def test_archive_keeps_unknown_fields(spark, fixture_messages):
    rows = tm.archive_rows(tm.classify_messages(fixture_messages)).collect()
    assert any('"extra": 1' in r.record for r in rows)
    assert len(rows) == 4
