"""Compliance, drafted roles, audit trails and load forecasts against plain Python or a known course."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from fleetlens.operators.load_forecast import forecast_load
from fleetlens.plans import logs
from fleetlens.schemas import schema_of
from fleetlens.sources.tables import load

START = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_audit_trail_numbers_the_changes_of_each_resource(spark, data):
    sinks = {r.insert_id: r.sink for r in logs.route_logs(spark, data).collect()}
    entries, changes = {e.insert_id: e for e in load(spark, data, "log_entries").collect()}, defaultdict(list)
    for i in sinks:
        if entries[i].proto_payload is not None and entries[i].proto_payload.resource_name is not None:
            changes[entries[i].proto_payload.resource_name].append(entries[i])
    want = set()
    for name, own in changes.items():
        before = None
        for n, e in enumerate(sorted(own, key=lambda e: (e.ts, e.insert_id)), 1):
            call = e.proto_payload
            want.add((name, n, e.insert_id, sinks[e.insert_id], e.ts, e.severity, call.principal, call.method_name, call.status_code, before))
            before = call.principal
    found = logs.resource_audit_trail(spark, data).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want


def test_forecast_follows_the_seasons(spark):
    rng, rate = random.Random(1), lambda m: 0.3 + 0.2 * math.sin(2 * math.pi * m / 140)
    rows = [("busy", None, START + dt.timedelta(minutes=m, seconds=s), "send_request_rate", Decimal(f"{rate(m) + rng.gauss(0, 0.02):.4f}"))
            for m in range(700) for s in (5, 35) if m % 7]
    rows += [("short", None, START + dt.timedelta(minutes=m), "send_request_rate", Decimal("0.2")) for m in range(5)]
    rows += [("silent", None, START, "send_request_rate", None), ("other", None, START, "cpu_utilization", Decimal(50))]
    found = defaultdict(list)
    for r in forecast_load(spark.createDataFrame(rows + rows[:50], schema_of("metric_samples"))).collect():
        found[r.group_id].append(r)
    assert {g: len(own) for g, own in found.items()} == {"busy": 60, "short": 60}
    for r in found["busy"]:
        minute = (r.window_start - START) / dt.timedelta(minutes=1)
        assert minute >= 700 and abs(r.load - rate(minute)) < 0.03 and r.instances == math.ceil(r.load / 0.0875)
        assert r.held_out_error < 0.03 < 0.1 < r.last_hour_error
    assert all(abs(r.load - 0.2) < 1e-6 and r.instances == 3 and r.held_out_error is None for r in found["short"])
