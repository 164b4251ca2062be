"""Outage surroundings and autoscaling replays against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import pytest

from fleetlens.operators.autoscaling import ScalingPolicy
from fleetlens.plans import logs, operations
from fleetlens.schemas import schema_of
from fleetlens.operators.outages import outage_context
from fleetlens.sources.tables import load

MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2025, 3, 1, 9, 59, 30)


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def expected_context(periods, last, changes, errors):
    def contains(p, t):
        return p.started_at <= t and (t < p.ended_at if p.ended_at else t <= last[p.target])

    for p in periods:
        before = sorted((t, i, who) for i, (t, who) in changes.items() if p.started_at - 60 * MINUTE <= t <= p.started_at)
        latest = before[-1] if before else (None, None, None)
        yield (p.target, p.started_at, p.ended_at, len(before), latest[1], latest[2],
               len({q.target for q in periods if q.target != p.target and contains(q, p.started_at)}), sum(contains(p, t) for t in errors))


def test_outage_context_equals_brute_force(spark, data):
    last = {r.target: r.last for r in load(spark, data, "health_probes").groupBy("target").agg({"ts": "max"}).toDF("target", "last").collect()}
    entries = {e.insert_id: e for e in load(spark, data, "log_entries").collect()}
    routed = {r.insert_id for r in logs.route_logs(spark, data).collect()}
    changes = {i: (entries[i].ts, entries[i].proto_payload and entries[i].proto_payload.principal) for i in routed
               if not (entries[i].proto_payload and entries[i].proto_payload.status_code)}
    errors = [e.ts for e in entries.values() if e.resource.type == "k8s_container"
              and ((e.severity or "").upper() == "ERROR" or (e.text_payload or "").startswith("panic:"))]
    want = set(expected_context(operations.unhealthy_periods(spark, data).collect(), last, changes, errors))
    found = operations.outage_context(spark, data).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want


def test_outages_meet_what_surrounds_them(spark):
    down = {"a": range(0, 30), "b": range(10, 90)}  # made-up minutes with failing probes; b stays down to its last probe
    probes = [(t, "web", START + m * MINUTE, 500 if m in own else 200, 0.1) for t, own in down.items() for m in range(-5, 90)]
    activity = "projects/p/logs/cloudaudit.googleapis.com%2Factivity"

    def entry(i, minute, status, kind="gce_instance", severity="NOTICE"):
        at = START + minute * MINUTE
        return i, at, at, activity, severity, (kind, {}), ("svc", "m", f"who-{i}", "r", status), None, None

    entries = [entry("1", -58, None), entry("2", 2, 0), entry("3", 2, 0), entry("4", 1, 7), entry("5", 13, 0), entry("5", 13, 0), entry("0", -59, 0)]
    entries += [entry(f"e{m}", m, None, "k8s_container", "error") for m in (1, 2, 32, 89, 90)]
    found = outage_context(spark.createDataFrame(probes, schema_of("health_probes")),
                           spark.createDataFrame(entries, schema_of("log_entries"))).orderBy("target").collect()
    at = lambda m: START + m * MINUTE
    assert list(map(tuple, found)) == [("a", at(2), at(32), 3, "3", "who-3", 0, 1), ("b", at(12), None, 2, "3", "who-3", 1, 2)]


def replay(rates, signal, each, lowest, highest):
    queue = total = used = 0
    queues, rate = [], None
    for minute in range(min(rates), max(rates) + 1):
        rate = rates.get(minute, rate)
        need = math.ceil((queue if signal == "queue" else rate) / Fraction(each))
        instances, joining = min(max(need, lowest), highest), math.floor(rate * 60 + Fraction(1, 2))
        queue = max(0, queue + joining - 6 * instances)
        queues.append(queue)
        total, used = total + joining, used + instances
    return len(queues), total, used, max(queues), sum(queues) / len(queues), queue


def test_replays_equal_a_plain_simulation(spark, data):
    samples = defaultdict(list)
    for r in set(load(spark, data, "metric_samples").where("metric = 'send_request_rate' and value is not null").collect()):
        samples[r.group_id, int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() // 60)].append(Fraction(r.value))
    groups = defaultdict(dict)
    for (group, minute), values in samples.items():
        groups[group][minute] = sum(values) / len(values)
    policies = (ScalingPolicy("backlog", "queue", "60"), ScalingPolicy("rate", "rate", "0.0875"), ScalingPolicy("own", "queue", "7.5", 1, 3))
    want = {(g, p.name, *replay(own, p.signal, p.per_instance, p.lowest, p.highest)) for g, own in groups.items() for p in policies}
    found = set(map(tuple, operations.compare_autoscaling(spark, data, policies).collect()))
    assert want and found == want
    assert set(map(tuple, operations.compare_autoscaling(spark, data).collect())) == {w for w in want if w[1] != "own"}
