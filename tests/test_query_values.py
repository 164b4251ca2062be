"""Results of the jobs against plain Python over the same rows."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import logs as log_jobs
from fleetlens.plans import logs, network, operations, storage, telemetry
from fleetlens.schemas import schema_of
from fleetlens.sources.tables import load
from fleetlens.streaming import logs as log_streams

MINUTE = dt.timedelta(minutes=1)


def rows(df):
    return Counter(tuple(map(str, r)) for r in df.collect())


def expect(found, wanted):
    assert wanted and found == Counter(tuple(map(str, r)) for r in wanted)


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def distinct(spark, data, name, *keys):
    return list({tuple(r[k] for k in keys): r for r in load(spark, data, name).collect()}.values())


def minute_of(t):
    return t.replace(second=0, microsecond=0)


def parsed_line(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_archive_and_published_messages(spark, small_dir):
    readings = telemetry.parse_readings(spark, small_dir).collect()
    payloads = {(m.msg_id, m.delivered_at): m.payload for m in load(spark, small_dir, "messages").collect()}
    stamp = lambda t: t.strftime("%Y%m%d%H%M")
    expect(rows(telemetry.archive_windows(spark, small_dir)), [
        (w, f"engine-{stamp(w)}-{stamp(w + MINUTE)}.json", r.deviceid, re.sub("[\r\n]", " ", payloads[r.msg_id, r.delivered_at]))
        for r in readings for w in [minute_of(r.event_time)]])
    sent = [(bytes(m.value).decode(), m.key) for m in telemetry.publish_readings(spark, small_dir).collect()]
    wanted = [({"timestamp": r.ts_epoch, "deviceid": r.deviceid} | {m: r[m] for m in ("I", "U", "Tm") if r[m] is not None}, r.deviceid) for r in readings]
    assert sorted((sorted(json.loads(v).items(), key=str), k) for v, k in sent) == sorted((sorted(v.items(), key=str), k) for v, k in wanted)


def test_backfill_replaces_only_the_given_dates(spark, small_dir):
    key, late = ("deviceid", "window_start"), F.col("delivered_at") > F.col("event_time") + F.expr("interval 60 seconds")
    final = {tuple(r[k] for k in key): r.readings for r in telemetry.window_averages(spark, small_dir).collect()}
    assert {tuple(r[k] for k in key): r.readings for r in telemetry.backfill_averages(spark, small_dir).collect()} == final
    on_time = Counter((r.deviceid, minute_of(r.event_time)) for r in telemetry.parse_readings(spark, small_dir).where(~late).collect())
    middle = sorted(t for _, t in final)[len(final) // 2].date()
    found = {tuple(r[k] for k in key): r.readings for r in telemetry.backfill_averages(spark, small_dir, date_to=str(middle)).collect()}
    assert found == {k: n for k, n in final.items() if k[1].date() <= middle} | {k: n for k, n in on_time.items() if k[1].date() > middle}
    assert found != final


def test_retention_and_daily_health(spark, small_dir):
    readings, end = telemetry.parse_readings(spark, small_dir).collect(), dt.datetime(2025, 4, 11)
    wanted = Counter()
    minutes = {(r.deviceid, minute_of(r.event_time)) for r in readings}
    for tier, days, times in (("raw", 10, [r.event_time for r in readings]), ("averages", 92, [t for _, t in minutes]),
                              ("archive", 1825, [minute_of(r.event_time) for r in readings])):
        for t in times:
            wanted[tier, t.date(), end - t >= dt.timedelta(days=days)] += 1
    expect(rows(telemetry.expire_rows(spark, small_dir)), {(tier, day, wanted[tier, day, False], wanted[tier, day, True]) for tier, day, _ in wanted})
    episodes, days = telemetry.sustained_episodes(spark, small_dir).collect(), defaultdict(list)
    for r in readings:
        days[r.event_time.date()].append(r)
    for r in telemetry.fleet_daily_health(spark, small_dir).collect():
        own, hot = days.pop(r.day), [e for e in episodes if e.started_at.date() == r.day]
        temps = [x.Tm for x in own if x.Tm is not None]
        assert (r.readings, r.devices, r.hot_readings, r.episodes, r.overheated_devices) == (
            len(own), len({x.deviceid for x in own}), sum(t > 110 for t in temps), len(hot), len({e.deviceid for e in hot}))
        assert r.mean_Tm == pytest.approx(sum(temps) / len(temps)) if temps else r.mean_Tm is None
    assert not days


def test_report_of_one_date_leaves_the_others(spark, small_dir):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    first = rows(telemetry.refresh_report_into(spark, small_dir, table, "2025-04-08"))
    for _ in range(2):
        second = telemetry.refresh_report_into(spark, small_dir, table, "2025-04-11")
        expect(rows(second), [(dt.date(2025, 4, 11), *r) for r in telemetry.compare_periods(spark, small_dir, "2025-04-11").collect()])
    assert rows(spark.read.parquet(table).where("report_date = '2025-04-08'").select(*second.columns)) == first


def test_fields_and_metrics_of_log_lines(spark, data):
    entries = load(spark, data, "log_entries").collect()
    of_kind = lambda v, kind: v if isinstance(v, kind) and not isinstance(v, bool) else None
    get = lambda v, *path: get(v[path[0]], *path[1:]) if path and (isinstance(v, dict) and path[0] in v or isinstance(v, list) and len(v) > path[0]) else None if path else v

    def decoded(text):
        try:
            return base64.b64decode(text, validate=True).decode()
        except ValueError:
            return None

    wanted = []
    for e in entries:
        if (line := parsed_line(e.text_payload)) is not None:
            items = get(line, "batch", "items")
            data_text = of_kind(line.get("data"), str)
            wanted.append((e.insert_id, of_kind(line.get("level"), str), of_kind(line.get("msg"), str), of_kind(get(line, "batch", "id"), int),
                           of_kind(items[0], int) if isinstance(items, list) and items else None, None if data_text is None else decoded(data_text)))
    expect(rows(logs.extract_fields(spark, data)), wanted)
    series = defaultdict(list)
    for e in entries:
        text = e.text_payload or ""
        device, value = re.search(r"'deviceid': '([^']*)'", text), re.search(r"'Tm': (-?[0-9.]+(?:[eE][+-]?[0-9]+)?)", text)
        if text.startswith("Engine_avr: ") and device and value:
            series[device[1], minute_of(e.ts)].append(float(value[1]))
    found = {(r.deviceid, r.window_start): (r["count"], r.min_Tm, r.max_Tm, round(r.avg_Tm, 6)) for r in logs.log_value_metric(spark, data).collect()}
    assert found == {k: (len(v), min(v), max(v), round(math.fsum(v) / len(v), 6)) for k, v in series.items()}


def test_log_jobs_take_other_rules(spark):
    lines = ['{"a": {"ok": true, "x": 1.5}} junk', '{"a": {"ok": true, "x": 1.5}}', '{"a": [7]}', "took 12 ms at edge-1", "took 20 ms at edge-1", "took 9 at edge-1"]
    entries = spark.createDataFrame([(f"i{i}", dt.datetime(2025, 1, 1), t, "ERROR" if i % 2 else "INFO", ("x", {"pod": "p"})) for i, t in enumerate(lines)],
                                    "insert_id string, ts timestamp, text_payload string, severity string, resource struct<type: string, labels: map<string, string>>")
    fields = {"ok": ("$.a.ok", "boolean"), "x": ("$.a.x", "number"), "first": ("$.a[0]", "integer")}
    expect(rows(log_jobs.extract_fields(entries, fields)), [("i1", True, 1.5, None), ("i2", None, None, 7)])
    metric = log_jobs.log_value_metric(entries, "1 hour", "took ", "host", r"at (\S+)", "ms", r"took (\d+) ms")
    expect(rows(metric.select("host", "count", "min_ms", "max_ms", "avg_ms")), [("edge-1", 2, 12.0, 20.0, 16.0)])
    counts = log_jobs.log_count_metric(entries, "1 day", "severity = 'ERROR'", {"pod": "pod"})
    expect(rows(counts), [(dt.datetime(2025, 1, 1), "p", 3)])
    nested = spark.createDataFrame([("n", [(["a", "b"], 1), ([], 2), (["c"], 3)])], "name string, parts array<struct<tags: array<string>, size: int>>")
    expect(rows(log_jobs.flatten_records(nested, "parts", {"tag": "tags"}, ("size",), "part", ("name",))), [("n", 0, "a", 1), ("n", 0, "b", 1), ("n", 2, "c", 3)])


def test_container_lines_and_role_rules(spark, data):
    wanted = []
    for e in load(spark, data, "log_entries").collect():
        if e.resource.type == "k8s_container":
            labels, line = e.resource.labels or {}, e.text_payload
            found = re.fullmatch(r"(?s)([0-9]+): (.*)", (line or "").strip(" \t\r\n"))
            wanted.append((e.insert_id, e.ts, labels.get("namespace_name"), labels.get("pod_name"), line, found and int(found[1]), found and found[2].strip(" \t\r\n")))
    expect(rows(logs.ingest_container_logs(spark, data)), wanted)
    expect(rows(logs.flatten_records(spark, data)), [
        (r.kind, r.namespace, r.role, i, group, resource, verb, rule.resource_names) for r in load(spark, data, "k8s_roles").collect()
        for i, rule in enumerate(r.rules) for group in rule.api_groups or [] for resource in rule.resources or [] for verb in rule.verbs or []])


def test_firewall_hits_routes_and_latencies(spark, small_dir):
    flows = {f.flow_id: f for f in load(spark, small_dir, "net_flows").collect()}
    hits = defaultdict(list)
    for v in network.firewall_verdicts(spark, small_dir).collect():
        f = flows[v.flow_id]
        hits[f.network, f.direction, v.rule, v.action if "action" in v else v.verdict].append(f)
    unused = {(r.network, r.direction, r.name, r.action.lower()) for r in load(spark, small_dir, "fw_rules").collect() if not r.disabled} - set(hits)
    expect(rows(network.firewall_rule_hits(spark, small_dir)), [(*k, len(v), sum(f.bytes for f in v), len({f.src_ip for f in v})) for k, v in hits.items()]
           + [(*k, 0, 0, 0) for k in unused])
    requests, wanted, latencies = load(spark, small_dir, "mesh_requests").collect(), [], defaultdict(list)
    for r in requests:
        path = r.path.split("?")[0]
        plain = [path == "/productpage", path.startswith("/static"), path == "/login", path == "/logout", path.startswith("/api/v1/products")]
        found = re.match(r"^/(reviews|ratings)/(.*)$", path)
        wanted.append((r.request_id, "productpage", plain.index(True) + 1, path) if any(plain) else
                      (r.request_id, found[1], 6 if found[1] == "reviews" else 7, "/" + found[2]) if found else (r.request_id, "default", None, path))
    expect(rows(operations.classify_routes(spark, small_dir)), wanted)
    for r in {r.request_id: r for r in requests}.values():
        latencies[r.ts.date(), r.destination, r.version or "unknown"].append(r.latency_ms)
    found = {(r.day, r.destination, r.version): (r.n, r.p50, r.p95, r.p99) for r in operations.route_latency_quantiles(spark, small_dir).collect()}
    assert found == {k: (len(v), *(sorted(v)[math.ceil(q * len(v)) - 1] for q in (0.5, 0.95, 0.99))) for k, v in latencies.items()}


def test_versions_files_and_bills(spark, data):
    objects, at = defaultdict(list), dt.datetime(2025, 1, 1)
    for r in distinct(spark, data, "bucket_objects", "bucket", "name", "generation"):
        objects[r.bucket, r.name].append(r)
    wanted = []
    for key, versions in objects.items():
        versions.sort(key=lambda r: r.generation)
        ends = [r.deleted_at or (after.created_at if after else None) for r, after in zip(versions, [*versions[1:], None])]
        current = [r for r, end in zip(versions, ends) if r.created_at <= at and (end is None or at < end)]
        if current:
            wanted.append((*key, current[-1].generation, current[-1].size, current[-1].storage_class, current[-1].is_live, not current[-1].is_live))
    expect(rows(storage.object_as_of(spark, data)), wanted)
    for r in (files := storage.scan_objects(spark, data).collect()):
        path = r.path.removeprefix("file:")
        assert os.path.getsize(path) == r.size and os.path.join(r.folder, r.file_name) == r.relative_path and path.endswith(r.relative_path)
    root = files[0].path.removeprefix("file:").removesuffix(files[0].relative_path)
    assert len(files) == sum(name.endswith(".parquet") for _, _, names in os.walk(root) for name in names)
    bills = defaultdict(int)
    for r in storage.storage_cost(spark, data, "day").collect():
        bills[r.account, r.day, r.charge] += r.cost or 0
    found = {(r.account, r.usage_date, r.charge): r.cost or 0 for r in storage.export_billing(spark, data).collect()}
    assert found == bills and found


def test_alerts_on_counts_of_chosen_entries(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    entry = lambda i, minute, severity: (f"i{i}", dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute), None, "log", severity, None, None, None, None)
    first = [entry(i, 10 * i, "ERROR") for i in range(4)] + [entry(0, 0, "ERROR"), entry(9, 5, "INFO")]
    later = [entry(20, 65, "ERROR"), entry(21, 10_000, "ERROR")]
    for i, part in enumerate((first, later)):
        spark.createDataFrame(part, schema_of("log_entries")).write.parquet(f"{root}/feed/{i}")
        found = log_streams.metric_alerts(spark, f"{root}/feed/*", f"{root}/alerts", f"{root}/chk", threshold=3, where="severity = 'ERROR'")
    expect(rows(found), [(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 1), 4)])
