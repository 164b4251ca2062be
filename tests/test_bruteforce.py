"""Jobs without reference SQL checked against straightforward Python versions."""

from __future__ import annotations

import hashlib
import ipaddress
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import documents as dc
from fleetlens.plans import network as nw
from fleetlens.plans import operations as op
from fleetlens.plans import telemetry as tm
from fleetlens.sources.tables import load


def _in_any(ip, ranges):
    a = ipaddress.ip_address(ip)
    return any(a in ipaddress.ip_network(r, strict=False) for r in (ranges or []))


def _meets(a, b):
    return bool(set(a or []) & set(b or []))


def brute_verdict(flow, rules):
    best = None
    for r in rules:
        if r["disabled"] or r["network"] != flow["network"] or r["direction"] != flow["direction"]:
            continue
        proto = r["protocol"].lower()
        if proto != "all" and proto != flow["protocol"].lower():
            continue
        if r["port_lo"] is None and r["port_hi"] is None:
            pass
        elif flow["port"] is None or not (r["port_lo"] <= flow["port"] <= r["port_hi"]):
            continue
        if flow["direction"] == "INGRESS":
            ok = (_in_any(flow["src_ip"], r["source_ranges"]) or _meets(r["source_tags"], flow["src_tags"])) and \
                 (r["target_tags"] is None or _meets(r["target_tags"], flow["dst_tags"]))
        else:
            ok = _in_any(flow["dst_ip"], r["source_ranges"]) and \
                 (r["target_tags"] is None or _meets(r["target_tags"], flow["src_tags"]))
        if ok:
            key = (r["priority"], 0 if r["action"].lower() == "deny" else 1, r["name"])
            if best is None or key < best[0]:
                best = (key, r["name"], r["action"].lower())
    if best is None:
        return None, "deny" if flow["direction"] == "INGRESS" else "allow"
    return best[1], best[2]


def test_firewall_verdicts(spark, mid_dir):
    flows = [r.asDict() for r in load(spark, mid_dir, "net_flows").collect()]
    rules = [r.asDict() for r in load(spark, mid_dir, "fw_rules").collect()]
    got = {r.flow_id: (r.rule, r.action) for r in nw.firewall_verdicts(spark, mid_dir).collect()}
    assert len(got) == len(flows)
    for f in flows:
        assert got[f["flow_id"]] == brute_verdict(f, rules), f


def test_lookup_subnets(spark, mid_dir):
    subnets = [r.asDict() for r in load(spark, mid_dir, "vpc_subnets").collect()]
    got = {r.flow_id: (r.src_subnet, r.dst_subnet) for r in nw.lookup_subnets(spark, mid_dir).collect()}

    def best(network, ip):
        cands = [(ipaddress.ip_network(s["ip_range"], strict=False).prefixlen, s["subnet"]) for s in subnets
                 if s["network"] == network and ipaddress.ip_address(ip) in ipaddress.ip_network(s["ip_range"], strict=False)]
        if not cands:
            return None
        top = max(c[0] for c in cands)
        return min(c[1] for c in cands if c[0] == top)

    for f in load(spark, mid_dir, "net_flows").collect():
        assert got[f.flow_id] == (best(f.network, f.src_ip), best(f.network, f.dst_ip))


def test_weighted_split_uses_md5_buckets(spark, small_dir):
    for r in op.weighted_split(spark, small_dir).collect():
        b = int(hashlib.md5(r.user_key.encode("utf-8")).hexdigest()[:8], 16) % 10000
        assert r.bucket == b
        assert r.variant == ("v1" if b < 5000 else "v3")


def test_quantiles_are_actual_values_within_rank_bound(spark, mid_dir):
    q = tm.temperature_quantiles(spark, mid_dir).toPandas()
    r = tm.parse_readings(spark, mid_dir).where(F.col("Tm").isNotNull()).select(
        "deviceid", F.to_date("event_time").alias("day"), "Tm").toPandas()
    groups = {k: sorted(g["Tm"]) for k, g in r.groupby(["deviceid", "day"])}
    for row in q.itertuples(index=False):
        vals = groups[(row.deviceid, row.day)]
        n = len(vals)
        assert row.n == n
        for p, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert est in vals
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            target = p * n
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_active_devices_within_five_percent(spark, mid_dir):
    approx = {r.day: r.active_devices for r in tm.approx_active_devices(spark, mid_dir).collect()}
    exact = {r.day: r.n for r in tm.parse_readings(spark, mid_dir).groupBy(F.to_date("event_time").alias("day"))
             .agg(F.count_distinct("deviceid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_compare_periods_uses_exact_offset(spark, mid_dir):
    daily = tm.daily_report(spark, mid_dir).toPandas()
    cmp = tm.compare_periods(spark, mid_dir).toPandas()
    idx = {(r.deviceid, r.day): r for r in daily.itertuples(index=False)}
    assert len(cmp) == 4 * len(daily)
    for r in cmp.itertuples(index=False):
        prev = idx.get((r.deviceid, r.day - pd.Timedelta(days=3)))
        want = None if prev is None else getattr(prev, r.metric)
        if want is None or pd.isna(want):
            assert pd.isna(r.earlier_value)
        else:
            assert r.earlier_value == pytest.approx(want)


def test_encryption_round_trip_and_wrong_key(spark, small_dir):
    key, other = os.urandom(32), os.urandom(32)
    docs = load(spark, small_dir, "documents")
    stored = dc.encrypt_documents(docs, key)
    back = dc.decrypt_documents(stored, key).join(docs, "doc_id")
    assert back.where(~F.col("restored").eqNullSafe(F.col("text"))).count() == 0
    assert dc.decrypt_documents(stored, other).where(F.col("restored").isNotNull()).count() == 0
    twice = dc.encrypt_documents(docs, key).withColumnRenamed("cipher", "c2").join(stored, "doc_id")
    assert twice.where(F.col("c2") == F.col("cipher")).count() == 0
