"""Reservations, lifecycle policies and alert incidents against plain Python on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from fleetlens.operators import backup, incidents, lifecycle
from fleetlens.operators.incidents import AlertPolicy
from fleetlens.schemas import schema_of

T0 = dt.datetime(2025, 1, 1)


def test_reservation_equals_trying_every_size(spark):
    rng = random.Random(1)
    rows = []
    for account in range(12):
        for _ in range(40):
            at = T0 - dt.timedelta(days=rng.randint(1, 500), hours=3)
            rows.append((len(rows), at, f"a{account}", "HOT", rng.choice(["LRS", "GRS", "ODD"]), rng.choice(["write", "write", "delete", "restore"]), rng.randint(1, 30)))
    prices = [("HOT", "LRS", "storage", Decimal("0.5")), ("HOT", "LRS", "reservation", Decimal("0.3")), ("HOT", "GRS", "storage", Decimal("0.5")),
              ("HOT", "GRS", "reservation", Decimal("0.25")), ("HOT", "ODD", "storage", Decimal("0.5"))]
    volumes = backup.daily_volumes(spark.createDataFrame(rows, schema_of("storage_ledger")), "2025-01-01").checkpoint()
    found = backup.reservation_plan(volumes, spark.createDataFrame(prices, schema_of("storage_prices")), block=10).collect()
    price = {(r, c): p for _, r, c, p in prices}
    years = {}
    for r in volumes.where("redundancy <> 'ODD'").collect():
        years.setdefault((r.account, r.redundancy, r.day.year), []).append(max(r.stored_gb, 0))
    assert len(found) == len(years) and len({r.reserved_gb for r in found}) > 3
    for r in found:
        days = years[r.account, r.redundancy, r.year]
        cost = lambda size: len(days) * size * price[r.redundancy, "reservation"] + sum(max(v - size, 0) for v in days) * price[r.redundancy, "storage"]
        best = min(range(0, 2_000, 10), key=lambda size: (cost(size), size))
        assert (r.reserved_gb, r.cost, r.on_demand_cost) == (best, cost(best), cost(0))


def _objects():
    rng = random.Random(2)
    classes = ["STANDARD", "MULTI_REGIONAL", "NEARLINE", "COLDLINE", None]
    rows = []
    for i in range(300):
        created = dt.datetime(2025, 4, 11) - dt.timedelta(days=rng.choice([rng.randint(-3, 120), rng.randint(0, 2000)]), hours=rng.randint(0, 23))
        rows.append((f"b{i % 2}", f"n{i}", i, 1, rng.randint(1, 99), rng.choice(classes), created, None, rng.random() < .7, rng.random() < .1, rng.choice([False, None])))
    return rows + rows[:9]


def _simulated(rows, rules, months):
    """Daily runs, one after the other."""
    left, day, end = Counter(), dt.datetime(2025, 4, 11), max(months)
    sizes = Counter()
    alive = {r[:3]: [r[5], r] for r in rows if r[6] < day}
    while day <= end:
        for key, (storage_class, r) in list(alive.items()):
            fits = [x for x in rules if (day - r[6]).days >= x.age and x.live in (None, r[8]) and (x.classes is None or storage_class in x.classes)]
            if any(x.target is None for x in fits) and not (r[9] or r[10]):
                del alive[key]
            else:
                alive[key][0] = next((x.target for x in fits if x.target), storage_class)
        if day in months:
            for storage_class, r in alive.values():
                left[r[0], day.date(), storage_class] += 1
                sizes[r[0], day.date(), storage_class] += r[4]
        day += dt.timedelta(days=1)
    return {k: (n, sizes[k]) for k, n in left.items()}


def test_projection_equals_daily_runs(spark):
    rule = lifecycle.LifecycleRule
    policies = lifecycle.POLICIES | {"made-up": (rule(20, classes=("COLDLINE",), target="ARCHIVE"), rule(5, classes=("STANDARD",), target="NEARLINE"),
                                                 rule(5, live=True, classes=("NEARLINE",), target="COLDLINE"), rule(40, classes=("ARCHIVE",)))}
    rows = _objects()
    months = [dt.datetime(2025, m, 1) for m in range(5, 13)]
    found = {}
    for r in lifecycle.lifecycle_projection(spark.createDataFrame(rows, schema_of("bucket_objects")), months=8, policies=policies).collect():
        found.setdefault(r.policy, {})[r.bucket, r.month, r.storage_class] = (r.objects, r.bytes)
    for name, rules in policies.items():
        assert found[name] == _simulated(rows, rules, months), name


def test_rules_of_one_run_and_circles(spark):
    rule = lifecycle.LifecycleRule
    objects = spark.createDataFrame(_objects(), schema_of("bucket_objects"))
    rules = (rule(100, classes=("STANDARD",), target="COLDLINE"), rule(50, classes=("STANDARD",), target="NEARLINE"), rule(1000))
    for r in lifecycle.lifecycle_actions(objects, rules=rules).collect():
        assert (r.action, r.target_class) == (("Delete", None) if r.age_days >= 1000 and r.action == "Delete" else
                                              ("SetStorageClass", "COLDLINE" if r.age_days >= 100 else "NEARLINE"))
    with pytest.raises(ValueError, match="circle"):
        lifecycle.lifecycle_projection(objects, policies={"x": (rule(1, classes=("A",), target="B"), rule(2, classes=("B",), target="A"))})


def test_incidents_end_at_gaps_and_need_their_duration(spark):
    minutes = {"a": [60] * 6 + [50] + [70] * 5, "b": [51, 52, None, 53, 54, 55, 56, 57, 90, 50.0001]}
    samples = [(g, "r", T0 + dt.timedelta(minutes=i, seconds=s), "cpu_utilization", Decimal(str(v))) for g, values in minutes.items()
               for i, v in enumerate(values) if v is not None for s in (1, 31)]
    samples += [("a", None, T0 + dt.timedelta(minutes=i), "cpu_utilization", None) for i in range(20)]
    samples += [("q", None, T0 + dt.timedelta(minutes=i), "num_undelivered_messages", Decimal(481)) for i in range(6)]
    entry = lambda i, hour, method, status, first: (f"i{i}", T0 + dt.timedelta(hours=hour), T0, "log", "NOTICE", ("gce_instance", {}),
                                                    ("svc", method, "p", "r", status), ("o", "p", first, False), None)
    insert = "v1.compute.instances.insert"
    logs = [entry(i, i // 3, insert, 0, True) for i in range(6)] + [entry(9, 4, insert, 5, True), entry(9, 4, insert, 5, True), entry(10, 30, "x", 5, False)]
    logs += [entry(20 + i, 50, "x", 7, None) for i in range(3)]
    tables = {"metric_samples": spark.createDataFrame(samples, schema_of("metric_samples")), "log_entries": spark.createDataFrame(logs, schema_of("log_entries"))}
    own = AlertPolicy("busy_hours", "log_entries", "severity = 'NOTICE'", "count(*)", 1, "1 hour", "1 hour", series="resource.type")
    found = incidents.metric_incidents(tables, (*incidents.DEFAULT_POLICIES, own)).collect()
    at = lambda **k: T0 + dt.timedelta(**k)
    assert sorted(map(tuple, found), key=str) == sorted([
        ("cpu_high", "a", "r", at(), at(minutes=6), 6, 60.0), ("cpu_high", "b", "r", at(minutes=3), at(minutes=10), 7, 90.0),
        ("backlog_high", "q", None, at(), at(minutes=6), 6, 481.0), ("vm_created", "all", None, at(), at(hours=2), 2, 3.0),
        ("failed_calls", "svc", None, at(days=2), at(days=3), 1, 3.0), ("busy_hours", "gce_instance", None, at(), at(hours=2), 2, 3.0)],
        key=str)


def test_days_of_many_accounts_are_never_sorted_together(spark, capsys):
    rows = [(i, dt.datetime(2020, 1, 1 + i % 5, tzinfo=dt.timezone.utc), f"made-up-{i % 3}", "HOT", "LRS", "write", 1) for i in range(30)]
    ledger = spark.createDataFrame(rows, "entry_id long, posted_at timestamp, account string, tier string, redundancy string, movement string, gb long")
    backup.daily_volumes(ledger, "2025-01-01").explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate") < plan.index("Sort")  # the plan is printed from its last step to its first


def test_days_of_equal_volume_are_counted_before_they_are_collected(spark, capsys):
    volumes = spark.range(400).selectExpr("'made-up' AS account", "'HOT' AS tier", "'LRS' AS redundancy", "date_add(DATE'2024-01-01', CAST(id % 366 AS INT)) AS day", "7L AS stored_gb")
    prices = spark.createDataFrame([("HOT", "LRS", c, Decimal("0.5")) for c in ("storage", "reservation")], schema_of("storage_prices"))
    backup.reservation_plan(volumes, prices).explain()
    plan = capsys.readouterr().out
    assert plan.index("collect_list") < plan.rindex("count(1)")  # the plan is printed from its last step to its first
