"""Cases at the edge of a job's rules. All rows are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.operators import backup, capacity, network, telemetry
from fleetlens.plans import logs, telemetry as telemetry_jobs
from fleetlens.schemas import schema_of

GOOD = '{"deviceid": "d", "timestamp": 1735689600.5, "I": 1, "U": 2, "Tm": 3}'


def _messages(spark, payloads):
    rows = [(str(i), None, p) for i, p in enumerate(payloads)]
    return (spark.createDataFrame(rows, "msg_id string, device_attr string, payload string")
            .select("msg_id", "device_attr", F.to_timestamp(F.lit("2025-01-01 00:00:01")).alias("delivered_at"), "payload"))


def test_text_after_the_object_is_malformed(spark):
    bad = [GOOD + " junk", GOOD + GOOD, GOOD + ",1", GOOD + "]", "[" + GOOD + "]", "", "1"]
    found = telemetry.reject_messages(_messages(spark, [GOOD, f" {GOOD}\n", *bad])).collect()
    assert sorted(r.msg_id for r in found) == [str(i + 2) for i in range(len(bad))]
    assert {r.reason for r in found} == {"malformed"}


def test_clean_feed_has_no_rejects(spark, tmp_path):
    _messages(spark, [GOOD]).write.parquet(str(tmp_path / "messages.parquet"))
    assert telemetry_jobs.reject_messages(spark, str(tmp_path)).count() == 0


def test_capacity_of_means_that_sum_to_the_target(spark):
    rows = [("g", f"r{r}", Decimal(v)) for r in range(3) for v in (26, 27, 27)]
    samples = (spark.createDataFrame(rows, "group_id string, replica string, value decimal(18,4)")
               .select("group_id", "replica", F.timestamp_seconds(F.monotonically_increasing_id() % 50).alias("ts"), F.lit("cpu_utilization").alias("metric"), "value"))
    assert [r.needed for r in capacity.capacity_from_utilization(samples.coalesce(1)).collect()] == [1]


def test_exported_entries_equal_their_source(spark, tmp_path):
    source = spark.createDataFrame([("a", 1735689600123456, "projects/p/logs/cloudaudit.googleapis.com%2Factivity")], "insert_id string, t long, log_name string").select(
        "insert_id", F.timestamp_micros("t").alias("ts"), F.timestamp_micros("t").alias("receive_ts"), "log_name", F.lit("NOTICE").alias("severity"),
        F.struct(F.lit("gce_instance").alias("type"), F.create_map(F.lit("zone"), F.lit("z")).alias("labels")).alias("resource"),
        F.struct(*[F.lit(x).alias(x) for x in ("service_name", "method_name", "principal", "resource_name")], F.lit(0).alias("status_code")).alias("proto_payload"),
        F.struct(F.lit("o").alias("id"), F.lit("p").alias("producer"), F.lit(True).alias("first"), F.lit(False).alias("last")).alias("operation"),
        F.lit("line 1\nline 2").alias("text_payload"))
    logs.export_logs(source, str(tmp_path / "export"))
    back = logs.read_exported_logs(spark, str(tmp_path / "export"))
    assert back.select(*source.columns).collect() == source.collect()
    assert [(r.sink, r.log_id) for r in back.collect()] == [("compute_admin_activity", "cloudaudit.googleapis.com/activity")]


def test_equal_address_in_a_peered_network_is_reached(spark):
    at = datetime.datetime(2025, 1, 1)
    flows = spark.createDataFrame(
        [(i, at, net, way, src, dst, "tcp", 22, None, [], [], 1)
         for i, (net, way, src, dst) in enumerate([("a", "EGRESS", "10.0.0.9", "10.0.0.1"), ("a", "INGRESS", "10.0.0.9", "10.0.0.1"), ("b", "INGRESS", "10.0.0.1", "10.0.0.1")])],
        schema_of("net_flows"))
    rules = spark.createDataFrame([(f"r-{n}", n, "INGRESS", 1, "allow", "tcp", 22, 22, [r], None, None, False) for n, r in (("a", "0.0.0.0/0"), ("b", "10.0.0.1/32"))],
                                  schema_of("fw_rules"))
    subnets = spark.createDataFrame([("a", "s", "r", "10.0.0.0/24", ["b"]), ("b", "s", "r", "10.0.0.0/24", ["a"])], schema_of("vpc_subnets"))
    found = network.network_reachability(spark, flows, rules, subnets, ["10.0.0.9"]).collect()
    assert {(r.target_network, r.target_ip, r.hops) for r in found} == {("a", "10.0.0.1", 1), ("b", "10.0.0.1", 2)}


def test_storage_cost_by_hand(spark):
    ledger = spark.sql("""select * from values
        (1L, timestamp'2025-01-30 08:00:00', 'x', 'HOT', 'LRS', 'write', 10L), (1L, timestamp'2025-01-30 08:00:00', 'x', 'HOT', 'LRS', 'write', 10L),
        (2L, timestamp'2025-02-01 08:00:00', 'x', 'HOT', 'LRS', 'delete', 4L), (3L, timestamp'2025-02-01 09:00:00', 'x', 'HOT', 'LRS', 'restore', 5L),
        (4L, timestamp'2025-02-01 09:00:00', 'y', 'ODD', 'LRS', 'write', 5L), (5L, timestamp'2025-02-03 00:00:00', 'x', 'HOT', 'LRS', 'write', 9L)
        as t(entry_id, posted_at, account, tier, redundancy, movement, gb)""")
    prices = spark.createDataFrame([("HOT", "LRS", "storage", Decimal("0.5")), ("HOT", "LRS", "egress", Decimal("2"))], "tier string, redundancy string, charge string, price decimal(10,6)")
    volumes = backup.daily_volumes(ledger, "2025-02-03")
    rows = {(r.account, str(r.month), r.charge): (r.quantity, r.cost) for r in backup.storage_cost(volumes, prices).collect()}
    jan, feb = "2025-01-01", "2025-02-01"
    assert rows == {("x", jan, "storage"): (20, 10), ("x", feb, "storage"): (12, 6), ("x", jan, "replication"): (10, None), ("x", feb, "egress"): (5, 10),
                    ("x", feb, "retrieval"): (5, None), ("y", feb, "storage"): (10, None), ("y", feb, "replication"): (5, None)}
