"""Tables that follow the feed equal their batch counterparts, however often and in whatever pulls it is read."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import daily
from fleetlens.operators import telemetry as tm
from fleetlens.plans.telemetry import expire_rows
from fleetlens.sources import archive
from fleetlens.sources.tables import load
from tests.helpers import rows_equal
from tests.test_streaming import stage


@pytest.fixture(scope="module")
def feed_parts(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return stage(load(spark, small_dir, "messages"), "delivered_at", f"{root}/staged")


def _status(readings):
    """The newest reading per device in plain Python."""
    newest, counts = {}, {}
    for r in readings.collect():
        counts[r.deviceid] = counts.get(r.deviceid, 0) + 1
        if r.deviceid not in newest or (r.ts_epoch, r.msg_id) > newest[r.deviceid][:2]:
            newest[r.deviceid] = (r.ts_epoch, r.msg_id, r.I, r.U, r.Tm)
    return sorted((d, counts[d], n[0], *n[2:]) for d, n in newest.items())


def test_daily_runs_correct_earlier_windows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = load(spark, small_dir, "messages")
    # Made-up late deliveries: more readings of known minutes, one to five days after the first.
    late = messages.limit(60).withColumns({"msg_id": F.concat(F.lit("late-"), "msg_id"), "delivered_at": F.timestamp_micros(
        F.unix_micros("delivered_at") + (F.pmod(F.xxhash64("msg_id"), F.lit(5)) + 1) * 86_400_000_000)})
    messages = messages.unionByName(late).checkpoint()
    dates = sorted(r[0] for r in messages.select(F.to_date("delivered_at")).distinct().collect())
    daily.run_days(spark, messages, root, dates[:3])
    runs = daily.run_days(spark, messages, root)
    before = sorted(map(tuple, runs.collect()))
    assert [r[0] for r in before] == dates
    averages = tm.window_averages(tm.parse_readings(messages))
    rows_equal(daily.daily_averages(spark, root).toPandas(), averages.toPandas())
    assert all(received == valid + rejected for _, received, valid, rejected, *_ in before)
    assert sum(r[4] for r in before) == averages.count() and sum(r[5] for r in before) > 0
    assert spark.read.parquet(f"{root}/quarantine").count() == tm.reject_messages(messages).count()
    for again in (None, dates[2:5]):
        assert sorted(map(tuple, daily.run_days(spark, messages, root, again).collect())) == before
    rows_equal(daily.daily_averages(spark, root).toPandas(), averages.toPandas())


@pytest.mark.parametrize("prefix", ["engine", "a=b 1%:"])
def test_archive_on_a_mounted_folder_is_laid_out_as_on_any_other(spark, tmp_path, prefix):
    rows = spark.range(3_000).select(
        F.lit("2025-01-01").cast("date").alias("event_date"), F.concat(F.lit(prefix), F.lit("-202501010000-20250101"), F.lpad(F.col("id") % 7, 4, "0"),
                                                                       F.lit(".json")).alias("label"),
        F.concat(F.lit('{"deviceid": "é'), "id", F.lit('"}')).alias("record"))
    found = []
    for n, path in enumerate([f"file:{tmp_path}/tasks", f"{tmp_path}/writer", f"file:{tmp_path}/spread"]):
        for _ in range(2):  # a second run adds its records
            archive.write_archive(rows, path, spread=3 if n == 2 else 1)
        found.append((sorted(p.name for p in (tmp_path / path.rsplit("/")[-1]).glob("*/*") if p.is_dir()),
                      sorted(map(tuple, archive.read_archive_records(spark, path).collect()))))
    assert found[0] == found[1] == found[2] and len(found[0][1]) == 6_000
    assert len(list((tmp_path / "tasks").glob("*/*/*"))) == 14  # one file per window and run, and nothing beside them


def test_archive_is_read_in_whole_files(spark, tmp_path):
    records = ['{"deviceid": "é", "timestamp": 1735689600.5, "I": 1, "more": [2]}', '{"deviceid":"b","timestamp":1735689601,"Tm":null}']
    rows = spark.createDataFrame([(r,) for r in records], "record STRING").select(
        F.lit("2025-01-01").cast("date").alias("event_date"), F.lit("engine-202501010000-202501010001.json").alias("label"), "record")
    archive.write_archive(rows, f"file:{tmp_path}/archive")
    table = archive.scan_archive(spark, f"file:{tmp_path}/archive")
    at = dt.datetime(2025, 1, 1)
    assert sorted(map(tuple, table.withColumn("timestamp", F.date_format("timestamp", "HH:mm:ss.S")).collect())) == [
        ("00:00:00.5", "é", 1.0, None, None), ("00:00:01.0", "b", None, None, None)]
    assert archive.read_archive_records(spark, f"file:{tmp_path}/archive").where(F.col("window_start") == F.lit(at.isoformat())).count() == 2
    assert "binaryfile" in table._jdf.queryExecution().toString().lower()  # line readers take most of their time to open a file


def test_retention_tiers_decode_the_feed_once(spark, small_dir, monkeypatch):
    decoded, classify = [], tm.classify_messages
    monkeypatch.setattr(tm, "classify_messages", lambda messages: decoded.append(1) or classify(messages))
    found = expire_rows(spark, small_dir).groupBy("tier").agg(F.sum(F.col("kept") + F.col("expired"))).collect()
    readings = tm.parse_readings(load(spark, small_dir, "messages"))
    assert dict(map(tuple, found)) == {"raw": readings.count(), "archive": readings.count(), "averages": tm.window_averages(readings).count()}
    assert len(decoded) == 2  # once for the tiers, once for the comparison
