"""The device feed in daily batch runs: raw readings, quarantine, minute averages and a record of finished runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import telemetry as tm
from fleetlens.sources.sinks import overwrite_partitions
from fleetlens.sources.tables import read_written

RUNS_DDL = ("received BIGINT, valid BIGINT, rejected BIGINT, new_windows BIGINT, updated_windows BIGINT, first_event_date DATE, "
            "run_date DATE")
RAW_DDL = ("msg_id STRING, delivered_at TIMESTAMP, deviceid STRING, ts_epoch DOUBLE, event_time TIMESTAMP, I DOUBLE, U DOUBLE, "
           "Tm DOUBLE, reason STRING, event_date DATE, run_date DATE, recovered BOOLEAN")
QUARANTINE_DDL = "msg_id STRING, device_attr STRING, delivered_at TIMESTAMP, payload STRING, reason STRING, run_date DATE"
PARTITIONS = ("event_date", "run_date", "recovered")
RUN_COLUMNS = ("run_date", "received", "valid", "rejected", "new_windows", "updated_windows", "first_event_date")


def _readings(rows: DataFrame, recovered: bool) -> DataFrame:
    return rows.select(*tm.READING_COLUMNS, "reason", F.to_date("event_time").alias("event_date"), "run_date", F.lit(recovered).alias("recovered"))


def _write_windows(spark: SparkSession, root: str, chosen: Column) -> None:
    """Minute averages of the chosen rows of the raw table, one row per run and minute."""
    raw = spark.read.schema(RAW_DDL).parquet(f"{root}/raw").where(chosen)
    sums = tm.window_averages(raw, ("deviceid", "run_date", "recovered")).withColumn("event_date", F.to_date("window_start"))
    overwrite_partitions(sums, f"{root}/windows", PARTITIONS)


def run_days(spark: SparkSession, messages: DataFrame, root: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Process the messages delivered on the given UTC dates, and return the record of all runs.

    Without ``days``, every date that has messages and no finished run is processed. Tables under ``root``:
    ``raw`` (valid readings), ``quarantine`` (rejects with their reason), ``windows`` (minute averages with
    their sums and counts, one row per run that has readings in a minute) and ``runs``. Each run replaces
    only its own partitions, so several dates go through Spark together and a repeated run changes nothing.
    The record counts windows as new in the first run that has readings of them, as updated in later ones.
    """
    day = F.to_date("delivered_at").alias("run_date")
    finished = read_written(spark, f"{root}/runs", RUNS_DDL)
    found = messages.select(day).distinct()
    wanted = found.where(F.col("run_date").isin(list(days))) if days is not None else found.join(finished, "run_date", "left_anti")
    dates = sorted(r.run_date for r in wanted.collect())  # one row per day
    if not dates:
        return finished.select(*RUN_COLUMNS)
    until = F.lit(dates[-1] + dt.timedelta(days=1)).cast("timestamp")
    chosen = F.col("run_date").isin(dates)
    part = (messages.where((F.col("delivered_at") >= F.lit(dates[0]).cast("timestamp")) & (F.col("delivered_at") < until))
            .withColumn("run_date", F.to_date("delivered_at")).where(chosen))
    classified = tm.classify_messages(part)

    valid = _readings(classified.where(F.col("reason").isNull()), recovered=False)
    overwrite_partitions(valid, f"{root}/raw", PARTITIONS)
    rejects = classified.where(F.col("reason").isNotNull()).select("msg_id", "device_attr", "delivered_at", "payload", "reason", "run_date")
    overwrite_partitions(rejects, f"{root}/quarantine", ("run_date",))
    _write_windows(spark, root, chosen & ~F.col("recovered"))

    windows = spark.read.parquet(f"{root}/windows").where("not recovered")
    touched = windows.where(chosen).select("event_date").distinct()
    first = F.min("run_date").over(Window.partitionBy("deviceid", "window_start"))
    new = F.col("run_date") == F.col("first_run")
    counted = (windows.join(touched, "event_date", "left_semi").withColumn("first_run", first).where(chosen).groupBy("run_date")
               .agg(F.sum("readings").alias("valid"), F.count_if(new).alias("new_windows"), F.count_if(~new).alias("updated_windows"),
                    F.min("event_date").alias("first_event_date")))
    none = {c: 0 for c in ("valid", "new_windows", "updated_windows")}
    runs = (part.groupBy("run_date").agg(F.count("*").alias("received")).join(counted, "run_date", "left").fillna(none)
            .withColumn("rejected", F.col("received") - F.col("valid")))
    overwrite_partitions(runs.select(*RUN_COLUMNS), f"{root}/runs", ("run_date",))
    return spark.read.schema(RUNS_DDL).parquet(f"{root}/runs").select(*RUN_COLUMNS)


def recover_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Move messages whose faults can be mended from the quarantine to the raw table; return all recovered readings.

    They go to partitions of their own, by the run that rejected them, and only then leave the quarantine.
    If this stops half-way, the next call writes the same partitions again, so no reading comes in twice.
    """
    mended = tm.repair_messages(spark.read.schema(QUARANTINE_DDL).parquet(f"{root}/quarantine")).checkpoint()
    runs = [r.run_date for r in mended.where("repaired").select("run_date").distinct().collect()]  # one row per day
    if runs:
        chosen = F.col("run_date").isin(runs)
        overwrite_partitions(_readings(mended.where("repaired"), recovered=True), f"{root}/raw", PARTITIONS)
        _write_windows(spark, root, chosen & F.col("recovered"))
        rest = mended.where(chosen & ~F.col("repaired")).select("msg_id", "device_attr", "delivered_at", "payload", "reason", "run_date")
        overwrite_partitions(rest, f"{root}/quarantine", ("run_date",))
        for run in set(runs) - {r.run_date for r in rest.select("run_date").distinct().collect()}:
            rest.drop("run_date").limit(0).coalesce(1).write.mode("overwrite").parquet(f"{root}/quarantine/run_date={run}")
    return spark.read.schema(RAW_DDL).parquet(f"{root}/raw").where("recovered").select(*tm.READING_COLUMNS, "reason")


def daily_averages(spark: SparkSession, root: str) -> DataFrame:
    """Minute averages over the readings of all runs so far."""
    return tm.merged_windows(spark.read.parquet(f"{root}/windows"))
