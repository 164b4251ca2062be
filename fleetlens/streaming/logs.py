"""Continuous log jobs: the container log table and log-count alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.logs import CREATED_MACHINES, container_lines
from fleetlens.schemas import schema_of
from fleetlens.streaming.runner import read_stream, run_until_caught_up


def ingest_container_logs(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append container stdout lines from a log-entry feed to a searchable Parquet table.

    Progress lives in ``checkpoint``; rerunning after a stop resumes after the last committed
    batch, and the file sink's log keeps every row exactly once. Returns the table.
    """
    logs = read_stream(spark, source, schema_of("log_entries"), max_files_per_trigger=max_files_per_trigger)
    rows = container_lines(logs)
    writer = (rows.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run_until_caught_up(writer)
    return spark.read.parquet(table)


def metric_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str, threshold: int = 2,
                  size: str = "1 hour", lateness: str = "1 day", max_files_per_trigger: int | None = None,
                  where: str = CREATED_MACHINES) -> DataFrame:
    """Alert once per window in which more than ``threshold`` entries meet ``where``, a SQL condition.

    Repeated entries are dropped within the watermark, then counted per event-time window;
    in append mode each window is emitted once, with its final count, after the watermark
    passes it, so no window alerts twice - across restarts too, since the file sink commits
    with the checkpoint.
    """
    logs = read_stream(spark, source, schema_of("log_entries"), max_files_per_trigger=max_files_per_trigger)
    rows = logs.where(F.expr(where)).withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["insert_id"])
    counts = rows.groupBy(F.window("ts", size).alias("w")).agg(F.count(F.lit(1)).alias("count"))
    alerts = counts.where(F.col("count") > threshold).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    run_until_caught_up(alerts.writeStream.format("parquet").option("path", sink)
                        .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(sink)
