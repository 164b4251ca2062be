"""Streaming jobs run over the standard tables read as streams, until the input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import work_path
from fleetlens.sources.tables import stream_path
from fleetlens.streaming import live
from fleetlens.streaming import telemetry as stl


def read_messages(spark: SparkSession, data_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """Land the message feed unchanged through a checkpointed stream and read it back."""
    root = work_path(spark, "feed")
    return stl.land_messages(spark, stream_path(data_dir, "messages"), f"{root}/table", f"{root}/checkpoint",
                             max_per_trigger).select("msg_id", "device_attr", "delivered_at", "payload")


def telemetry_ingest(spark: SparkSession, data_dir: str, lateness: str = "1 day") -> DataFrame:
    """Run the whole streaming ingest (raw, quarantine, averages, archive); return the raw table.

    Readings count towards their minute up to ``lateness`` after newer ones have arrived.
    """
    root = work_path(spark, "ingest")
    paths = stl.ingest(spark, stream_path(data_dir, "messages"), root, lateness=lateness)
    return spark.read.parquet(paths["raw"]).select("timestamp", "deviceid", "I", "U", "Tm", "event_date")


def stream_window_averages(spark: SparkSession, data_dir: str, lateness: str = "0 seconds") -> DataFrame:
    """Minute averages of the live feed, each closed window emitted once; returns the table."""
    root = work_path(spark, "ingest")
    paths = stl.ingest(spark, stream_path(data_dir, "messages"), root, lateness=lateness, branches=("averages",))
    return spark.read.parquet(paths["averages"]).select(*stl.AVERAGE_COLUMNS)


def live_device_status(spark: SparkSession, data_dir: str, lateness: str = "365 days") -> DataFrame:
    """The newest reading of every device, kept up to date from the feed; repeated deliveries count once."""
    root = work_path(spark, "status")
    return live.follow_devices(spark, stream_path(data_dir, "messages"), f"{root}/table", f"{root}/checkpoint", lateness)
