"""Log jobs over ``log_entries`` (and the role table for rule flattening)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import logs as lg
from fleetlens.operators.json_fields import flat_values, json_objects
from fleetlens.schemas import schema_of
from fleetlens.session import work_path
from fleetlens.sources.tables import load, stream_path

# Default filter: audit activity of compute instances in the production project.
DEFAULT_EQUALS = (("resource.type", "gce_instance"),
                  ("log_name", "projects/iot-prod-7731/logs/cloudaudit.googleapis.com%2Factivity"))

ROUTED_SCHEMA = "sink STRING, log_id STRING, date DATE, hour_of_day INT, hour TIMESTAMP, " + schema_of("log_entries")
# JSON text has milliseconds unless told otherwise.
EXPORT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "log_entries")


def filter_logs(spark: SparkSession, data_dir: str, equals: Sequence[tuple[str, str]] = DEFAULT_EQUALS,
                contains: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Entries passing equality and case-insensitive substring tests on nested fields."""
    out = lg.filter_logs(_logs(spark, data_dir), equals, contains)
    return out.select("insert_id", "ts", "log_name", F.col("resource.type").alias("resource_type"),
                      F.col("proto_payload.method_name").alias("method_name"))


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export entries to each matching sink as JSON, by sink, log id, date and hour; read back."""
    path = work_path(spark, "log-export")
    export_logs(_logs(spark, data_dir), path)
    return read_exported_logs(spark, path).select("sink", "log_id", "hour", "insert_id", "ts")


def export_logs(logs: DataFrame, path: str, writers_per_hour: int = 4) -> None:
    """Write whole entries as JSON lines; a busy hour of one log is shared by several tasks."""
    layout = ("sink", "log_id", "date", "hour_of_day")
    (lg.routed_rows(logs).repartition(*layout, F.pmod(F.xxhash64("insert_id"), F.lit(writers_per_hour)))
     .write.mode("append").partitionBy(*layout).options(**EXPORT_OPTIONS).json(path))


def read_exported_logs(spark: SparkSession, path: str) -> DataFrame:
    """Exported entries with the sink, log id, date and hour of their folder."""
    return spark.read.schema(ROUTED_SCHEMA).options(**EXPORT_OPTIONS).json(path)


def resource_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export whole audit entries and rebuild from the files who changed each machine and bucket, in order."""
    path = work_path(spark, "audit-export")
    export_logs(_logs(spark, data_dir), path)
    return lg.resource_changes(read_exported_logs(spark, path))


def log_value_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device temperature series parsed from the pipeline's logged minute averages."""
    return lg.log_value_metric(_logs(spark, data_dir))


def log_count_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines created per hour, zone and project, from first entries of insert operations."""
    return lg.log_count_metric(_logs(spark, data_dir))


def ingest_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream container stdout entries into a searchable table and return the table."""
    from fleetlens.streaming.logs import ingest_container_logs as run

    root = work_path(spark, "container-logs")
    return run(spark, stream_path(data_dir, "log_entries"), f"{root}/table", f"{root}/checkpoint")


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns out of JSON log lines, with base64 decoding."""
    return lg.extract_fields(_logs(spark, data_dir))


def flatten_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every value inside JSON log lines to a table that can be searched by path, and return it."""
    lines = lg.dedup_entries(_logs(spark, data_dir).select("insert_id", "ts", "text_payload"))
    path = work_path(spark, "json-values")
    flat_values(json_objects(lines, "text_payload", F.col("insert_id"), F.col("ts"))).write.parquet(path)
    return spark.read.parquet(path)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role rules unnested to one row per api group, resource and verb."""
    return lg.flatten_records(load(spark, data_dir, "k8s_roles"))


def operation_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration of each multi-entry operation, from its first to its last entry."""
    return lg.operation_durations(_logs(spark, data_dir))


def principal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls and failures per principal and service."""
    return lg.principal_activity(_logs(spark, data_dir))


def container_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly error lines per container namespace and pod."""
    return lg.container_error_summary(_logs(spark, data_dir))


# ---- reference SQL (DuckDB) over ``log_entries`` -------------------------------------------

COMPUTE_ACTIVITY_SQL = """
SELECT insert_id, ts AT TIME ZONE 'UTC' AS ts, log_name, resource.type AS resource_type,
       proto_payload.method_name AS method_name
FROM log_entries
WHERE resource.type = 'gce_instance' AND log_name = 'projects/iot-prod-7731/logs/cloudaudit.googleapis.com%2Factivity'
"""

CREATED_MACHINES_PER_HOUR_SQL = """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS window_start,
       resource.labels['zone'] AS zone, resource.labels['project_id'] AS project_id,
       count(DISTINCT insert_id) AS count
FROM log_entries
WHERE resource.type = 'gce_instance' AND lower(proto_payload.method_name) LIKE '%compute.instances.insert%'
  AND operation.first
GROUP BY 1, 2, 3
"""

PRINCIPAL_DAILY_CALLS_SQL = """
WITH e AS (SELECT DISTINCT ON (insert_id) * FROM log_entries WHERE proto_payload IS NOT NULL)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, proto_payload.principal AS principal,
       proto_payload.service_name AS service_name, count(*) AS calls,
       count(*) FILTER (WHERE proto_payload.status_code IS NOT NULL AND proto_payload.status_code <> 0) AS failures,
       count(DISTINCT proto_payload.method_name) AS methods
FROM e GROUP BY 1, 2, 3
"""

CONTAINER_ERRORS_PER_HOUR_SQL = """
WITH e AS (SELECT DISTINCT ON (insert_id) * FROM log_entries WHERE resource.type = 'k8s_container')
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour,
       resource.labels['namespace_name'] AS namespace, resource.labels['pod_name'] AS pod, count(*) AS lines,
       count(*) FILTER (WHERE upper(severity) = 'ERROR' OR starts_with(text_payload, 'panic:')) AS errors
FROM e GROUP BY 1, 2, 3
"""

OPERATION_SPANS_SQL = """
WITH e AS (SELECT DISTINCT ON (insert_id) * FROM log_entries WHERE operation.id IS NOT NULL),
g AS (
  SELECT operation.id AS operation_id, arg_min_null(proto_payload.method_name, (ts, insert_id)) AS method_name,
         min(ts) FILTER (WHERE operation.first) AS started_at, max(ts) FILTER (WHERE operation.last) AS ended_at,
         count(*) AS entries
  FROM e GROUP BY 1
)
SELECT operation_id, method_name, started_at AT TIME ZONE 'UTC' AS started_at, ended_at AT TIME ZONE 'UTC' AS ended_at,
       entries, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM g
"""
