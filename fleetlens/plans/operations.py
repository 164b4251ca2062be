"""Mesh, capacity and health jobs over ``mesh_requests``, ``metric_samples`` and ``health_probes``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import capacity as cp
from fleetlens.operators import health as hl
from fleetlens.operators import mesh as ms
from fleetlens.operators.autoscaling import DEFAULT_POLICIES as SCALING_POLICIES
from fleetlens.operators.autoscaling import ScalingPolicy
from fleetlens.operators.autoscaling import compare_autoscaling as replay_policies
from fleetlens.operators.incidents import DEFAULT_POLICIES, AlertPolicy
from fleetlens.operators.incidents import metric_incidents as find_incidents
from fleetlens.operators.load_forecast import forecast_load as predict_load
from fleetlens.operators.outages import outage_context as surroundings
from fleetlens.sources.tables import load


def metric_incidents(spark: SparkSession, data_dir: str, policies: Sequence[AlertPolicy] = DEFAULT_POLICIES) -> DataFrame:
    """Every incident of the configured alert policies, over log entries and monitoring samples."""
    tables = {name: load(spark, data_dir, name) for name in {p.table for p in policies}}
    return find_incidents(tables, policies)


def classify_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backend and rewritten path of every logged request."""
    return ms.classify_routes(load(spark, data_dir, "mesh_requests"))


def weighted_split(spark: SparkSession, data_dir: str, weights: tuple[tuple[str, float], ...] = (("v1", 50), ("v3", 50))
                   ) -> DataFrame:
    """Stable traffic variant per user."""
    return ms.weighted_split(load(spark, data_dir, "mesh_requests"), weights)


def canary_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily version shares per destination."""
    return ms.canary_traffic_share(load(spark, data_dir, "mesh_requests"))


def audit_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests over the mesh rate-limit quota."""
    return ms.audit_quota(load(spark, data_dir, "mesh_requests"))


def route_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily latency percentiles per destination and version."""
    return ms.route_latency_quantiles(load(spark, data_dir, "mesh_requests"))


def capacity_from_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker instances needed per minute from backlog or publish rate."""
    return cp.capacity_from_backlog(load(spark, data_dir, "metric_samples"))


def capacity_from_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicas needed per minute for the CPU target."""
    return cp.capacity_from_utilization(load(spark, data_dir, "metric_samples"))


def stabilize_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica recommendations held for five minutes."""
    return cp.stabilize_capacity(cp.capacity_from_utilization(load(spark, data_dir, "metric_samples")))


def forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected publish rate of each worker group in its next hour, and the instances it needs."""
    return predict_load(load(spark, data_dir, "metric_samples"))


def machine_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute averages per replica and metric."""
    return cp.machine_metric_windows(load(spark, data_dir, "metric_samples"))


def health_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health state changes per target."""
    return hl.health_transitions(load(spark, data_dir, "health_probes"))


def unhealthy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy periods per target with durations."""
    return hl.unhealthy_periods(load(spark, data_dir, "health_probes"))


def outage_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was changed before each outage, what else was down, and which errors followed."""
    return surroundings(load(spark, data_dir, "health_probes"), load(spark, data_dir, "log_entries"))


def compare_autoscaling(spark: SparkSession, data_dir: str, policies: Sequence[ScalingPolicy] = SCALING_POLICIES) -> DataFrame:
    """Waiting messages and machine time of each worker group under each scaling policy."""
    return replay_policies(load(spark, data_dir, "metric_samples"), policies)


def backend_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily probe pass rate per backend."""
    return hl.backend_availability(load(spark, data_dir, "health_probes"))


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

VERSION_SHARE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM mesh_requests),
g AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, destination, coalesce(version, 'unknown') AS version,
         count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
  FROM r GROUP BY 1, 2, 3
)
SELECT *, requests / sum(requests) OVER (PARTITION BY day, destination) AS share FROM g
"""

MINUTE_SAMPLE_STATS_SQL = """
SELECT group_id, replica, metric, make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000) AS window_start,
       count(*) AS samples, count(value) AS valued, coalesce(CAST(avg(value) AS DOUBLE), 0.0) AS avg,
       CAST(min(value) AS DOUBLE) AS min, CAST(max(value) AS DOUBLE) AS max
FROM metric_samples GROUP BY 1, 2, 3, 4
"""

DAILY_BACKEND_PASS_RATE_SQL = """
WITH p AS (SELECT DISTINCT ON (target, ts) *,
             coalesce(status = 200 AND latency_s IS NOT NULL AND latency_s <= 5, false) AS pass
           FROM health_probes)
SELECT backend, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS probes, count(*) FILTER (WHERE pass) AS passes,
       count(*) FILTER (WHERE pass) / count(*) AS pass_rate, count(DISTINCT target) AS targets,
       max(latency_s) AS max_latency_s
FROM p GROUP BY 1, 2
"""
