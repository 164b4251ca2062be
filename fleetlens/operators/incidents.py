"""Alert policies as configuration: each makes a metric series from a table, and its runs above a threshold are incidents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.windows import seconds_of, window_start
from fleetlens.operators.logs import CREATED_MACHINES


@dataclass(frozen=True)
class AlertPolicy:
    """``where``, ``value`` (an aggregate), ``series`` and ``replica`` are SQL expressions over the rows of ``table``.

    An incident needs values strictly ``above`` the threshold in consecutive windows of ``size`` that
    together last longer than ``longer_than``.
    """

    name: str
    table: str
    where: str
    value: str
    above: float
    size: str = "60 seconds"
    longer_than: str = "0 seconds"
    series: str = "'all'"
    replica: str = "NULL"


def _machine_metric(name: str, metric: str, above: float) -> AlertPolicy:
    return AlertPolicy(name, "metric_samples", f"metric = '{metric}' AND value IS NOT NULL", "avg(CAST(value AS DOUBLE))", above,
                       longer_than="5 minutes", series="group_id", replica="replica")


DEFAULT_POLICIES = (
    AlertPolicy("vm_created", "log_entries", CREATED_MACHINES, "count(DISTINCT insert_id)", 2, "1 hour"),
    AlertPolicy("failed_calls", "log_entries", "proto_payload.status_code <> 0", "count(DISTINCT insert_id)", 2, "1 day", series="proto_payload.service_name"),
    _machine_metric("cpu_high", "cpu_utilization", 50),
    _machine_metric("backlog_high", "num_undelivered_messages", 480),
)


def metric_series(rows: DataFrame, policy: AlertPolicy) -> DataFrame:
    """The value of a policy's metric per series, replica and window."""
    return (rows.where(F.expr(policy.where))
            .groupBy(F.expr(policy.series).cast("string").alias("series"), F.expr(policy.replica).cast("string").alias("replica"),
                     window_start(F.col("ts"), policy.size).alias("window_start"))
            .agg(F.expr(policy.value).cast("double").alias("value")).withColumn("policy", F.lit(policy.name)))


def metric_incidents(tables: Mapping[str, DataFrame], policies: Sequence[AlertPolicy] = DEFAULT_POLICIES) -> DataFrame:
    """Every incident of every policy from its first to its last window; a missing window ends it.

    Values are aggregated before they are compared and ordered, so a series has one row per window at most.
    """
    found = None
    for policy in policies:
        seconds = seconds_of(policy.size)
        above = metric_series(tables[policy.table], policy).where(F.col("value") > policy.above)
        place = F.floor(F.unix_seconds("window_start") / seconds) - F.row_number().over(Window.partitionBy("series", "replica").orderBy("window_start"))
        runs = (above.withColumn("run", place).groupBy("policy", "series", "replica", "run")
                .agg(F.min("window_start").alias("started_at"), (F.max("window_start") + F.make_dt_interval(secs=F.lit(seconds))).alias("ended_at"),
                     F.count("*").alias("windows"), F.max("value").alias("peak"))
                .where(F.col("windows") * seconds > seconds_of(policy.longer_than)).drop("run"))
        found = runs if found is None else found.unionByName(runs)
    return found
