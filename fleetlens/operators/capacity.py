"""Capacity analysis from monitoring samples: autoscaling recommendations and machine charts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.windows import seconds_of, window_start

# Metrics that size a queue-worker group, with the load one instance absorbs.
BACKLOG_MODES = (("num_undelivered_messages", "backlog", "60"), ("send_request_rate", "rate", "0.0875"))

_SCALE = 8  # decimal places kept for exact ceilings


def ceil_ratio(numerator: Column, denominator: Decimal | Column, scale: int = _SCALE) -> Column:
    """Smallest integer >= numerator / denominator, exactly.

    Both sides are scaled to whole numbers; with m = n + d - 1, m - pmod(m, d) is an exact
    multiple of d, so the final division has an integer result and no rounding can occur.
    """
    unit = Decimal(10) ** scale
    n = (numerator * F.lit(unit)).cast("decimal(38,0)")
    d = (denominator * F.lit(unit) if isinstance(denominator, Column) else F.lit(denominator * unit)).cast("decimal(38,0)")
    m = (n + d - F.lit(1)).cast("decimal(38,0)")
    return ((m - F.pmod(m, d)) / d).cast("bigint")


def clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def capacity_from_backlog(samples: DataFrame, lo: int = 0, hi: int = 8, size: str = "60 seconds") -> DataFrame:
    """Instances needed per group and window from the queue backlog or the publish rate.

    instances = ceil(mean / per_instance), where mean = sum / count of the window's samples,
    computed as ceil(sum / (count * per_instance)) on exact decimals, then clamped.
    """
    mode = F.lit(None).cast("string")
    per = F.lit(None).cast("decimal(10,4)")
    for metric, name, each in reversed(BACKLOG_MODES):
        mode = F.when(F.col("metric") == metric, F.lit(name)).otherwise(mode)
        per = F.when(F.col("metric") == metric, F.lit(Decimal(each)).cast("decimal(10,4)")).otherwise(per)
    rows = samples.dropDuplicates().where(F.col("value").isNotNull() & F.col("metric").isin(*[m for m, _, _ in BACKLOG_MODES]))
    g = rows.groupBy("group_id", mode.alias("mode"), per.alias("per"),
                     window_start(F.col("ts"), size).alias("window_start")).agg(
        F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    need = ceil_ratio(F.col("_sum"), F.col("_n").cast("decimal(20,0)") * F.col("per"))
    return g.select("group_id", "mode", "window_start",
                    (F.col("_sum").cast("double") / F.col("_n")).alias("mean"),
                    clamp(need, lo, hi).cast("int").alias("instances"))


def capacity_from_utilization(samples: DataFrame, target: float = 80, lo: int = 1, hi: int = 10,
                              size: str = "60 seconds") -> DataFrame:
    """Replicas needed per group and window: ceil(sum of per-replica mean utilisation / target).

    Utilisation is summed over the replicas that report (not mean times replica count). The
    means are exact to 24 decimals and their sum to 15, so a total that is a multiple of the
    target as a fraction is one here too.
    """
    rows = samples.dropDuplicates().where(
        (F.col("metric") == "cpu_utilization") & F.col("value").isNotNull() & F.col("replica").isNotNull())
    per_replica = rows.groupBy("group_id", window_start(F.col("ts"), size).alias("window_start"), "replica").agg(
        (F.sum("value").cast("decimal(18,4)") / F.count(F.lit(1)).cast("decimal(20,0)")).alias("m"))
    g = per_replica.groupBy("group_id", "window_start").agg(
        F.count(F.lit(1)).alias("replicas_reporting"), F.sum("m").alias("_total"))
    need = ceil_ratio(F.round("_total", 15), Decimal(str(target)), scale=15)
    return g.select("group_id", "window_start", "replicas_reporting", F.col("_total").cast("double").alias("total"),
                    clamp(need, lo, hi).cast("int").alias("needed"))


def stabilize_capacity(recommendations: DataFrame, lookback: str = "5 minutes") -> DataFrame:
    """Highest recommendation of the group over the lookback (inclusive), so scale-down lags."""
    w = Window.partitionBy("group_id").orderBy(F.unix_seconds("window_start")).rangeBetween(
        -seconds_of(lookback), 0)
    return recommendations.select("group_id", "window_start", "needed", F.max("needed").over(w).alias("stabilized"))


def machine_metric_windows(samples: DataFrame, size: str = "60 seconds") -> DataFrame:
    """Per group, replica (NULL = group level), metric and window: counts, mean (0.0 when none), min, max."""
    return samples.groupBy("group_id", "replica", "metric", window_start(F.col("ts"), size).alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.count("value").alias("valued"),
        F.coalesce(F.avg(F.col("value").cast("double")), F.lit(0.0)).alias("avg"),
        F.min("value").cast("double").alias("min"), F.max("value").cast("double").alias("max"))
