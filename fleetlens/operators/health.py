"""Health-check logs: state transitions after consecutive passes or failures, and availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEALTHY, UNHEALTHY = "HEALTHY", "UNHEALTHY"


def distinct_probes(probes: DataFrame) -> DataFrame:
    """One probe per (target, ts); repeated rows are copies."""
    return probes.dropDuplicates(["target", "ts"])


def probe_passes(timeout_s: float = 5.0) -> Column:
    """A probe passes with status 200 and a latency within the timeout."""
    return F.coalesce((F.col("status") == 200) & F.col("latency_s").isNotNull()
                      & (F.col("latency_s") <= F.lit(timeout_s)), F.lit(False))


def with_states(probes: DataFrame, healthy: int = 3, unhealthy: int = 3, timeout_s: float = 5.0) -> DataFrame:
    """Probes ordered per target with their streak, the state they set, and emitted transitions.

    Streaks are runs of equal pass/fail results (gaps and islands). A probe that completes a
    streak of the required length sets the state; it is a transition when the state differs
    from the previous one set. All windows share the per-target ordering, so one sort serves
    them; a target's window grows with its probe count over the span, not with the table.
    """
    rows = distinct_probes(probes).withColumn("pass", probe_passes(timeout_s))
    w = Window.partitionBy("target").orderBy("ts")
    changed = F.coalesce(F.col("pass") != F.lag("pass").over(w), F.lit(True))
    rows = rows.withColumn("_run", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_pos", F.row_number().over(Window.partitionBy("target", "_run").orderBy("ts")))
    sets = F.when(F.col("pass") & (F.col("_pos") == healthy), F.lit(HEALTHY)).when(
        ~F.col("pass") & (F.col("_pos") == unhealthy), F.lit(UNHEALTHY))
    rows = rows.withColumn("_set", sets)
    prev_set = F.last("_set", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_prev", prev_set)
    is_change = F.col("_set").isNotNull() & (F.col("_prev").isNull() | (F.col("_set") != F.col("_prev")))
    return rows.withColumn("_change", is_change)


def health_transitions(probes: DataFrame, healthy: int = 3, unhealthy: int = 3, timeout_s: float = 5.0) -> DataFrame:
    """One row per state change of each target (the first one out of unknown included)."""
    s = with_states(probes, healthy, unhealthy, timeout_s)
    return s.where("_change").select("target", "ts", F.col("_set").alias("state"), F.col("_prev").alias("previous"))


def unhealthy_periods(probes: DataFrame, healthy: int = 3, unhealthy: int = 3, timeout_s: float = 5.0) -> DataFrame:
    """Each period a target spent unhealthy: start, end (next healthy change), duration, failed probes.

    Every probe carries the latest transition at or before it, so failed probes are counted by
    a group-by on that transition, without a range join.
    """
    s = with_states(probes, healthy, unhealthy, timeout_s)
    w = Window.partitionBy("target").orderBy("ts")
    s = s.withColumn("_tstate", F.last(F.when(F.col("_change"), F.col("_set")), ignorenulls=True).over(w)).withColumn(
        "_tstart", F.last(F.when(F.col("_change"), F.col("ts")), ignorenulls=True).over(w))
    trans = s.where("_change").select("target", "ts", F.col("_set").alias("state"))
    tw = Window.partitionBy("target").orderBy("ts")
    periods = trans.select("target", "state", F.col("ts").alias("started_at"),
                           F.lead("ts").over(tw).alias("ended_at")).where(F.col("state") == UNHEALTHY)
    failed = s.where((F.col("_tstate") == UNHEALTHY) & ~F.col("pass")).groupBy(
        "target", F.col("_tstart").alias("started_at")).agg(F.count(F.lit(1)).alias("failed_probes"))
    dur = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return periods.join(failed, ["target", "started_at"], "left").select(
        "target", "started_at", "ended_at", dur.alias("duration_s"),
        F.coalesce("failed_probes", F.lit(0)).cast("bigint").alias("failed_probes"))


def backend_availability(probes: DataFrame, timeout_s: float = 5.0) -> DataFrame:
    """Daily pass rate, targets and worst latency per backend."""
    rows = distinct_probes(probes).withColumn("pass", probe_passes(timeout_s))
    return rows.groupBy("backend", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("probes"), F.count_if("pass").alias("passes"),
        F.count_distinct("target").alias("targets"), F.max("latency_s").alias("max_latency_s")).select(
        "backend", "day", "probes", "passes", (F.col("passes") / F.col("probes")).alias("pass_rate"),
        "targets", "max_latency_s")
