"""What surrounded each outage: changes made before it, other targets that were down, errors that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.windows import seconds_of
from fleetlens.operators.health import unhealthy_periods
from fleetlens.operators.logs import dedup_entries, default_sinks, is_error_line, match_sinks

HOUR = 3_600_000_000  # microseconds


def _hour(at: Column) -> Column:
    return F.floor(at / HOUR).cast("long")


def _during(spans: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs of spans and the events with ``since <= at < until``, joined hour by hour."""
    hours = F.explode(F.sequence(_hour(F.col("since")), _hour(F.col("until"))))
    return (spans.withColumn("hour", hours).join(events.withColumn("hour", _hour(F.col("at"))), "hour")
            .where((F.col("at") >= F.col("since")) & (F.col("at") < F.col("until"))))


def outage_context(probes: DataFrame, logs: DataFrame, lead: str = "60 minutes") -> DataFrame:
    """Per unhealthy period: successful changes in the ``lead`` before it, other targets down at its start, errors during it.

    Changes are the audit entries of machines and buckets. ``last_change`` is the latest of them and
    ``changed_by`` its principal. A period ends before ``ended_at``; an open one with its target's last probe.
    """
    key, start = ["target", "started_at"], F.unix_micros("started_at")
    last = probes.groupBy("target").agg((F.unix_micros(F.max("ts")) + 1).alias("last"))
    periods = (unhealthy_periods(probes).join(last, "target")
               .select(*key, "ended_at", start.alias("since"), F.coalesce(F.unix_micros("ended_at"), "last").alias("until")))
    succeeded = F.coalesce(F.col("proto_payload.status_code"), F.lit(0)) == 0
    changes = (match_sinks(logs, default_sinks()).where(succeeded).dropDuplicates(["insert_id"])
               .select("insert_id", F.unix_micros("ts").alias("at"), F.col("proto_payload.principal").alias("principal")))
    before = periods.select(*key, (F.col("since") - seconds_of(lead) * 1_000_000).alias("since"), (F.col("since") + 1).alias("until"))
    changed = _during(before, changes).groupBy(*key).agg(F.count(F.lit(1)).alias("changes"), F.max(F.struct("at", "insert_id", "principal")).alias("latest"))
    starts = periods.select(*key, F.col("since").alias("at"))
    others = _during(periods.select(F.col("target").alias("other"), "since", "until"), starts).where("other != target")
    down = others.groupBy(*key).agg(F.count_distinct("other").alias("also_down"))
    lines = dedup_entries(logs.where((F.col("resource.type") == "k8s_container") & is_error_line())).select(F.unix_micros("ts").alias("at"))
    # Errors of the same instant are counted before they meet the periods.
    errors = _during(periods.select(*key, "since", "until"), lines.groupBy("at").agg(F.count(F.lit(1)).alias("n"))).groupBy(*key).agg(F.sum("n").alias("errors"))
    none = F.lit(0).cast("long")
    return (periods.join(changed, key, "left").join(down, key, "left").join(errors, key, "left")
            .select(*key, "ended_at", F.coalesce("changes", none).alias("changes"), F.col("latest.insert_id").alias("last_change"),
                    F.col("latest.principal").alias("changed_by"), F.coalesce("also_down", none).alias("also_down"),
                    F.coalesce("errors", none).alias("errors")))
