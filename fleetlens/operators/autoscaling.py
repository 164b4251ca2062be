"""Replays of worker queues under autoscaling policies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.windows import window_start


@dataclass(frozen=True)
class ScalingPolicy:
    """Instances follow a signal, ``queue`` (waiting messages) or ``rate`` (messages a second), divided by what one takes."""

    name: str
    signal: str
    per_instance: str
    lowest: int = 0
    highest: int = 8


DEFAULT_POLICIES = (ScalingPolicy("backlog", "queue", "60"), ScalingPolicy("rate", "rate", "0.0875"))
REPLAY_SCHEMA = ("group_id string, policy string, minutes long, messages long, instance_minutes long, peak_queue long, "
                 "mean_queue double, final_queue long")


def _replay(policies: Sequence[ScalingPolicy], per_minute: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("minute")
        spans = rows["minute"].diff(-1).fillna(-1).mul(-1).astype("int64").tolist()
        rates = [Fraction(int(total), 10_000 * int(n)) for total, n in zip(rows["total"], rows["n"])]
        found = []
        for policy in policies:
            each, queue = Fraction(policy.per_instance), 0
            minutes = messages = used = waited = peak = 0
            for rate, span in zip(rates, spans):
                joining, by_rate = int(rate * 60 + Fraction(1, 2)), -(-rate // each)
                for _ in range(span):
                    need = by_rate if policy.signal == "rate" else -(-queue // each)
                    instances = min(max(need, policy.lowest), policy.highest)
                    queue = max(queue + joining - per_minute * instances, 0)
                    used, waited, peak = used + instances, waited + queue, max(peak, queue)
                minutes, messages = minutes + span, messages + span * joining
            found.append((rows["group_id"].iloc[0], policy.name, minutes, messages, used, peak, waited / minutes, queue))
        return pd.DataFrame(found, columns=[f.split()[0] for f in REPLAY_SCHEMA.split(", ")])

    return run


def compare_autoscaling(samples: DataFrame, policies: Sequence[ScalingPolicy] = DEFAULT_POLICIES, metric: str = "send_request_rate",
                        per_minute: int = 6) -> DataFrame:
    """Per group and policy: messages, machine time, and the queue's peak, mean and final length.

    Each minute a policy sets its instances from the queue or the rate, the minute's messages join, and
    every instance removes ``per_minute`` of them. A minute without samples keeps the rate before it. The
    replay needs each minute's outcome for the next, so a group is one task; it holds one row per minute.
    All is exact; repeated samples count once.
    """
    rates = (samples.where((F.col("metric") == metric) & F.col("value").isNotNull()).dropDuplicates()
             .groupBy("group_id", (F.unix_seconds(window_start(F.col("ts"), "60 seconds")) / 60).cast("long").alias("minute"))
             .agg((F.sum("value") * 10_000).cast("long").alias("total"), F.count(F.lit(1)).alias("n")))
    return rates.groupBy("group_id").applyInPandas(_replay(policies, per_minute), REPLAY_SCHEMA)
