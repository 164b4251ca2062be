"""Health state changes computed continuously from a probe stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.windows import seconds_of
from fleetlens.operators.health import HEALTHY, UNHEALTHY, probe_passes
from fleetlens.schemas import schema_of
from fleetlens.streaming.runner import read_stream, run_until_caught_up

TRANSITION_SCHEMA = "target STRING, ts TIMESTAMP, state STRING, previous STRING"
STREAK_STATE_SCHEMA = "last_ts LONG, streak_pass BOOLEAN, streak_len INT, state STRING, waiting_ts ARRAY<LONG>, waiting_pass ARRAY<BOOLEAN>"


def _tracker(healthy: int, unhealthy: int, lateness_us: int):
    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, streak_pass, streak_len, current, times, results = state.get if state.exists else (None, None, 0, None, [], [])
        probes = dict(zip(times, results))
        for batch in batches:
            probes.update((int(pd.Timestamp(ts).value // 1000), bool(ok)) for ts, ok in zip(batch["ts"], batch["pass"]))
        # Nothing older can still arrive up to here.
        settled = max([state.getCurrentWatermarkMs() * 1000, *(t - lateness_us for t in probes)])
        out = []
        for t in sorted(t for t in probes if t <= settled):
            ok = probes.pop(t)
            if last is not None and t <= last:
                continue
            streak_len = streak_len + 1 if ok == streak_pass else 1
            streak_pass, last = ok, t
            reached = HEALTHY if ok and streak_len == healthy else UNHEALTHY if not ok and streak_len == unhealthy else None
            if reached is not None and reached != current:
                out.append((key[0], t, reached, current))
                current = reached
        state.update((last, streak_pass, int(streak_len), current, list(probes), list(probes.values())))
        if probes:
            state.setTimeoutTimestamp(max(probes) // 1000 + 1)
        yield pd.DataFrame({"target": [o[0] for o in out],
                            "ts": pd.to_datetime([o[1] for o in out], unit="us"),
                            "state": [o[2] for o in out], "previous": [o[3] for o in out]})
    return track


def health_transitions(spark: SparkSession, source: str, sink: str, checkpoint: str, healthy: int = 3,
                       unhealthy: int = 3, timeout_s: float = 5.0, max_files_per_trigger: int | None = None,
                       lateness: str = "10 minutes") -> DataFrame:
    """Append each target's state changes to ``sink``; streak and state survive restarts.

    Probes may arrive out of order: each waits in its target's state until no probe more than
    ``lateness`` older than the newest can follow, and is then processed in time order. The last
    probes of a feed are therefore processed once later ones, of any target, have arrived.
    Repeated probes count once, and every change is emitted once.
    """
    probes = read_stream(spark, source, schema_of("health_probes"), max_files_per_trigger=max_files_per_trigger)
    rows = probes.withWatermark("ts", lateness).select("target", "ts", probe_passes(timeout_s).alias("pass"))
    out = rows.groupBy("target").applyInPandasWithState(
        _tracker(healthy, unhealthy, seconds_of(lateness) * 1_000_000), TRANSITION_SCHEMA, STREAK_STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    run_until_caught_up(out.writeStream.format("parquet").option("path", sink)
                        .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(sink)
