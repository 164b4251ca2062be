"""The load of instance groups in the coming hour, from the seasons in their past load."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.windows import window_start

SHORTEST_SEASON = 10  # minutes
MOST_SEASONS = 4
HELD_OUT_HOURS = 3


def _terms(minutes: np.ndarray, seasons: Sequence[float]) -> np.ndarray:
    waves = [wave(2 * np.pi * minutes / season) for season in seasons for wave in (np.sin, np.cos)]
    return np.stack([np.ones(len(minutes)), *waves], axis=1)


def fit_seasons(minutes: np.ndarray, load: np.ndarray) -> tuple[list[float], np.ndarray]:
    """The lengths in minutes of the seasons in a series, and the weights of its level and waves.

    The strongest season left in the spectrum is added as long as it explains more than chance would
    (Bayesian information criterion). It must have passed at least twice.
    """
    every, seasons, best = np.arange(minutes[0], minutes[-1] + 1), [], None
    while True:
        terms = _terms(minutes, seasons)
        weights = np.linalg.lstsq(terms, load, rcond=None)[0]
        left = load - terms @ weights
        cost = len(load) * np.log(np.mean(left ** 2) + 1e-12) + 3 * len(seasons) * np.log(len(load))
        if best is not None and cost >= best[0]:
            break
        best = cost, list(seasons), weights
        power = np.abs(np.fft.rfft(np.interp(every, minutes, left), 4 * len(every)))[8:4 * len(every) // SHORTEST_SEASON + 1]
        if len(seasons) == MOST_SEASONS or not len(power):
            break
        seasons.append(4 * len(every) / (8 + int(power.argmax())))
    return best[1], best[2]


def _predict(minutes: np.ndarray, load: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    origin = minutes[0]
    seasons, weights = fit_seasons(minutes - origin, load)
    return np.maximum(_terms(ahead - origin, seasons) @ weights, 0)


def _forecast_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("minute")
    minutes, load = rows["minute"].to_numpy(), rows["load"].to_numpy()
    errors = []
    for hour in range(HELD_OUT_HOURS, 0, -1):
        start = minutes[-1] + 1 - 60 * hour
        past, coming = minutes < start, (minutes >= start) & (minutes < start + 60)
        if coming.any() and start - minutes[0] >= 60:
            found = _predict(minutes[past], load[past], minutes[coming])
            before = np.interp(minutes[coming] - 60, minutes[past], load[past])
            errors.append(np.abs(np.stack([found, before]) - load[coming]))
    error = np.concatenate(errors, axis=1).mean(axis=1) if errors else (None, None)
    ahead = minutes[-1] + 1 + np.arange(60)
    return pd.DataFrame({"group_id": rows["group_id"].iloc[0], "minute": ahead, "load": _predict(minutes, load, ahead),
                         "held_out_error": pd.Series([error[0]] * 60, dtype="float64"),
                         "last_hour_error": pd.Series([error[1]] * 60, dtype="float64")})


def forecast_load(samples: DataFrame, metric: str = "send_request_rate", per_instance: float = 0.0875, lo: int = 0, hi: int = 8) -> DataFrame:
    """Per group and minute of the hour after its last sample: the expected load and the instances it needs.

    ``held_out_error`` is the mean absolute error of the same model in the last three hours, each forecast
    from the minutes before it; ``last_hour_error`` is that of repeating the hour before. Both are NULL for
    groups with under two hours of samples. Samples are averaged per minute first, so a task holds one row
    per minute of a group's history, however many samples arrive. Groups without a value have no rows.
    """
    loads = (samples.where((F.col("metric") == metric) & F.col("value").isNotNull() & F.col("ts").isNotNull()).dropDuplicates()
             .groupBy("group_id", (F.unix_seconds(window_start(F.col("ts"), "60 seconds")) / 60).cast("long").alias("minute"))
             .agg(F.avg(F.col("value").cast("double")).alias("load")))
    schema = "group_id string, minute long, load double, held_out_error double, last_hour_error double"
    return (loads.groupBy("group_id").applyInPandas(_forecast_group, schema)
            .select("group_id", F.timestamp_seconds(F.col("minute") * 60).alias("window_start"), "load",
                    F.least(F.greatest(F.ceil(F.col("load") / per_instance), F.lit(lo)), F.lit(hi)).cast("int").alias("instances"),
                    "held_out_error", "last_hour_error"))
