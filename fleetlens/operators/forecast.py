"""Overheating forecast: will a device reach an overheating alert within the next hour?

Features per device and minute come from the minute averages (current temperature, length of
the hot run so far, five-minute rolling mean, episodes seen before); the label says whether an
episode of that device fires (passes five minutes) within the following hour. A logistic
regression (Spark MLlib, trained with distributed aggregation) learns on the minutes before a
cut-off and scores the minutes after it, so quality is measured on held-out time.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


FEATURES = ["Tm", "hot", "run_len", "mean_5m", "hot_5m", "prior_episodes"]


def minute_features(averages: DataFrame, episodes: DataFrame, above: float = 110.0, horizon_s: int = 3600,
                    size_s: int = 60) -> DataFrame:
    """One row per device and minute window with features, labelled by whether an episode starts within the next hour.

    Minutes inside an episode are left out: there is nothing left to foresee.
    All windows are per device over minute rows, so their size is bounded by the time span.
    """
    t = F.unix_seconds("window_start")
    w = Window.partitionBy("deviceid").orderBy(t)
    hot = (F.col("Tm") > above)
    df = averages.select("deviceid", "window_start", "Tm").withColumn("_hot", hot)
    gap = F.coalesce(t - F.lag(t).over(w) != size_s, F.lit(True))
    df = df.withColumn("_brk", (~F.col("_hot") | gap).cast("int"))
    df = df.withColumn("_grp", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = Window.partitionBy("deviceid", "_grp").orderBy(t)
    rn = F.row_number().over(g)
    first_hot = F.first("_hot").over(g.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    df = df.withColumn("run_len", F.when(F.col("_hot"), rn - F.when(first_hot, 0).otherwise(1)).otherwise(0)
                       .cast("double"))
    last5 = w.rangeBetween(-4 * size_s, 0)
    ends = episodes.groupBy("deviceid").agg(F.sort_array(F.collect_list(F.struct("started_at", "ended_at"))).alias("episodes"))
    df = df.join(ends, "deviceid", "left")
    end_ts = F.col("window_start") + F.make_dt_interval(secs=F.lit(size_s))
    upto = end_ts + F.make_dt_interval(secs=F.lit(horizon_s))
    known = F.coalesce(F.col("episodes"), F.array())
    label = F.exists(known, lambda e: (e["started_at"] >= end_ts) & (e["started_at"] < upto))
    inside = F.exists(known, lambda e: (e["started_at"] <= F.col("window_start")) & (F.col("window_start") < e["ended_at"]))
    prior = F.size(F.filter(known, lambda e: e["ended_at"] <= end_ts))
    return df.select(
        "deviceid", "window_start", F.col("Tm").cast("double"), F.col("_hot").cast("double").alias("hot"), "run_len",
        F.avg("Tm").over(last5).alias("mean_5m"), F.avg(F.col("_hot").cast("double")).over(last5).alias("hot_5m"),
        prior.cast("double").alias("prior_episodes"), F.when(label, 1.0).otherwise(0.0).alias("label"),
        inside.alias("_inside")).where(~F.col("_inside")).drop("_inside")


def overheat_forecast(averages: DataFrame, episodes: DataFrame, cutoff: str, above: float = 110.0
                      ) -> tuple[DataFrame, float]:
    """Train on minutes before ``cutoff``, score the minutes from it; returns (scores, held-out AUC)."""
    feats = minute_features(averages, episodes, above).na.fill(0.0, FEATURES)
    # Declare the label as binary even when a training window holds no positive minute.
    feats = feats.withColumn("label", F.col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}})).cache()
    cut = F.to_timestamp(F.lit(cutoff))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = vec.transform(feats.where(F.col("window_start") < cut))
    test = vec.transform(feats.where(F.col("window_start") >= cut))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               family="binomial", standardization=True).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    out = scored.select("deviceid", "window_start", vector_to_array("probability")[1].alias("p_alert_next_hour"),
                        F.col("prediction").cast("int").alias("predicted"), F.col("label").cast("int").alias("actual"))
    return out, auc
