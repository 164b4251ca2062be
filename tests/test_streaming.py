"""Streams equal their batch counterparts, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators import health as hl
from fleetlens.schemas import schema_of
from fleetlens.sources.tables import load
from fleetlens.streaming import health as sh
from tests.helpers import rows_equal


def stage(df, order_col, folder, parts=4):
    """Split a table into ``parts`` files by ``order_col``; returns the file folders in order."""
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_p") == i).drop("_p").write.parquet(path)
        out.append(path)
    return out


def copy_into(spark, src, schema, dest, i):
    spark.read.schema(schema).parquet(src).write.parquet(os.path.join(dest, f"batch-{i:03d}"))


def test_health_stream_equals_batch(spark, mid_dir):
    """Every third probe arrives up to eight minutes late, in a later file than newer ones."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    probes = load(spark, mid_dir, "health_probes")
    newest = probes.agg(F.max("ts")).first()[0]
    # A made-up probe of another target, far later, lets the last real ones be processed.
    last = probes.limit(1).withColumns({"target": F.lit("made-up"), "ts": F.lit(newest) + F.expr("interval 1 day")})
    delay = F.when(F.pmod(F.xxhash64("target", "ts"), F.lit(3)) == 0, F.pmod(F.xxhash64("ts"), F.lit(480))).otherwise(0)
    arriving = probes.unionByName(last).withColumn("_arrival", F.unix_seconds("ts") + delay)
    parts = stage(arriving, "_arrival", os.path.join(root, "staged"), parts=8)
    feed = os.path.join(root, "feed")
    for i, p in enumerate(parts):
        copy_into(spark, p, schema_of("health_probes"), feed, i)
        if i >= 2:
            out = sh.health_transitions(spark, f"{feed}/*", f"{root}/sink", f"{root}/chk")
    rows_equal(out.select("target", "ts", "state", "previous").toPandas(),
               hl.health_transitions(probes).toPandas())
