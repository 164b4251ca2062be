"""Landed tables leave nothing else on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from fleetlens.llm.tables import landed


def test_landing_a_table_leaves_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if name.endswith(".data") and "shuffle_" in name}

    before = shuffled()
    sums = spark.range(50_000).groupBy((F.col("id") % 9_999).alias("k")).agg(F.sum("id"))
    assert sums.count() == 9_999 and shuffled() - before  # an ordinary query keeps them until the driver collects its garbage
    kept = shuffled()
    assert landed(sums, "sums").count() == 9_999
    end = time.time() + 20
    while len(shuffled() - kept) > 1 and time.time() < end:
        time.sleep(0.2)
    # One file may be of the count that read the table again.
    assert len(shuffled() - kept) <= 1
