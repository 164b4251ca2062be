"""Table scans and work folders shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import work_path


BATCH_BYTES = 4 << 20
# So many ids, of 64 bits each, are sent to every executor.
SENT_IDS = 8_000_000
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, however long they are; only memory depends on it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``; any file system that Spark reads will do."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    This cuts the lineage: what was computed survives the loss of executors and is computed once.
    Spark removes the shuffle files of the write as soon as it ends, so they don't add up on disk.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path, before = work_path(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def sent(ids: DataFrame) -> DataFrame:
    """A landed table of ids, to be joined with texts: the ids travel, and the texts stay where they are.

    Only if there are more than ``SENT_IDS`` does Spark choose, and may shuffle the texts.
    """
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids
