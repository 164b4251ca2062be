"""Storage jobs over ``bucket_objects`` and ``documents``, and folder inventories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import backup as bk
from fleetlens.operators import documents as dc
from fleetlens.operators import lifecycle as lc
from fleetlens.operators import storage as st
from fleetlens.operators import telemetry as tm
from fleetlens.session import work_path
from fleetlens.sources.sinks import append_table
from fleetlens.sources.tables import load

AS_OF = "2025-04-11T00:00:00Z"


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bucket_objects")


def storage_usage(spark: SparkSession, data_dir: str, include_noncurrent: bool = False) -> DataFrame:
    """Live bytes and objects per bucket with a total row."""
    return st.storage_usage(_objects(spark, data_dir), include_noncurrent)


def lifecycle_actions(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Planned lifecycle actions of the archive rules."""
    return lc.lifecycle_actions(_objects(spark, data_dir), as_of)


def archive_lifecycle(spark: SparkSession, data_dir: str, bucket: str = "iot-archive-0", as_of: str = AS_OF) -> DataFrame:
    """Archive files past the five-year retention."""
    return st.archive_lifecycle(_objects(spark, data_dir), bucket, as_of)


def retention_holds(spark: SparkSession, data_dir: str, period_days: int = 1825, as_of: str = AS_OF) -> DataFrame:
    """Release times and hold status of every generation."""
    return st.retention_holds(_objects(spark, data_dir), period_days, as_of)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generations ranked per object with validity intervals."""
    return st.version_history(_objects(spark, data_dir))


def object_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The version of each object current at a past instant."""
    return st.object_as_of(_objects(spark, data_dir), as_of)


def storage_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bytes by bucket and storage class."""
    return st.storage_class_mix(_objects(spark, data_dir))


def scan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw readings table (partitioned by event date) and list its files recursively."""
    root = work_path(spark, "raw")
    raw = tm.parse_readings(load(spark, data_dir, "messages")).withColumn("event_date", F.to_date("event_time"))
    append_table(raw.repartition("event_date"), root, ("event_date",))
    return st.scan_objects(spark, root, "*.parquet")


def encrypt_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Store documents encrypted, restore them with the key and check the round trip.

    Only ``doc_id`` and the ciphertext are written. Without a key, a random 256-bit key is used
    for this run.
    """
    key = key or os.urandom(32)
    docs = load(spark, data_dir, "documents")
    path = work_path(spark, "documents-encrypted")
    dc.encrypt_documents(docs, key).write.mode("append").parquet(path)
    restored = dc.decrypt_documents(spark.read.parquet(path), key)
    digest = docs.select("doc_id", F.sha2("text", 256).alias("digest"))  # the texts themselves stay where they are
    return restored.join(digest, "doc_id").select(
        F.col("doc_id").cast("string"), "restored", F.sha2("restored", 256).eqNullSafe(F.col("digest")).alias("same"))


def _volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.daily_volumes(load(spark, data_dir, "storage_ledger"))


def storage_cost(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    """Cost statement of the storage ledger per account, tier, redundancy and charge."""
    return bk.storage_cost(_volumes(spark, data_dir), load(spark, data_dir, "storage_prices"), period)


def storage_reservation_plan(spark: SparkSession, data_dir: str, block: int = 10_000) -> DataFrame:
    """How much storage each account should reserve per year to pay least, and what it would pay on demand."""
    return bk.reservation_plan(_volumes(spark, data_dir), load(spark, data_dir, "storage_prices"), block)


def lifecycle_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each lifecycle policy would leave stored, month by month, over the coming year."""
    return lc.lifecycle_projection(_objects(spark, data_dir))


def export_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily billing rows of the storage ledger, landed as a table and as CSV."""
    return export_billing_into(spark, storage_cost(spark, data_dir, period="day"), work_path(spark, "billing"))


def export_billing_into(spark: SparkSession, costs: DataFrame, root: str) -> DataFrame:
    """Land daily billing rows (account, day, charge, cost) as a month-partitioned table and as CSV.

    ``costs`` holds daily charges.

    Costs are summed per account, day and charge; the table is the system of record and the
    CSV export (one folder per run, header line) is for spreadsheet users. Returns the table.
    """
    # Dealt out first: the ledger is small, so few tasks make its days, and each would keep millions of sums.
    daily = costs.repartition("account", "day").groupBy("account", F.col("day").alias("usage_date"), "charge").agg(
        F.sum("cost").cast("decimal(38,6)").alias("cost"))
    daily = daily.withColumn("usage_month", F.date_format("usage_date", "yyyy-MM"))
    append_table(daily, f"{root}/table", ("usage_month",))
    table = spark.read.schema(daily.schema).parquet(f"{root}/table")
    table.drop("usage_month").write.mode("overwrite").option("header", True).csv(f"{root}/csv")
    return table.select("account", "usage_date", "charge", "cost", "usage_month")


# ---- reference SQL (DuckDB) over ``bucket_objects`` ----------------------------------------

LIVE_BYTES_PER_BUCKET_SQL = """
WITH o AS (SELECT DISTINCT ON (bucket, name, generation) * FROM bucket_objects WHERE is_live)
SELECT bucket, false AS is_total, sum(size)::BIGINT AS bytes, count(*) AS objects FROM o GROUP BY bucket
UNION ALL
SELECT NULL, true, sum(size)::BIGINT, count(*) FROM o
"""

RETENTION_RELEASE_SQL = """
WITH o AS (SELECT DISTINCT ON (bucket, name, generation) * FROM bucket_objects)
SELECT bucket, name, generation, (created_at + INTERVAL 1825 DAY) AT TIME ZONE 'UTC' AS release_at,
       (created_at + INTERVAL 1825 DAY > TIMESTAMPTZ '2025-04-11 00:00:00+00') OR coalesce(temporary_hold, false)
         OR coalesce(event_based_hold, false) AS held
FROM o
"""

EXPIRED_ARCHIVE_FILES_SQL = """
WITH o AS (SELECT DISTINCT ON (bucket, name, generation) *,
             CAST(floor((epoch_us(TIMESTAMPTZ '2025-04-11 00:00:00+00') - epoch_us(created_at)) / 86400000000.0) AS INTEGER)
               AS age_days
           FROM bucket_objects WHERE bucket = 'iot-archive-0')
SELECT bucket, name, generation, age_days, size, is_live FROM o
WHERE age_days >= 1825 AND NOT (coalesce(temporary_hold, false) OR coalesce(event_based_hold, false))
"""

MONTHLY_CLASS_MIX_SQL = """
WITH o AS (SELECT DISTINCT ON (bucket, name, generation) * FROM bucket_objects)
SELECT bucket, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, storage_class,
       count(*) AS objects, sum(size)::BIGINT AS bytes, coalesce(sum(size) FILTER (WHERE is_live), 0)::BIGINT AS live_bytes
FROM o GROUP BY 1, 2, 3
"""

GENERATION_INTERVALS_SQL = """
WITH o AS (SELECT DISTINCT ON (bucket, name, generation) * FROM bucket_objects)
SELECT bucket, name, generation, CAST(row_number() OVER w AS INTEGER) AS version,
       created_at AT TIME ZONE 'UTC' AS valid_from,
       coalesce(deleted_at, lead(created_at) OVER w) AT TIME ZONE 'UTC' AS valid_to,
       generation = max(generation) OVER (PARTITION BY bucket, name) AS is_latest, is_live
FROM o WINDOW w AS (PARTITION BY bucket, name ORDER BY generation)
"""
