"""Object storage audits: usage, lifecycle plans, retention, versions and storage costing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OBJECT_KEY = ("bucket", "name", "generation")


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per object generation; repeated listing rows are exact copies."""
    return objects.dropDuplicates(list(OBJECT_KEY))


def age_days(created: Column, as_of: Column) -> Column:
    """Whole days from ``created`` to ``as_of``, rounded down."""
    return F.floor((F.unix_micros(as_of) - F.unix_micros(created)) / F.lit(86_400_000_000)).cast("int")


def _ts(t: str) -> Column:
    return F.to_timestamp(F.lit(t))


def on_hold() -> Column:
    """Whether an object must not be deleted."""
    return F.coalesce(F.col("temporary_hold"), F.lit(False)) | F.coalesce(F.col("event_based_hold"), F.lit(False))


def storage_usage(objects: DataFrame, include_noncurrent: bool = False) -> DataFrame:
    """Bytes and object count per bucket plus a grand-total row (bucket NULL, ``is_total``)."""
    rows = distinct_objects(objects)
    if not include_noncurrent:
        rows = rows.where(F.col("is_live"))
    g = rows.rollup("bucket").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("objects"),
                                  F.grouping_id().alias("_gid"))
    return g.select("bucket", (F.col("_gid") == 1).alias("is_total"), F.col("bytes").cast("bigint"), "objects")


def archive_lifecycle(objects: DataFrame, bucket: str = "iot-archive-0", as_of: str = "2025-04-11T00:00:00Z",
                      max_age_days: int = 1825) -> DataFrame:
    """Generations in the archive bucket past the five-year rule, not under a hold."""
    rows = distinct_objects(objects.where(F.col("bucket") == bucket))
    age = age_days(F.col("created_at"), _ts(as_of))
    return (rows.where((age >= max_age_days) & ~on_hold())
            .select(*OBJECT_KEY, age.alias("age_days"), "size", "is_live"))


def retention_holds(objects: DataFrame, period_days: int = 1825, as_of: str = "2025-04-11T00:00:00Z") -> DataFrame:
    """Release time of each generation and whether it is still held."""
    rows = distinct_objects(objects)
    release = F.col("created_at") + F.make_dt_interval(days=F.lit(period_days))
    return rows.select(*OBJECT_KEY, release.alias("release_at"),
                       ((release > _ts(as_of)) | on_hold()).alias("held"))


def _versions(objects: DataFrame) -> DataFrame:
    rows = distinct_objects(objects)
    obj = Window.partitionBy("bucket", "name")
    ordered = obj.orderBy("generation")
    return rows.select(
        "*",
        F.row_number().over(ordered).alias("version"),
        F.coalesce(F.col("deleted_at"), F.lead("created_at").over(ordered)).alias("valid_to"),
        (F.col("generation") == F.max("generation").over(obj)).alias("is_latest"))


def version_history(objects: DataFrame) -> DataFrame:
    """Generations ranked per object, with validity intervals and the latest marked.

    One window partition per object: its size is the object's number of generations.
    """
    v = _versions(objects)
    return v.select(*OBJECT_KEY, F.col("version").cast("int"), F.col("created_at").alias("valid_from"),
                    "valid_to", "is_latest", "is_live")


def object_as_of(objects: DataFrame, as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The generation of each object current at ``as_of``, including objects deleted since."""
    t = _ts(as_of)
    v = _versions(objects)
    cur = v.where((F.col("created_at") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    best = cur.groupBy("bucket", "name").agg(
        F.max_by(F.struct("generation", "size", "storage_class", "is_live"), F.col("generation")).alias("g"))
    return best.select("bucket", "name", "g.generation", "g.size", "g.storage_class",
                       F.col("g.is_live").alias("live_now"), (~F.col("g.is_live")).alias("restorable"))


def storage_class_mix(objects: DataFrame) -> DataFrame:
    """Per bucket, creation month and class: generations, bytes and live bytes."""
    rows = distinct_objects(objects)
    return rows.groupBy("bucket", F.trunc(F.to_date("created_at"), "month").alias("month"), "storage_class").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(F.col("is_live"), F.col("size"))), F.lit(0)).cast("bigint").alias("live_bytes"))


def scan_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Inventory of the files under ``root`` (recursively): path, folder, name, size, modified.

    Uses the binary-file source for listing only; the ``content`` column is never selected, so
    no file body is read.
    """
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    files = r.load(root).select("path", "length", "modificationTime")
    rel = F.regexp_replace(F.col("path"), "^.*?" + _quote_regex(root.rstrip("/").split("://")[-1]) + "/?", "")
    return files.select(
        "path", rel.alias("relative_path"),
        F.regexp_extract(rel, "^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(F.col("path"), "([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))


def _quote_regex(s: str) -> str:
    import re
    return re.escape(s)
