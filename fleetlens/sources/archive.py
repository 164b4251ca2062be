"""The minute archive: newline-delimited JSON, one folder per window label, nested under date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import epoch_to_timestamp
from fleetlens.schemas import ARCHIVE_DDL
from fleetlens.sources.sinks import is_mounted, write_lines


def write_archive(rows: DataFrame, path: str, spread: int = 1) -> None:
    """Append archive rows (``event_date``, ``label``, ``record``) as JSON lines.

    Rows are shuffled by window so each window folder gets one file per writer. A window holds at
    most one reading per device per second, so one task per window is bounded by the fleet size,
    not by the data volume; ``spread`` > 1 splits each window over that many tasks by a hash of
    the record for fleets whose minute would not fit one task.
    """
    lines = rows.select("event_date", "label", F.col("record").alias("value"))
    if is_mounted(path):
        return write_lines(lines, path, ("event_date", "label"), uuid.uuid4().hex, spread)
    keys = [F.col("event_date"), F.col("label")]
    if spread > 1:
        keys.append(F.pmod(F.xxhash64("value"), F.lit(spread)))
    (lines.repartition(*keys)
     .write.mode("append").partitionBy("event_date", "label").text(path))


FILE_DDL = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def _lines(files: DataFrame, *keep: str) -> DataFrame:
    """The records (``record``) in whole files, with the columns ``keep``.

    The archive's many small files are read whole: Spark's line readers copy the configuration for every
    file, one at a time in each executor, which takes longer than reading it.
    """
    return (files.select(*keep, F.explode(F.split(F.col("content").cast("string"), "\n")).alias("record"))
            .where(F.trim("record") != ""))


def read_archive_records(spark: SparkSession, path: str) -> DataFrame:
    """Archived records with their date and label folders, as written."""
    stamp = F.regexp_extract("label", r"-(\d{12})-\d{12}\.json$", 1)
    files = (spark.read.format("binaryFile").option("basePath", path)
             .schema(f"{FILE_DDL}, event_date DATE, label STRING").load(path))
    return _lines(files, "event_date", "label").select(
        F.to_timestamp(stamp, "yyyyMMddHHmm").alias("window_start"),
        "label",
        F.try_variant_get(F.try_parse_json("record"), "$.deviceid", "string").alias("deviceid"),
        "record",
        "event_date",
    )


def scan_archive(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """The archive as a five-column table (timestamp, deviceid, I, U, Tm) over all window folders.

    The schema is declared, never inferred; the epoch-seconds timestamp is read as a number and
    converted, and unknown fields are ignored. Optionally registers a temporary view. The folders' names are
    not made into columns, which would take longer than listing them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    df = (_lines(files).select(F.from_json("record", ARCHIVE_DDL).alias("r")).select("r.*")
          .select(epoch_to_timestamp(F.col("timestamp")).alias("timestamp"), "deviceid", "I", "U", "Tm"))
    if view:
        df.createOrReplaceTempView(view)
    return df
