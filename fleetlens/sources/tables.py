"""Batch scans of the standard tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import schema_of
from fleetlens.session import ensure_settings


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table as Parquet with its declared schema.

    Column pruning and filter pushdown reach the Parquet reader because callers only select
    and filter on the returned DataFrame.
    """
    ensure_settings(spark)
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job keeps under ``path``; without rows as long as nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can watch for one table, whether it is stored as a file or a folder.

    The pattern form lets the stream source accept a single Parquet file as well as a folder of
    part files that keeps growing.
    """
    return f"{table_path(data_dir, name)}*"
