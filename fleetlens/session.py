"""Session construction and the shared work folder for sinks written by jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "fleetlens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job in this package assumes.

    All times are UTC, adaptive execution is on (coalescing small shuffle partitions, splitting
    skewed join partitions, and turning small joins into broadcasts only after measuring them),
    and Arrow is used for the few pandas-based steps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_settings(spark: SparkSession) -> None:
    """Settings that results depend on: times in UTC, and the last value of a key that a JSON object repeats."""
    for name, value in (("spark.sql.session.timeZone", UTC), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and landed tables.

    It is the folder named by ``spark.checkpoint.dir`` or set on the context; there is no
    default, since a machine's own folder would not be shared.
    """
    base = None
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        base = None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("No shared folder configured: set spark.checkpoint.dir to a location every "
                           "executor can reach before running jobs that write tables.")
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job; never reused between runs."""
    return f"{shared_root(spark)}/fleetlens/{name}-{uuid.uuid4().hex[:12]}"
