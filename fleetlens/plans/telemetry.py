"""Telemetry jobs over the ``messages`` table: decode, window, archive, report and retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import daily
from fleetlens.operators import reports as rp
from fleetlens.operators import telemetry as tm
from fleetlens.operators.json_fields import field_catalog, json_objects
from fleetlens.session import work_path
from fleetlens.sources.archive import read_archive_records, scan_archive, write_archive
from fleetlens.sources.sinks import append_table, overwrite_partitions, write_messages
from fleetlens.sources.tables import load

AS_OF_DATE = "2025-04-11"
AS_OF = "2025-04-11T00:00:00Z"

# The archive query: readings and mean temperature per device over the archive table.
ARCHIVE_SUMMARY_SQL = "SELECT deviceid, count(*) AS count, avg(Tm) AS temp_avr FROM {table} GROUP BY deviceid"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "messages")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.parse_readings(_messages(spark, data_dir))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings decoded from the payloads, event time from the payload."""
    return readings(spark, data_dir)


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with their reason, landed in a quarantine table and read back."""
    path = work_path(spark, "quarantine")
    rejects = tm.reject_messages(_messages(spark, data_dir))
    append_table(rejects.withColumn("event_date", F.to_date("delivered_at")), path, ("event_date",))
    return spark.read.schema(rejects.schema).parquet(path).select("msg_id", "delivered_at", "payload", "reason")


def window_averages(spark: SparkSession, data_dir: str, size: str = "60 seconds") -> DataFrame:
    """Per device and minute: averages, sums and counts of I, U, Tm and load."""
    return tm.window_averages(readings(spark, data_dir), size=size)


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: number of readings and mean temperature."""
    return tm.device_summary(readings(spark, data_dir))


def label_windows(spark: SparkSession, data_dir: str, prefix: str = "engine") -> DataFrame:
    """Each minute holding readings, with its archive label and volume."""
    return tm.label_windows(readings(spark, data_dir), prefix=prefix)


def _write_minute_archive(spark: SparkSession, data_dir: str, prefix: str = "engine") -> str:
    path = work_path(spark, "archive")
    write_archive(tm.archive_rows(tm.classify_messages(_messages(spark, data_dir)), prefix=prefix), path)
    return path


def archive_windows(spark: SparkSession, data_dir: str, prefix: str = "engine") -> DataFrame:
    """Write the minute archive and return its records read back."""
    path = _write_minute_archive(spark, data_dir, prefix)
    return read_archive_records(spark, path).select("window_start", "label", "deviceid", "record")


def archive_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute archive, declare it as a five-column table and run the archive query."""
    path = _write_minute_archive(spark, data_dir)
    view = "archive_" + path.rsplit("-", 1)[-1]
    scan_archive(spark, path, view=view)
    return spark.sql(ARCHIVE_SUMMARY_SQL.format(table=view))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed quality: volume, repeats, rejects by reason and late readings."""
    return rp.ingest_quality_report(tm.classify_messages(_messages(spark, data_dir)))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per day."""
    return rp.approx_active_devices(readings(spark, data_dir))


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per device and day."""
    return rp.temperature_quantiles(readings(spark, data_dir))


def sustained_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overheating episodes: over 110 degrees for more than five consecutive minutes."""
    return rp.sustained_episodes(window_averages(spark, data_dir))


def fleet_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fleet line: activity, temperature and overheating."""
    r = readings(spark, data_dir)
    return rp.fleet_daily_health(r, rp.sustained_episodes(tm.window_averages(r)))


def device_last_seen(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                     silent_after: str = "24 hours") -> DataFrame:
    """First and last contact per device and whether it has gone silent."""
    return rp.device_last_seen(readings(spark, data_dir), as_of, silent_after)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early deliveries per device and event date."""
    return rp.late_arrivals(readings(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Mean daily operation and load per device over the three months before ``as_of``."""
    return rp.daily_report(window_averages(spark, data_dir), as_of)


def compare_periods(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE, offset_days: int = 3) -> DataFrame:
    """The daily report compared with the same device ``offset_days`` earlier."""
    return rp.compare_periods(daily_report(spark, data_dir, as_of), offset_days)


def refresh_report_into(spark: SparkSession, data_dir: str, table: str, as_of: str = AS_OF_DATE,
                        offset_days: int = 3) -> DataFrame:
    """Rebuild one report date of the report table at ``table``; other dates are untouched."""
    rows = compare_periods(spark, data_dir, as_of, offset_days).withColumn("report_date", F.to_date(F.lit(as_of)))
    overwrite_partitions(rows, table, ("report_date",))
    out = spark.read.schema(rows.schema).parquet(table).where(F.col("report_date") == F.to_date(F.lit(as_of)))
    return out.select("report_date", "deviceid", "day", "metric", "value", "earlier_value", "diff", "ratio")


def refresh_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE, offset_days: int = 3) -> DataFrame:
    """Rebuild the comparative report for one report date and read it back."""
    return refresh_report_into(spark, data_dir, work_path(spark, "report"), as_of, offset_days)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings encoded as UTF-8 JSON messages keyed by device, written to a message sink."""
    path = work_path(spark, "outbox")
    messages = tm.publish_readings(readings(spark, data_dir))
    write_messages(messages, path)
    return spark.read.schema(messages.schema).parquet(path).select("key", "value")


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with one row per message id, the earliest delivery."""
    return tm.drop_redeliveries(_messages(spark, data_dir))


def daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run for every date on which messages were delivered; returns the record of runs."""
    return daily.run_days(spark, _messages(spark, data_dir), work_path(spark, "daily"))


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all dates, then mend what can be mended in the quarantine; returns the recovered readings."""
    root = work_path(spark, "daily")
    daily.run_days(spark, _messages(spark, data_dir), root)
    return daily.recover_rejects(spark, root)


def json_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field in the feed's payloads and in JSON log lines, with its types and when it was seen."""
    feed = json_objects(_messages(spark, data_dir), "payload", F.lit("messages").alias("source"), F.col("delivered_at").alias("seen"))
    lines = json_objects(load(spark, data_dir, "log_entries"), "text_payload", F.lit("log_entries").alias("source"), F.col("ts").alias("seen"))
    return field_catalog(feed.unionByName(lines))


RETENTION_TIERS = (("raw", 10), ("averages", 92), ("archive", 1825))


def expire_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Apply the retention tiers to the raw, averages and archive tables built from the feed.

    The three tables are landed partitioned by date, the expired rows are removed from them (partitions
    that hold any are written again with the rows they keep), and the kept and expired counts per
    tier and date are returned: a date without kept rows has become empty.
    """
    from fleetlens.operators.retention import purge_table

    root = work_path(spark, "tiers")
    classified = tm.classify_messages(_messages(spark, data_dir)).where(F.col("reason").isNull())
    append_table(classified, f"{root}/decoded")  # payloads are decoded once for all tiers
    classified = spark.read.schema(classified.schema).parquet(f"{root}/decoded")
    valid = tm.readings_of(classified)
    tiers = {
        "raw": (valid.withColumn("event_date", F.to_date("event_time")), "event_time"),
        "averages": (tm.window_averages(valid).withColumn("event_date", F.to_date("window_start")), "window_start"),
        "archive": (tm.archive_rows(classified), "window_start"),
    }
    counts = []
    for tier, ttl in RETENTION_TIERS:
        df, tcol = tiers[tier]
        path = f"{root}/{tier}"
        append_table(df, path, ("event_date",))
        counts.append(purge_table(spark, path, tcol, ttl, as_of, tier))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def backfill_averages(spark: SparkSession, data_dir: str, date_from: str | None = None,
                      date_to: str | None = None) -> DataFrame:
    """Recompute minute averages for a date range and upsert them into the averages table.

    The table starts as what a zero-lateness stream keeps (readings delivered at most 60 s after
    their event time); the backfill replaces the windows of the range by key and is idempotent.
    """
    valid = readings(spark, data_dir)
    on_time = valid.where(F.unix_micros("delivered_at") - F.unix_micros("event_time") <= F.lit(60_000_000))
    table = work_path(spark, "averages")
    initial = tm.window_averages(on_time).withColumn("event_date", F.to_date("window_start"))
    append_table(initial, table, ("event_date",))
    backfill_into(spark, valid, table, date_from, date_to)
    return spark.read.parquet(table).select("deviceid", "window_start", "window_end", "readings", "I", "U", "Tm", "load")


def backfill_into(spark: SparkSession, valid: DataFrame, table: str, date_from: str | None,
                  date_to: str | None) -> None:
    """Merge fresh averages for ``[date_from, date_to]`` into the date-partitioned table at ``table``."""
    day = F.to_date("event_time")
    cond = F.lit(True)
    if date_from:
        cond = cond & (day >= F.to_date(F.lit(date_from)))
    if date_to:
        cond = cond & (day <= F.to_date(F.lit(date_to)))
    fresh = tm.window_averages(valid.where(cond)).withColumn("event_date", F.to_date("window_start"))
    current = spark.read.parquet(table)
    touched = fresh.select("event_date").distinct()
    in_range = current.join(touched, "event_date", "left_semi")
    merged = rp.merge_averages(in_range, fresh.select(*current.columns))
    # Materialise the merge before overwriting the partitions it was read from.
    merged = merged.checkpoint(eager=True)
    overwrite_partitions(merged, table, ("event_date",))


# ---- reference SQL (DuckDB) over the ``messages`` table ------------------------------------

# Valid readings: the same acceptance rules stated with DuckDB's JSON functions.
VALID_READINGS_CTE = """
WITH src AS (
  SELECT msg_id, delivered_at, payload, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM messages
), typed AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.deviceid') AS dtype, json_type(j, '$.timestamp') AS ttype,
         json_type(j, '$.I') AS itype, json_type(j, '$.U') AS utype, json_type(j, '$.Tm') AS mtype
  FROM src
), classified AS (
  SELECT msg_id, delivered_at, payload,
    CASE WHEN j IS NULL OR jt <> 'OBJECT' THEN 'malformed'
         WHEN dtype IS DISTINCT FROM 'VARCHAR' OR json_extract_string(j, '$.deviceid') = '' THEN 'missing_deviceid'
         WHEN ttype IS NULL OR ttype NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'missing_timestamp'
         WHEN TRY_CAST(json_extract(j, '$.timestamp') AS DOUBLE) < 946684800
           OR TRY_CAST(json_extract(j, '$.timestamp') AS DOUBLE) >= 4102444800 THEN 'bad_timestamp'
         WHEN coalesce(itype, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           OR coalesce(utype, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           OR coalesce(mtype, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_metric'
    END AS reason,
    json_extract_string(j, '$.deviceid') AS deviceid,
    TRY_CAST(json_extract(j, '$.timestamp') AS DOUBLE) AS ts_epoch,
    TRY_CAST(json_extract(j, '$.I') AS DOUBLE) AS "I",
    TRY_CAST(json_extract(j, '$.U') AS DOUBLE) AS "U",
    TRY_CAST(json_extract(j, '$.Tm') AS DOUBLE) AS "Tm"
  FROM typed
), readings AS (
  SELECT msg_id, delivered_at, deviceid, ts_epoch,
         make_timestamp(CAST(trunc(ts_epoch * 1000000) AS BIGINT)) AS event_time, "I", "U", "Tm"
  FROM classified WHERE reason IS NULL
)
"""

READINGS_SQL = VALID_READINGS_CTE + """
SELECT msg_id, delivered_at AT TIME ZONE 'UTC' AS delivered_at, deviceid, ts_epoch, event_time, "I", "U", "Tm"
FROM readings
"""

REJECTS_SQL = VALID_READINGS_CTE + """
SELECT msg_id, delivered_at AT TIME ZONE 'UTC' AS delivered_at, payload, reason FROM classified WHERE reason IS NOT NULL
"""

READINGS_PER_DEVICE_SQL = VALID_READINGS_CTE + """
SELECT deviceid, count(*) AS count, avg("Tm") AS temp_avr FROM readings GROUP BY deviceid
"""

MINUTE_AVERAGES_SQL = VALID_READINGS_CTE + """
, w AS (
  SELECT deviceid, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 60000000) AS window_start,
         "I", "U", "Tm", "U" * "I" AS load FROM readings
)
SELECT deviceid, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS readings,
  coalesce(sum("I") / nullif(count("I"), 0), 0.0) AS "I", coalesce(sum("U") / nullif(count("U"), 0), 0.0) AS "U",
  coalesce(sum("Tm") / nullif(count("Tm"), 0), 0.0) AS "Tm", coalesce(sum(load) / nullif(count(load), 0), 0.0) AS load,
  coalesce(sum("I"), 0.0) AS "I_sum", count("I") AS "I_count", coalesce(sum("U"), 0.0) AS "U_sum", count("U") AS "U_count",
  coalesce(sum("Tm"), 0.0) AS "Tm_sum", count("Tm") AS "Tm_count", coalesce(sum(load), 0.0) AS load_sum,
  count(load) AS load_count
FROM w GROUP BY deviceid, window_start
"""

MINUTE_LABELS_SQL = VALID_READINGS_CTE + """
, w AS (
  SELECT deviceid, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 60000000) AS window_start FROM readings
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
  'engine-' || strftime(window_start, '%Y%m%d%H%M') || '-' || strftime(window_start + INTERVAL 60 SECOND, '%Y%m%d%H%M')
    || '.json' AS label,
  count(*) AS readings, count(DISTINCT deviceid) AS devices
FROM w GROUP BY window_start
"""

LATE_READINGS_SQL = VALID_READINGS_CTE + """
, d AS (
  SELECT deviceid, CAST(event_time AS DATE) AS event_date,
         epoch_us(delivered_at) AS dus, epoch_us(event_time) AS eus FROM readings
)
SELECT deviceid, event_date, count(*) AS readings,
  count(*) FILTER (WHERE dus >= eus - eus % 60000000 + 60000000) AS late,
  count(*) FILTER (WHERE dus < eus) AS early, max((dus - eus) / 1e6) AS max_delay_s
FROM d GROUP BY deviceid, event_date
"""

FEED_QUALITY_SQL = VALID_READINGS_CTE + """
, c AS (
  SELECT c.msg_id, CAST(c.delivered_at AT TIME ZONE 'UTC' AS DATE) AS day, c.reason,
    CASE WHEN c.reason IS NULL AND epoch_us(c.delivered_at) >=
      (CAST(trunc(c.ts_epoch * 1000000) AS BIGINT) - CAST(trunc(c.ts_epoch * 1000000) AS BIGINT) % 60000000 + 60000000)
    THEN 1 ELSE 0 END AS is_late
  FROM classified c
)
SELECT day, count(*) AS rows, count(DISTINCT msg_id) AS distinct_ids, count(*) - count(DISTINCT msg_id) AS repeats,
  count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason = 'malformed') AS malformed,
  count(*) FILTER (WHERE reason = 'missing_deviceid') AS missing_deviceid,
  count(*) FILTER (WHERE reason = 'missing_timestamp') AS missing_timestamp,
  count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
  count(*) FILTER (WHERE reason = 'bad_metric') AS bad_metric,
  sum(is_late) AS late
FROM c GROUP BY day
"""

DEVICE_CONTACT_SQL = VALID_READINGS_CTE + """
SELECT deviceid, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS readings,
  count(DISTINCT CAST(event_time AS DATE)) AS active_days,
  (epoch_us(TIMESTAMP '2025-04-11 00:00:00') - epoch_us(max(event_time))) > 86400000000 AS silent
FROM readings WHERE event_time <= TIMESTAMP '2025-04-11 00:00:00' GROUP BY deviceid
"""

DAILY_OPERATION_SQL = VALID_READINGS_CTE + """
SELECT deviceid, CAST(event_time AS DATE) AS day, count(*) AS readings, avg("I") AS "I", avg("U") AS "U",
  avg("Tm") AS "Tm", avg("U" * "I") AS load
FROM readings
WHERE CAST(event_time AS DATE) >= DATE '2025-04-11' - INTERVAL 3 MONTH AND CAST(event_time AS DATE) < DATE '2025-04-11'
GROUP BY deviceid, CAST(event_time AS DATE)
"""

OVERHEAT_EPISODES_SQL = VALID_READINGS_CTE + """
, m AS (
  SELECT deviceid, (epoch_us(event_time) - epoch_us(event_time) % 60000000) // 60000000 AS minute_idx,
         coalesce(avg("Tm"), 0.0) AS tm
  FROM readings GROUP BY 1, 2
), hot AS (
  SELECT *, minute_idx - row_number() OVER (PARTITION BY deviceid ORDER BY minute_idx) AS grp FROM m WHERE tm > 110
)
SELECT deviceid, make_timestamp(min(minute_idx) * 60000000) AS started_at,
  make_timestamp((max(minute_idx) + 1) * 60000000) AS ended_at, count(*) AS windows, max(tm) AS peak
FROM hot GROUP BY deviceid, grp HAVING count(*) >= 6
"""


def overheat_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-15T00:00:00Z") -> DataFrame:
    """Per device and minute after ``cutoff``: probability of an overheating alert within the next hour.

    The model is trained on the minutes before ``cutoff`` and scored on the held-out minutes.
    """
    from fleetlens.operators.forecast import overheat_forecast as forecast

    averages = window_averages(spark, data_dir)
    scores, _ = forecast(averages, rp.sustained_episodes(averages), cutoff)
    return scores
