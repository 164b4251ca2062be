"""Device telemetry: decode the feed, window it, summarise it and archive it.

Every function takes and returns DataFrames, so the same code serves batch jobs and
streaming queries wherever Spark allows the operation on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.readings import METRICS, epoch_to_timestamp, parsed, reading_fields, repaired_fields
from fleetlens.functions.windows import window_end, window_label, window_start

READING_COLUMNS = ["msg_id", "delivered_at", "deviceid", "ts_epoch", "event_time", "I", "U", "Tm"]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode each message once and attach the typed fields and a reject ``reason``.

    ``reason`` is NULL for a valid reading. The payload is parsed a single time into a VARIANT
    column and every field test reads that value. The decoded fields leave through a one-row
    ``inline`` generator: filters on them (``reason IS NULL``) then stay above it, instead of
    being pushed below the parse and re-parsing the JSON once per field test.
    """
    staged = messages.withColumn("_v", parsed(F.col("payload")))
    fields = reading_fields(F.col("payload"), F.col("_v"))
    decoded = F.inline(F.array(F.struct(*[c.alias(k) for k, c in fields.items()])))
    return (staged.select(*messages.columns, decoded)
            .withColumn("event_time", F.when(F.col("reason").isNull(), epoch_to_timestamp(F.col("ts_epoch")))))


def parse_readings(messages: DataFrame) -> DataFrame:
    """Valid readings, one row per message row, with event time taken from the payload."""
    return readings_of(classify_messages(messages))


def readings_of(classified: DataFrame) -> DataFrame:
    """The valid readings among decoded messages."""
    return classified.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become readings, with the first failing test as ``reason``."""
    return (classify_messages(messages).where(F.col("reason").isNotNull())
            .select("msg_id", "delivered_at", "payload", "reason"))


def repair_messages(rejects: DataFrame) -> DataFrame:
    """Rejected messages with their fields after repair and whether they are now valid readings (``repaired``)."""
    v = F.col("_v")
    fields = repaired_fields(F.col("payload"), v, F.col("device_attr"))
    decoded = F.inline(F.array(F.struct(*[c.alias(k) for k, c in fields.items()])))
    return (rejects.withColumn("_v", parsed(F.col("payload"))).select(*rejects.columns, decoded)
            .withColumn("event_time", F.when(F.col("repaired"), epoch_to_timestamp(F.col("ts_epoch")))))


def with_load(readings: DataFrame) -> DataFrame:
    """Add the per-reading electrical load U*I (NULL unless both are present)."""
    return readings.withColumn("load", F.col("U") * F.col("I"))


def window_averages(readings: DataFrame, key: str | tuple[str, ...] = "deviceid", time_col: str = "event_time",
                    metrics: tuple[str, ...] = METRICS + ("load",), size: str = "60 seconds") -> DataFrame:
    """Per key and tumbling event-time window: mean of each metric over the readings that have it.

    A metric absent from every reading of a window averages to 0.0; its sum and count are
    returned too, so later roll-ups (daily reports) can re-weight exactly. The aggregation is
    split into a map-side partial step and a final step, so a hot device only ships one partial
    row per task and window.
    """
    df = with_load(readings) if "load" in metrics and "load" not in readings.columns else readings
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in metrics:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_count")]
    # An event-time window (not a derived column) keeps the grouping valid on a watermarked stream.
    keys = (key,) if isinstance(key, str) else key
    g = (df.groupBy(*keys, F.window(F.col(time_col), size).alias("_w")).agg(*aggs)
         .withColumn("window_start", F.col("_w.start")).withColumn("window_end", window_end(F.col("window_start"), size)))
    return _averaged(g, keys, metrics)


def _averaged(sums: DataFrame, keys: tuple[str, ...], metrics: tuple[str, ...]) -> DataFrame:
    cols = [*keys, "window_start", "window_end", "readings"]
    cols += [F.coalesce(F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_count")), F.lit(0.0)).alias(m)
             for m in metrics]
    for m in metrics:
        cols += [F.coalesce(F.col(f"{m}_sum"), F.lit(0.0)).alias(f"{m}_sum"), F.col(f"{m}_count")]
    return sums.select(*cols)


def merged_windows(parts: DataFrame, metrics: tuple[str, ...] = METRICS + ("load",)) -> DataFrame:
    """One row per device and window from averages of several batches, as if taken over all their readings."""
    sums = [F.sum(c).alias(c) for c in ("readings", *(f"{m}_{kind}" for m in metrics for kind in ("sum", "count")))]
    return _averaged(parts.groupBy("deviceid", "window_start", "window_end").agg(*sums), ("deviceid",), metrics)


def newest_readings(readings: DataFrame) -> DataFrame:
    """Per device the sum of ``readings`` and the values of its newest reading; of equal times the larger ``msg_id`` counts."""
    newest = F.max_by(F.struct("ts_epoch", "msg_id", *METRICS), F.struct("ts_epoch", "msg_id")).alias("_newest")
    return readings.groupBy("deviceid").agg(F.sum("readings").alias("readings"), newest).select("deviceid", "readings", "_newest.*")


def device_summary(readings: DataFrame, key: str = "deviceid") -> DataFrame:
    """Per device: number of readings and mean temperature (NULL when no reading has one)."""
    return readings.groupBy(key).agg(F.count(F.lit(1)).alias("count"), F.avg("Tm").alias("temp_avr"))


def label_windows(readings: DataFrame, prefix: str = "engine", size: str = "60 seconds") -> DataFrame:
    """Each UTC window holding readings, named with its archive label, with volume figures."""
    start = window_start(F.col("event_time"), size).alias("window_start")
    g = readings.groupBy(start).agg(F.count(F.lit(1)).alias("readings"),
                                    F.count_distinct("deviceid").alias("devices"))
    end = window_end(F.col("window_start"), size)
    return g.select("window_start", end.alias("window_end"),
                    window_label(F.col("window_start"), end, prefix).alias("label"), "readings", "devices")


def archive_rows(classified: DataFrame, prefix: str = "engine", size: str = "60 seconds") -> DataFrame:
    """Valid readings shaped for the minute archive: date, window, label and the record text.

    The record is the payload as delivered, so unknown fields survive. JSON allows line breaks
    only between tokens, so any CR/LF is folded into a space to keep one record per line.
    """
    valid = classified.where(F.col("reason").isNull())
    start = window_start(F.col("event_time"), size)
    return valid.select(
        F.to_date(start).alias("event_date"),
        start.alias("window_start"),
        window_label(start, window_end(start, size), prefix).alias("label"),
        F.col("deviceid"),
        F.regexp_replace(F.col("payload"), "[\\r\\n]", " ").alias("record"),
    )


def publish_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as UTF-8 JSON keyed by device, for a message sink.

    The value holds ``timestamp`` (epoch seconds), ``deviceid`` and each non-null metric;
    ``to_json`` drops null fields, so absent metrics stay absent.
    """
    body = F.struct(F.col("ts_epoch").alias("timestamp"), F.col("deviceid"), *[F.col(m) for m in METRICS])
    return readings.select(F.col("deviceid").alias("key"),
                           F.encode(F.to_json(body), "UTF-8").alias("value"))


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per broker message id: the earliest delivery.

    Copies share id, key attribute and payload, so only ``delivered_at`` is chosen. The group
    by ``msg_id`` pre-aggregates map-side, so repeated deliveries collapse before the shuffle.
    """
    return (messages.groupBy("msg_id")
            .agg(F.any_value("device_attr").alias("device_attr"),
                 F.min("delivered_at").alias("delivered_at"),
                 F.any_value("payload").alias("payload"))
            .select("msg_id", "device_attr", "delivered_at", "payload"))
