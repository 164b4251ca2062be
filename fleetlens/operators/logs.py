"""Log analytics: filters, routed exports, log-based metrics and container log tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.readings import is_number, is_object, parsed
from fleetlens.functions.windows import window_start

# The audit activity log of a project, as the suffix of its log name.
ACTIVITY_SUFFIX = "/logs/cloudaudit.googleapis.com%2Factivity"
# Prefix of the lines the telemetry pipeline logs for each minute average.
AVERAGE_LINE_PREFIX = "Engine_avr: "

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def field(path: str) -> Column:
    """A nested field by dotted path, e.g. ``resource.type`` or ``proto_payload.method_name``."""
    return F.col(path)


def filter_logs(logs: DataFrame, equals: Sequence[tuple[str, str]] = (),
                contains: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Entries passing every exact equality and every case-insensitive substring test.

    A NULL or missing field fails its test (a NULL predicate drops the row). The equality tests
    are plain column comparisons, so they are pushed into the Parquet scan, nested fields too.
    """
    out = logs
    for path, value in equals:
        out = out.where(field(path) == F.lit(value))
    for path, text in contains:
        out = out.where(F.lower(field(path)).contains(text.lower()))
    return out


def log_id(log_name: Column) -> Column:
    """The log id after ``/logs/``, percent-decoded (``cloudaudit.googleapis.com/activity``)."""
    return F.try_url_decode(F.substring_index(log_name, "/logs/", -1))


def match_sinks(logs: DataFrame, sinks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per entry and sink whose filter matches it (entries matching no sink vanish)."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in sinks]))
    return logs.select("*", F.explode(names).alias("sink"))


def default_sinks() -> list[tuple[str, Column]]:
    """The two exports: compute instance activity and storage bucket activity."""
    activity = F.col("log_name").endswith(ACTIVITY_SUFFIX)
    return [
        ("compute_admin_activity", (F.col("resource.type") == "gce_instance") & activity),
        ("bucket_activity", (F.col("resource.type") == "gcs_bucket") & activity),
    ]


def routed_rows(logs: DataFrame, sinks: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Whole entries tagged with their sink, log id, UTC date and hour, ready for an hourly export."""
    routed = match_sinks(logs, sinks or default_sinks())
    return routed.select(
        "sink", log_id(F.col("log_name")).alias("log_id"),
        F.to_date("ts").alias("date"), F.hour("ts").alias("hour_of_day"),
        F.date_trunc("hour", "ts").alias("hour"), *logs.columns)


def log_value_metric(logs: DataFrame, size: str = "60 seconds", prefix: str = AVERAGE_LINE_PREFIX, label: str = "deviceid",
                     label_pattern: str = r"'deviceid': '([^']*)'", value: str = "Tm",
                     value_pattern: str = r"'Tm': (-?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)") -> DataFrame:
    """Count, min, max and mean of a number in log lines, per label found in the line and window.

    The first group of each pattern is what it finds; lines that begin otherwise or lack one are left out.
    The defaults read the temperature per device from logged averages.
    """
    text = F.col("text_payload")
    parsed_lines = logs.where(F.startswith(text, F.lit(prefix))).select(
        "ts", F.when(text.rlike(label_pattern), F.regexp_extract(text, label_pattern, 1)).alias(label),
        F.when(text.rlike(value_pattern), F.regexp_extract(text, value_pattern, 1)).try_cast("double").alias("_value"))
    return (parsed_lines.where(F.col(label).isNotNull() & F.col("_value").isNotNull())
            .groupBy(label, window_start(F.col("ts"), size).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("count"), F.min("_value").alias(f"min_{value}"), F.max("_value").alias(f"max_{value}"),
                 F.avg("_value").alias(f"avg_{value}")))


# First entries of operations that create compute instances.
CREATED_MACHINES = """resource.type = 'gce_instance' AND operation.first
    AND contains(lower(proto_payload.method_name), 'compute.instances.insert')"""
MACHINE_LABELS = {"zone": "zone", "project_id": "project_id"}


def log_count_metric(logs: DataFrame, size: str = "1 hour", where: str = CREATED_MACHINES,
                     labels: Mapping[str, str] = MACHINE_LABELS) -> DataFrame:
    """Entries that meet the condition per window and labels; repeated entries count once.

    ``where`` is a SQL condition; ``labels`` maps result columns to the keys of resource labels.
    """
    columns = [F.try_element_at(F.col("resource.labels"), F.lit(key)).alias(name) for name, key in labels.items()]
    rows = logs.where(F.expr(where)).select("insert_id", window_start(F.col("ts"), size).alias("window_start"), *columns)
    return rows.groupBy("window_start", *labels).agg(F.count_distinct("insert_id").alias("count"))


def container_lines(logs: DataFrame) -> DataFrame:
    """Container stdout entries as a searchable table; ``<counter>: <text>`` lines are split."""
    line = F.col("text_payload")
    trimmed = F.trim(line, F.lit(" \t\r\n"))
    is_counter = F.coalesce(trimmed.rlike(r"(?s)^[0-9]+: .*$"), F.lit(False))
    return logs.where(F.col("resource.type") == "k8s_container").select(
        "insert_id", "ts",
        F.try_element_at(F.col("resource.labels"), F.lit("namespace_name")).alias("namespace"),
        F.try_element_at(F.col("resource.labels"), F.lit("pod_name")).alias("pod"),
        line.alias("line"),
        F.when(is_counter, F.regexp_extract(trimmed, r"(?s)^([0-9]+): ", 1).try_cast("bigint")).alias("counter"),
        F.when(is_counter, F.trim(F.regexp_extract(trimmed, r"(?s)^[0-9]+: (.*)$", 1), F.lit(" \t\r\n")))
        .alias("stamp"),
    )


# Result columns with their path in the line and how they are read.
LINE_FIELDS = {"level": ("$.level", "text"), "msg": ("$.msg", "text"), "batch_id": ("$.batch.id", "integer"),
               "first_item": ("$.batch.items[0]", "integer"), "data": ("$.data", "base64")}


def extract_fields(logs: DataFrame, fields: Mapping[str, tuple[str, str]] = LINE_FIELDS, text: str = "text_payload",
                   keep: Sequence[str] = ("insert_id",)) -> DataFrame:
    """Typed columns from texts that are one JSON object, by path.

    A field is read as ``text``, ``integer``, ``number``, ``boolean`` or ``base64`` (decoded, as UTF-8 text).
    A missing path, another type or bad base64 gives NULL for that column only.
    """
    v = F.col("_v")

    def column(path: str, kind: str) -> Column:
        path = "$[0]" + path.removeprefix("$")
        found = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        if kind == "integer":
            return F.when(found.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))
        if kind == "number":
            return F.when(is_number(found), F.try_variant_get(v, path, "double"))
        if kind == "boolean":
            return F.when(found == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
        value = F.when(found == "STRING", F.try_variant_get(v, path, "string"))
        if kind == "text":
            return value
        decoded = F.try_to_binary(value, F.lit("base64"))
        return F.when(F.is_valid_utf8(decoded), decoded.cast("string"))

    # One-row generator: the object filter stays above it, so the JSON is parsed once per row.
    found = F.inline(F.array(F.struct(F.coalesce(is_object(F.col(text), v), F.lit(False)).alias("_is_object"),
                                      *[column(*how).alias(name) for name, how in fields.items()])))
    return logs.withColumn("_v", parsed(F.col(text))).select(*keep, found).where("_is_object").drop("_is_object")


# Result columns with the array of a role's rule that each is taken from.
RULE_ARRAYS = {"api_group": "api_groups", "resource": "resources", "verb": "verbs"}


def flatten_records(records: DataFrame, array: str = "rules", each: Mapping[str, str] = RULE_ARRAYS, whole: Sequence[str] = ("resource_names",),
                    position: str = "rule_pos", keep: Sequence[str] = ("kind", "namespace", "role")) -> DataFrame:
    """One row per element of an array of structs and per combination of the elements of its own arrays.

    ``each`` maps result columns to those inner arrays, ``whole`` names fields returned as they are, and
    ``position`` the column with the element's place, from 0. Empty arrays give no rows.
    """
    rows = records.select(*keep, F.posexplode(array).alias("_at", "_element"))
    for name, inner in each.items():
        rows = rows.withColumn(name, F.explode(F.col("_element")[inner]))
    return rows.select(*keep, F.col("_at").cast("int").alias(position), *each, *[F.col("_element")[c].alias(c) for c in whole])


def dedup_entries(logs: DataFrame) -> DataFrame:
    """One row per ``insert_id``; repeated entries are exact copies."""
    return logs.dropDuplicates(["insert_id"])


def operation_durations(logs: DataFrame) -> DataFrame:
    """First and last entry of each multi-entry operation, and the time between them."""
    ops = logs.where(F.col("operation.id").isNotNull()).select(
        F.col("operation.id").alias("operation_id"), "insert_id", "ts",
        F.col("proto_payload.method_name").alias("method_name"),
        F.col("operation.first").alias("is_first"), F.col("operation.last").alias("is_last"))
    g = ops.groupBy("operation_id").agg(
        F.min_by("method_name", F.struct("ts", "insert_id")).alias("method_name"),
        F.min(F.when(F.col("is_first"), F.col("ts"))).alias("started_at"),
        F.max(F.when(F.col("is_last"), F.col("ts"))).alias("ended_at"),
        F.count_distinct("insert_id").alias("entries"))
    dur = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return g.select("operation_id", "method_name", "started_at", "ended_at", "entries", dur.alias("duration_s"))


def principal_activity(logs: DataFrame) -> DataFrame:
    """Per UTC day, principal and service: calls, failures and distinct methods."""
    calls = dedup_entries(logs.where(F.col("proto_payload").isNotNull()))
    status = F.col("proto_payload.status_code")
    return calls.groupBy(F.to_date("ts").alias("day"), F.col("proto_payload.principal").alias("principal"),
                         F.col("proto_payload.service_name").alias("service_name")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(status.isNotNull() & (status != 0)).alias("failures"),
        F.count_distinct("proto_payload.method_name").alias("methods"))


def is_error_line() -> Column:
    """Container lines that report an error, by severity or by their text."""
    return (F.coalesce(F.upper("severity") == "ERROR", F.lit(False))
            | F.coalesce(F.startswith(F.col("text_payload"), F.lit("panic:")), F.lit(False)))


def container_error_summary(logs: DataFrame) -> DataFrame:
    """Per UTC hour, namespace and pod: container lines and error lines."""
    rows = dedup_entries(logs.where(F.col("resource.type") == "k8s_container"))
    return rows.groupBy(
        F.date_trunc("hour", "ts").alias("hour"),
        F.try_element_at(F.col("resource.labels"), F.lit("namespace_name")).alias("namespace"),
        F.try_element_at(F.col("resource.labels"), F.lit("pod_name")).alias("pod")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_error_line()).alias("errors"))


def resource_changes(exported: DataFrame) -> DataFrame:
    """Who changed each resource, in order: exported audit entries numbered per resource by time, then id.

    ``previous_principal`` made the change before. Repeated entries count once; failed calls are listed too.
    """
    call = F.col("proto_payload")
    entries = (exported.where(call.resource_name.isNotNull())
               .select(call.resource_name.alias("resource_name"), "insert_id", "sink", "ts", "severity", call.principal.alias("principal"),
                       call.method_name.alias("method_name"), call.status_code.alias("status_code")).dropDuplicates(["insert_id"]))
    order = Window.partitionBy("resource_name").orderBy("ts", "insert_id")
    return entries.select("resource_name", F.row_number().over(order).cast("long").alias("change"), *entries.columns[1:],
                          F.lag("principal").over(order).alias("previous_principal"))
