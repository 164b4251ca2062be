"""Strict decoding of device payloads.

A payload is parsed once into Spark's VARIANT type. The JSON type of each field is then read
from the variant, so a quoted number is told apart from a number and an explicit null from an
absent key, without any Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time range in epoch seconds: 2000-01-01T00:00:00Z inclusive to
# 2100-01-01T00:00:00Z exclusive. Millisecond timestamps fall above it.
TS_MIN = 946684800
TS_MAX = 4102444800

METRICS = ("I", "U", "Tm")

# Reject reasons, in the order the tests are applied.
REASONS = ("malformed", "missing_deviceid", "missing_timestamp", "bad_timestamp", "bad_metric")

# A whole text that JSON would read as a number.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


# Follows the payload when it is parsed, to notice text after the first JSON value.
_LAST = "end of payload"


def parsed(payload: Column) -> Column:
    """An array of the payload's value and an end mark; NULL when the payload is not valid JSON.

    Spark's parser stops after the first value, so a payload is parsed as an element of an array:
    anything after its value then displaces the end mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_LAST}"]')))


def whole_value(text: Column) -> Column:
    """The value of a text that is exactly one JSON value, as VARIANT; NULL for any other text."""
    v = parsed(text)
    return F.when(F.try_variant_get(v, "$[1]", "string") == _LAST, F.try_variant_get(v, "$[0]", "variant"))


def json_type(v: Column, field: str) -> Column:
    """Type name of one top-level field: NULL when absent, 'VOID' for JSON null, else e.g. STRING."""
    return F.schema_of_variant(F.try_variant_get(v, f"$[0].{field}", "variant"))


def is_number(kind: Column) -> Column:
    return kind.rlike(_NUMBER_TYPES)


def is_object(payload: Column, v: Column) -> Column:
    """A payload is an object when it is one whole JSON value and its first non-blank character is '{'."""
    return (F.try_variant_get(v, "$[1]", "string") == _LAST) & F.startswith(
        F.ltrim(payload, F.lit(" \t\r\n")), F.lit("{"))


def reading_fields(payload: Column, v: Column) -> dict[str, Column]:
    """Typed fields and the reject reason (NULL for a valid reading) of one payload."""
    dev_kind = json_type(v, "deviceid")
    ts_kind = json_type(v, "timestamp")
    deviceid = F.try_variant_get(v, "$[0].deviceid", "string")
    ts = F.try_variant_get(v, "$[0].timestamp", "double")
    metric_kinds = {m: json_type(v, m) for m in METRICS}
    bad_metric = None
    for m, k in metric_kinds.items():
        cond = k.isNotNull() & (k != "VOID") & ~is_number(k)
        bad_metric = cond if bad_metric is None else (bad_metric | cond)
    reason = (
        F.when(~F.coalesce(is_object(payload, v), F.lit(False)), F.lit("malformed"))
        .when(dev_kind.isNull() | (dev_kind != "STRING") | (deviceid == ""), F.lit("missing_deviceid"))
        .when(ts_kind.isNull() | ~is_number(ts_kind), F.lit("missing_timestamp"))
        .when(F.isnan(ts) | (ts < TS_MIN) | (ts >= TS_MAX), F.lit("bad_timestamp"))
        .when(bad_metric, F.lit("bad_metric"))
    )
    out = {"reason": reason, "deviceid": deviceid, "ts_epoch": ts}
    for m in METRICS:
        out[m] = F.try_variant_get(v, f"$[0].{m}", "double")
    return out


def repaired_fields(payload: Column, v: Column, device_attr: Column) -> dict[str, Column]:
    """Typed fields of a rejected payload after its known faults are mended; ``repaired`` tells whether it is now valid.

    A device id that is absent or unusable is taken from the message's key attribute; numbers sent as
    text become numbers; times in milliseconds become seconds. Nothing else is guessed.
    """
    def number(field: str) -> Column:
        kind, text = json_type(v, field), F.try_variant_get(v, f"$[0].{field}", "string")
        sent_as_text = (kind == "STRING") & text.rlike(_JSON_NUMBER)
        return F.when(is_number(kind), F.try_variant_get(v, f"$[0].{field}", "double")).when(sent_as_text, text.try_cast("double"))

    own = F.when(json_type(v, "deviceid") == "STRING", F.try_variant_get(v, "$[0].deviceid", "string"))
    deviceid = F.when(F.length(own) > 0, own).when(F.length(device_attr) > 0, device_attr)
    sent = number("timestamp")
    ts = F.when((sent >= TS_MIN) & (sent < TS_MAX), sent).when((sent / 1000 >= TS_MIN) & (sent / 1000 < TS_MAX), sent / 1000)
    valid = F.coalesce(is_object(payload, v), F.lit(False)) & deviceid.isNotNull() & ts.isNotNull()
    out = {"deviceid": deviceid, "ts_epoch": ts}
    for m in METRICS:
        out[m] = number(m)
        valid &= out[m].isNotNull() | F.coalesce(json_type(v, m) == "VOID", F.lit(True))
    return out | {"repaired": valid}


def epoch_to_timestamp(seconds: Column) -> Column:
    """Fractional epoch seconds to a microsecond timestamp (truncated to the microsecond)."""
    return F.timestamp_seconds(seconds)
