"""Link tool calls to their results, order them, check their arguments and write canonical JSON.

Everything here is DataFrame operations on Spark's VARIANT type; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.readings import whole_value
from fleetlens.llm.tables import landed

# Names of argument types and the SQL types that Spark reports for such JSON values.
_JSON_TYPES = {"string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
               "array": "ARRAY.*", "object": "OBJECT.*"}


def canonical_json(text: Column) -> Column:
    """JSON text with keys in order and no spare white space; null if it is not one valid JSON value."""
    return F.to_json(whole_value(text))


def _steps(calls: DataFrame) -> DataFrame:
    """``step`` of each call: how many calls it waits for, one after the other; null if it waits for itself.

    Each round keeps the calls that wait for one of the last round, so there are as many rounds as
    the longest chain has calls. A round that loses no call has found cycles.
    """
    keys = ["conv_id", "call_id"]
    waits = (calls.select(*keys, F.explode("after").alias("other")).distinct()
             .join(calls.select("conv_id", F.col("call_id").alias("other")).distinct(), ["conv_id", "other"], "left_semi"))
    waits = landed(waits, "call-order")
    steps, left, before = None, waits.select(*keys).distinct(), None
    step = 1
    while True:
        left = landed(left, "call-order")
        n = left.count()
        if not n:
            return steps
        last = n == before
        found = left.withColumn("step", F.lit(None if last else step).cast("int")).withColumn("cycle", F.lit(last))
        steps = found if steps is None else steps.unionByName(found)
        if last:
            return steps
        before, step = n, step + 1
        ahead = left.select("conv_id", F.col("call_id").alias("other"))
        left = waits.join(ahead, ["conv_id", "other"], "left_semi").select(*keys).distinct()


def _problems(given: Column, wanted: Column) -> Column:
    """What is wrong with a map of argument values under a list of (name, type, required)."""
    def wrong(p: Column) -> Column:
        value = F.schema_of_variant(given[p["name"]])
        matches = F.lit(False)
        for name, pattern in _JSON_TYPES.items():
            matches = matches | ((p["type"] == name) & value.rlike(f"^{pattern}$"))
        return F.map_contains_key(given, p["name"]) & ~F.coalesce(matches, F.lit(False))

    missing = F.transform(F.filter(wanted, lambda p: p["required"] & ~F.map_contains_key(given, p["name"])), lambda p: F.concat(F.lit("missing "), p["name"]))
    mistyped = F.transform(F.filter(wanted, wrong), lambda p: F.concat(p["name"], F.lit(" is not "), p["type"]))
    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(wanted, lambda p: p["name"])), lambda k: F.concat(F.lit("unknown "), k))
    return F.concat(missing, mistyped, F.array_sort(unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result without a call, with a canonical JSON ``message``.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text), after (ids of calls whose results it uses).
    ``results``: conv_id, call_id, turn, content. ``tools``: name, parameters (array of name, type, required).
    Other columns are ignored.

    ``conv_id, step, turn, call_id`` order the calls of a conversation so that each follows what it
    waits for: ``step`` is 0 for calls that wait for none, and null for calls in or behind a cycle, which
    come last. Ids of unknown calls are not waited for. ``problems`` lists what is wrong: arguments that
    are no JSON object, missing, mistyped or unknown, unknown tools, cycles, a missing result or call. Of
    several results for one id the earliest counts. A call without an id is linked with nothing. Repeated
    calls are returned as often as given.
    """
    keys = ["conv_id", "call_id"]
    calls = calls.select(*keys, "turn", "name", "arguments", "after")
    first = results.where(F.col("call_id").isNotNull()).groupBy(*keys).agg(F.min(F.struct("turn", "content")).alias("answer"))
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = calls.join(first, keys, "left").join(schemas, "name", "left")
    steps = _steps(calls.where(F.col("call_id").isNotNull()))
    if steps is None:
        linked = linked.withColumn("step", F.lit(0)).withColumn("cycle", F.lit(False))
    else:
        latest = steps.groupBy(*keys).agg(F.max("step").alias("known"), F.max("cycle").alias("cycle"))
        linked = (linked.join(latest, keys, "left").withColumn("cycle", F.coalesce("cycle", F.lit(False)))
                  .withColumn("step", F.when(~F.col("cycle"), F.coalesce("known", F.lit(0)))))
    parsed = whole_value(F.col("arguments"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, parsed.cast("map<string,variant>"))
    none = F.array().cast("array<string>")
    problems = F.concat(
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(~is_object, F.array(F.lit("arguments are not a JSON object"))).otherwise(_problems(given, F.col("parameters"))),
        F.when(F.col("cycle"), F.array(F.lit("waits for itself"))).otherwise(none),
        F.when(F.col("answer").isNull(), F.array(F.lit("no result"))).otherwise(none))
    quoted = F.coalesce(F.to_json(F.to_variant_object(F.array("arguments"))), F.lit("[null]"))
    message = F.concat(
        F.lit('{"arguments":'), F.coalesce(canonical_json(F.col("arguments")), F.regexp_extract(quoted, r"(?s)^\[(.*)\]$", 1)), F.lit(","),
        F.substring(F.to_json(F.struct(F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result")), {"ignoreNullFields": "false"}), 2, 2 ** 31 - 1))
    rows = linked.select("conv_id", "step", "turn", "call_id", "name", problems.alias("problems"), message.alias("message"))
    lost = (results.join(calls.select(*keys).distinct(), keys, "left_anti")
            .select("conv_id", F.lit(None).cast("int").alias("step"), "turn", "call_id", F.lit(None).cast("string").alias("name"),
                    F.array(F.lit("no call")).alias("problems"),
                    F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result")), {"ignoreNullFields": "false"}).alias("message")))
    return rows.unionByName(lost)
