"""Service-mesh request logs: routing, traffic splits, rollout shares, quotas and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Gateway routes in priority order: (kind, pattern, backend). Regex routes rewrite the path to
# '/' plus their first capture group.
DEFAULT_ROUTES: Sequence[tuple[str, str, str]] = (
    ("exact", "/productpage", "productpage"),
    ("prefix", "/static", "productpage"),
    ("exact", "/login", "productpage"),
    ("exact", "/logout", "productpage"),
    ("prefix", "/api/v1/products", "productpage"),
    ("regex", "^/reviews/(.*)$", "reviews"),
    ("regex", "^/ratings/(.*)$", "ratings"),
)

# Rate-limit quotas, first match wins: (destination, source or None, max_amount, seconds).
DEFAULT_QUOTAS: Sequence[tuple[str | None, str | None, int, int]] = (
    ("reviews", None, 1, 5),
    ("productpage", "10.28.11.20", 500, 1),
    ("productpage", None, 2, 5),
    (None, None, 500, 1),
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; a retried request logged twice is an exact copy."""
    return requests.dropDuplicates(["request_id"])


def classify_routes(requests: DataFrame, routes: Sequence[tuple[str, str, str]] = DEFAULT_ROUTES,
                    default: str = "default") -> DataFrame:
    """Backend, route number (1-based priority; NULL for the default) and rewritten path per request.

    Matching uses the path up to the first '?', case-sensitive and undecoded.
    """
    path = F.substring_index(F.col("path"), "?", 1)
    backend: Column | None = None
    route: Column | None = None
    rewritten: Column | None = None
    for i, (kind, pattern, target) in enumerate(routes, start=1):
        if kind == "exact":
            hit = path == F.lit(pattern)
            rw = path
        elif kind == "prefix":
            hit = F.startswith(path, F.lit(pattern))
            rw = path
        else:
            hit = path.rlike(pattern)
            rw = F.concat(F.lit("/"), F.regexp_extract(path, pattern, 1))
        backend = F.when(hit, F.lit(target)) if backend is None else backend.when(hit, F.lit(target))
        route = F.when(hit, F.lit(i)) if route is None else route.when(hit, F.lit(i))
        rewritten = F.when(hit, rw) if rewritten is None else rewritten.when(hit, rw)
    return requests.select("request_id", backend.otherwise(F.lit(default)).alias("backend"),
                           route.alias("route"), rewritten.otherwise(path).alias("rewritten"))


def hash_bucket(key: Column, buckets: int = 10_000) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 key as an unsigned number, modulo ``buckets``."""
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(buckets)).cast("int")


def weighted_split(requests: DataFrame, weights: Sequence[tuple[str, float]] = (("v1", 50), ("v3", 50)),
                   key: str = "user_key") -> DataFrame:
    """Stable variant per key: the first variant whose cumulative weight exceeds the key's bucket."""
    users = requests.where(F.col(key).isNotNull()).select(key).distinct()
    b = hash_bucket(F.col(key))
    variant: Column | None = None
    cum = 0.0
    for name, pct in weights:
        cum += pct
        cond = b < F.lit(int(round(cum * 100)))
        variant = F.when(cond, F.lit(name)) if variant is None else variant.when(cond, F.lit(name))
    return users.select(F.col(key), b.alias("bucket"), variant.alias("variant"))


def canary_traffic_share(requests: DataFrame) -> DataFrame:
    """Daily share of each destination's requests served by each version (NULL version = unknown)."""
    rows = distinct_requests(requests)
    g = rows.groupBy(F.to_date("ts").alias("day"), "destination",
                     F.coalesce("version", F.lit("unknown")).alias("version")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"))
    total = F.sum("requests").over(Window.partitionBy("day", "destination"))
    return g.withColumn("share", F.col("requests") / total)


def audit_quota(requests: DataFrame, quotas: Sequence[tuple[str | None, str | None, int, int]] = DEFAULT_QUOTAS
                ) -> DataFrame:
    """Each request's position within its quota window and whether it exceeded the quota.

    The first matching quota applies; windows are fixed and epoch-aligned to the quota's
    duration. The window partition is (quota, source, destination, version, window): its size
    is bounded by the request rate times the window length, so a hot client stays bounded.
    """
    rows = distinct_requests(requests)
    source = F.coalesce(F.col("x_forwarded_for"), F.lit("unknown"))
    qid: Column | None = None
    for i, (dest, src, _, _) in enumerate(quotas):
        cond = F.lit(True)
        if dest is not None:
            cond = cond & (F.col("destination") == dest)
        if src is not None:
            cond = cond & (source == src)
        qid = F.when(cond, F.lit(i)) if qid is None else qid.when(cond, F.lit(i))
    amount = F.element_at(F.array(*[F.lit(q[2]) for q in quotas]), F.col("_q") + 1)
    seconds = F.element_at(F.array(*[F.lit(q[3]) for q in quotas]), F.col("_q") + 1)
    r = rows.select("request_id", "ts", "destination", F.coalesce("version", F.lit("unknown")).alias("_ver"),
                    source.alias("quota_source"), qid.alias("_q"))
    micros = F.unix_micros("ts")
    size = seconds.cast("bigint") * 1_000_000
    r = r.withColumn("window_start", F.timestamp_micros(micros - F.pmod(micros, size))).withColumn(
        "max_amount", amount.cast("int"))
    w = Window.partitionBy("_q", "quota_source", "destination", "_ver", "window_start").orderBy("ts", "request_id")
    pos = F.row_number().over(w)
    return r.select("request_id", "quota_source", "window_start", pos.cast("bigint").alias("position"),
                    "max_amount", (pos > F.col("max_amount")).alias("over"))


def route_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily latency percentiles per destination and version, exact count and mean."""
    rows = distinct_requests(requests)
    g = rows.groupBy(F.to_date("ts").alias("day"), "destination",
                     F.coalesce("version", F.lit("unknown")).alias("version")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return g.select("day", "destination", "version", "n", "mean", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
