"""Network audits over flow logs: subnet lookup, firewall verdicts and reachability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.net import cidr_bounds, cidr_low, cidr_prefix, ipv4_to_long, masked


# ---- subnets --------------------------------------------------------------------------------

def subnet_keys(subnets: DataFrame) -> DataFrame:
    """Subnets keyed by (network, prefix length, network address); ties keep the smaller name."""
    rows = subnets.select("network", "subnet", cidr_prefix(F.col("ip_range")).alias("plen"),
                          cidr_low(F.col("ip_range")).alias("addr"))
    return rows.where(F.col("plen").isNotNull() & F.col("addr").isNotNull()).groupBy(
        "network", "plen", "addr").agg(F.min("subnet").alias("subnet"))


def lookup_subnets(flows: DataFrame, subnets: DataFrame, plens: Sequence[int] | None = None) -> DataFrame:
    """Containing subnet of the flow's own network for source and destination (longest prefix).

    A range join turned into equi-joins: for each prefix length present in the subnet table
    (at most 33), the address is masked and looked up on (network, masked address). Each
    lookup is a broadcast hash join against a unique key, so flows are never shuffled and
    never multiplied; the longest matching prefix is the first non-NULL, longest first.
    """
    keys = subnet_keys(subnets).cache()
    if plens is None:
        plens = sorted({r[0] for r in keys.select("plen").distinct().collect()}, reverse=True)
    out = flows.select("flow_id", "network", ipv4_to_long(F.col("src_ip")).alias("_src"),
                       ipv4_to_long(F.col("dst_ip")).alias("_dst"))
    picks: dict[str, list[Column]] = {"src": [], "dst": []}
    for p in plens:
        k = keys.where(F.col("plen") == p).select("network", "addr", "subnet")
        for side in ("src", "dst"):
            name = f"_{side}_{p}"
            look = k.select(F.col("network").alias(f"{name}_n"), F.col("addr").alias(f"{name}_a"),
                            F.col("subnet").alias(name))
            out = out.join(look, (out["network"] == look[f"{name}_n"])
                           & (masked(out[f"_{side}"], F.lit(p)) == look[f"{name}_a"]), "left")
            out = out.drop(f"{name}_n", f"{name}_a")
            picks[side].append(F.col(name))
    src = F.coalesce(*picks["src"]) if picks["src"] else F.lit(None).cast("string")
    dst = F.coalesce(*picks["dst"]) if picks["dst"] else F.lit(None).cast("string")
    return out.select("flow_id", "network", src.alias("src_subnet"), dst.alias("dst_subnet"))


# ---- firewall -------------------------------------------------------------------------------

def rule_sets(rules: DataFrame) -> DataFrame:
    """Enabled rules grouped per (network, direction) into one array each (configuration-sized)."""
    r = rules.where(~F.coalesce(F.col("disabled"), F.lit(False))).select(
        "network", "direction",
        F.struct(
            F.col("priority"),
            F.when(F.lower("action") == "deny", F.lit(0)).otherwise(F.lit(1)).alias("rank"),
            F.col("name"), F.lower("action").alias("action"), F.lower("protocol").alias("protocol"),
            "port_lo", "port_hi",
            F.transform(F.col("source_ranges"), lambda c: cidr_bounds(c)).alias("ranges"),
            "source_tags", "target_tags").alias("rule"))
    return r.groupBy("network", "direction").agg(F.collect_list("rule").alias("rules"))


def _applies(r: Column) -> Column:
    proto = (r["protocol"] == "all") | (r["protocol"] == F.lower(F.col("protocol")))
    port = F.when(r["port_lo"].isNull() & r["port_hi"].isNull(), F.lit(True)).otherwise(
        F.coalesce((F.col("port") >= r["port_lo"]) & (F.col("port") <= r["port_hi"]), F.lit(False)))

    def in_ranges(ip: Column) -> Column:
        return F.coalesce(F.exists(r["ranges"], lambda x: (ip >= x["lo"]) & (ip <= x["hi"])), F.lit(False))

    def meets(a: Column, b: Column) -> Column:
        return F.coalesce(F.arrays_overlap(a, b), F.lit(False))

    ingress = ((in_ranges(F.col("_src")) | meets(r["source_tags"], F.col("src_tags")))
               & (r["target_tags"].isNull() | meets(r["target_tags"], F.col("dst_tags"))))
    egress = in_ranges(F.col("_dst")) & (r["target_tags"].isNull() | meets(r["target_tags"], F.col("src_tags")))
    side = F.when(F.col("direction") == "INGRESS", ingress).otherwise(egress)
    return proto & port & side


def with_verdicts(flows: DataFrame, rules: DataFrame) -> DataFrame:
    """Flows with the deciding rule and action.

    Flows meet their network's rule array through a broadcast hash join on a unique key, and
    the applicable rules are filtered and ranked inside the row (lowest priority, then deny,
    then name). No flow is shuffled or duplicated. Unmatched: ingress deny, egress allow.
    """
    sets = rule_sets(rules)
    f = flows.withColumn("_src", ipv4_to_long(F.col("src_ip"))).withColumn("_dst", ipv4_to_long(F.col("dst_ip")))
    j = f.join(sets, ["network", "direction"], "left")
    best = F.array_min(F.filter(F.coalesce(F.col("rules"), F.array()), _applies))
    default = F.when(F.col("direction") == "INGRESS", F.lit("deny")).otherwise(F.lit("allow"))
    return j.withColumn("_best", best).select(
        *flows.columns, F.col("_best.name").alias("rule"),
        F.coalesce(F.col("_best.action"), default).alias("action"))


def firewall_verdicts(flows: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule and verdict of every flow."""
    return with_verdicts(flows, rules).select("flow_id", "rule", "action")


def firewall_rule_hits(flows: DataFrame, rules: DataFrame) -> DataFrame:
    """Flows, bytes and distinct sources decided by each enabled rule and each implied default."""
    v = with_verdicts(flows, rules)
    hits = v.groupBy("network", "direction", "rule", "action").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"),
        F.count_distinct("src_ip").alias("sources"))
    enabled = rules.where(~F.coalesce(F.col("disabled"), F.lit(False))).select(
        "network", "direction", F.col("name").alias("rule"), F.lower("action").alias("action"))
    decided = hits.where(F.col("rule").isNotNull())
    by_rule = enabled.join(decided, ["network", "direction", "rule", "action"], "left").select(
        "network", "direction", "rule", "action",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("flows", "bytes", "sources")])
    defaults = hits.where(F.col("rule").isNull()).select(
        "network", "direction", "rule", "action", "flows", F.col("bytes").cast("bigint"), "sources")
    return by_rule.unionByName(defaults)


# ---- reachability ---------------------------------------------------------------------------

def hosts_of(flows: DataFrame) -> DataFrame:
    """Hosts are the destinations of ingress flows; their tags are the union seen on them."""
    return flows.where(F.col("direction") == "INGRESS").groupBy("network", F.col("dst_ip").alias("ip")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("dst_tags")))).alias("tags"))


def senders_of(flows: DataFrame) -> DataFrame:
    """Addresses seen sending egress flows, in the logging (their own) network, with their tags."""
    return flows.where(F.col("direction") == "EGRESS").groupBy("network", F.col("src_ip").alias("ip")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("src_tags")))).alias("tags"))


def compatible_networks(subnets: DataFrame) -> DataFrame:
    """Pairs (from_network, to_network) that are equal or mutually peered (not transitive)."""
    nets = subnets.select("network").distinct()
    peers = subnets.select(F.col("network").alias("a"), F.explode("peer_networks").alias("b")).distinct()
    back = peers.select(F.col("b").alias("a"), F.col("a").alias("b"))
    mutual = peers.join(back, ["a", "b"], "left_semi")
    same = nets.select(F.col("network").alias("a"), F.col("network").alias("b"))
    return same.unionByName(mutual).distinct().select(F.col("a").alias("from_network"), F.col("b").alias("to_network"))


def network_reachability(spark: SparkSession, flows: DataFrame, rules: DataFrame, subnets: DataFrame,
                         sources: Sequence[str] = ("10.20.0.5",), port: int = 22, protocol: str = "tcp",
                         max_hops: int = 4) -> DataFrame:
    """Hosts reachable from the source hosts within ``max_hops`` edges, with the fewest hops.

    Sources are placed in their network by the flows they receive or send. Breadth-first search
    with one bounded frontier per hop. An ingress verdict depends on the
    source and on the target's network and tags, not on the target address, so targets are
    grouped into classes (network, tags): each frontier host is judged against classes, and
    only allowed classes are expanded into hosts. Each frontier is checkpointed to keep the
    plan short.
    """
    hosts = hosts_of(flows).cache()
    classes = hosts.select("network", "tags").distinct()
    compat = compatible_networks(subnets)
    # A source is placed by the flows it receives (ingress) or sends (egress, logged on its side).
    origins = hosts.where(F.col("ip").isin(*sources)).unionByName(
        senders_of(flows.where(F.col("src_ip").isin(*sources)))).groupBy("network", "ip").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"))
    frontier = origins.select(
        F.col("ip").alias("source_ip"), F.col("network").alias("from_network"), F.col("ip").alias("from_ip"),
        F.col("tags").alias("from_tags"))
    reached = frontier.select("source_ip", F.col("from_network").alias("target_network"),
                              F.col("from_ip").alias("target_ip"), F.lit(0).alias("hops"))
    results = None
    for hop in range(1, max_hops + 1):
        cand = (frontier.join(compat, "from_network")
                .join(classes.withColumnRenamed("network", "to_network"), "to_network"))
        probe = cand.select(
            "source_ip", "from_ip", "to_network", "tags",
            F.lit(0).cast("bigint").alias("flow_id"), F.col("to_network").alias("network"),
            F.lit("INGRESS").alias("direction"), F.col("from_ip").alias("src_ip"),
            F.lit("0.0.0.0").alias("dst_ip"), F.lit(protocol).alias("protocol"), F.lit(port).alias("port"),
            F.col("from_tags").alias("src_tags"), F.col("tags").alias("dst_tags"), F.lit(0).cast("bigint").alias("bytes"))
        allowed = with_verdicts(probe, rules).where(F.col("action") == "allow").select(
            "source_ip", F.col("to_network").alias("network"), "tags").distinct()
        # Each allowed class meets its hosts once; the hosts it came from are in ``reached``.
        step = (allowed.join(hosts, ["network", "tags"])
                .select("source_ip", F.col("network").alias("target_network"), F.col("ip").alias("target_ip"))
                .distinct())
        new = step.join(reached, ["source_ip", "target_network", "target_ip"], "left_anti").withColumn(
            "hops", F.lit(hop)).checkpoint(eager=True)
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        results = new if results is None else results.unionByName(new)
        frontier = new.join(hosts.withColumnRenamed("network", "target_network").withColumnRenamed("ip", "target_ip"),
                            ["target_network", "target_ip"]).select(
            "source_ip", F.col("target_network").alias("from_network"), F.col("target_ip").alias("from_ip"),
            F.col("tags").alias("from_tags"))
    if results is None:
        return spark.createDataFrame([], "source_ip STRING, target_network STRING, target_ip STRING, hops INT")
    return results.select("source_ip", "target_network", "target_ip", F.col("hops").cast("int"))


def connection_summary(flows: DataFrame) -> DataFrame:
    """Per machine, process, protocol and port: flows, distinct peers, bytes and first/last seen."""
    return flows.groupBy(F.col("src_ip").alias("host"), "process", F.lower("protocol").alias("protocol"), "port").agg(
        F.count(F.lit(1)).alias("flows"), F.count_distinct("dst_ip").alias("peers"),
        F.sum("bytes").alias("bytes"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
