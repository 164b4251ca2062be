"""Network jobs over ``net_flows``, ``fw_rules`` and ``vpc_subnets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import network as nw
from fleetlens.sources.tables import load


def lookup_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containing subnets of each flow's source and destination."""
    return nw.lookup_subnets(load(spark, data_dir, "net_flows"), load(spark, data_dir, "vpc_subnets"))


def firewall_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deciding firewall rule and verdict of every flow."""
    return nw.firewall_verdicts(load(spark, data_dir, "net_flows"), load(spark, data_dir, "fw_rules"))


def firewall_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes decided by each rule, including the implied defaults."""
    return nw.firewall_rule_hits(load(spark, data_dir, "net_flows"), load(spark, data_dir, "fw_rules"))


def network_reachability(spark: SparkSession, data_dir: str, sources: tuple[str, ...] = ("10.20.0.5",),
                         port: int = 22, max_hops: int = 4) -> DataFrame:
    """Hosts reachable from the sources over a port, with the fewest hops."""
    return nw.network_reachability(spark, load(spark, data_dir, "net_flows"), load(spark, data_dir, "fw_rules"),
                                   load(spark, data_dir, "vpc_subnets"), sources, port, "tcp", max_hops)


def connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports, processes and peers per machine."""
    return nw.connection_summary(load(spark, data_dir, "net_flows"))


# ---- reference SQL (DuckDB) over ``net_flows`` ---------------------------------------------

CONNECTIONS_PER_HOST_SQL = """
SELECT src_ip AS host, process, lower(protocol) AS protocol, port, count(*) AS flows, count(DISTINCT dst_ip) AS peers,
       sum(bytes)::BIGINT AS bytes, min(ts) AT TIME ZONE 'UTC' AS first_seen, max(ts) AT TIME ZONE 'UTC' AS last_seen
FROM net_flows GROUP BY 1, 2, 3, 4
"""
