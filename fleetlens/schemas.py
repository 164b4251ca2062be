"""Declared schemas of the input tables and of the telemetry records.

Tables are always read with these schemas, never inferred, so a file with an unexpected type
fails loudly instead of silently changing a job's output types.
"""

from __future__ import annotations

TABLE_DDL: dict[str, str] = {
    "messages": "msg_id STRING, device_attr STRING, delivered_at TIMESTAMP, payload STRING",
    "log_entries": (
        "insert_id STRING, ts TIMESTAMP, receive_ts TIMESTAMP, log_name STRING, severity STRING, "
        "resource STRUCT<type: STRING, labels: MAP<STRING, STRING>>, "
        "proto_payload STRUCT<service_name: STRING, method_name: STRING, principal: STRING, "
        "resource_name: STRING, status_code: INT>, "
        "operation STRUCT<id: STRING, producer: STRING, first: BOOLEAN, last: BOOLEAN>, "
        "text_payload STRING"),
    "bucket_objects": (
        "bucket STRING, name STRING, generation BIGINT, metageneration BIGINT, size BIGINT, "
        "storage_class STRING, created_at TIMESTAMP, deleted_at TIMESTAMP, is_live BOOLEAN, "
        "temporary_hold BOOLEAN, event_based_hold BOOLEAN"),
    "cloud_resources": (
        "id STRING, parent_id STRING, name STRING, type STRING, location STRING, "
        "tags MAP<STRING, STRING>, properties MAP<STRING, STRING>"),
    "k8s_roles": (
        "role STRING, kind STRING, namespace STRING, rules ARRAY<STRUCT<api_groups: ARRAY<STRING>, "
        "resources: ARRAY<STRING>, verbs: ARRAY<STRING>, resource_names: ARRAY<STRING>>>"),
    "k8s_bindings": (
        "binding STRING, kind STRING, namespace STRING, role_kind STRING, role STRING, "
        "subjects ARRAY<STRUCT<kind: STRING, name: STRING, namespace: STRING>>"),
    "mesh_requests": (
        "request_id BIGINT, ts TIMESTAMP, source STRING, x_forwarded_for STRING, destination STRING, "
        "version STRING, method STRING, path STRING, user_key STRING, status INT, latency_ms DOUBLE"),
    "net_flows": (
        "flow_id BIGINT, ts TIMESTAMP, network STRING, direction STRING, src_ip STRING, dst_ip STRING, "
        "protocol STRING, port INT, process STRING, src_tags ARRAY<STRING>, dst_tags ARRAY<STRING>, "
        "bytes BIGINT"),
    "fw_rules": (
        "name STRING, network STRING, direction STRING, priority INT, action STRING, protocol STRING, "
        "port_lo INT, port_hi INT, source_ranges ARRAY<STRING>, source_tags ARRAY<STRING>, "
        "target_tags ARRAY<STRING>, disabled BOOLEAN"),
    "vpc_subnets": "network STRING, subnet STRING, region STRING, ip_range STRING, peer_networks ARRAY<STRING>",
    "metric_samples": "group_id STRING, replica STRING, ts TIMESTAMP, metric STRING, value DECIMAL(18,4)",
    "health_probes": "target STRING, backend STRING, ts TIMESTAMP, status INT, latency_s DOUBLE",
    "storage_ledger": (
        "entry_id BIGINT, posted_at TIMESTAMP, account STRING, tier STRING, redundancy STRING, "
        "movement STRING, gb BIGINT"),
    "storage_prices": "tier STRING, redundancy STRING, charge STRING, price DECIMAL(10,6)",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
        "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"),
}

# The five columns of an archived reading, as declared when the archive is queried as a table.
# The timestamp travels as fractional epoch seconds, so it is read as a number and converted.
ARCHIVE_DDL = "timestamp DOUBLE, deviceid STRING, I DOUBLE, U DOUBLE, Tm DOUBLE"


def schema_of(name: str) -> str:
    """DDL text of a table's schema; readers accept it directly."""
    return TABLE_DDL[name]
