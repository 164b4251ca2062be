"""IPv4 addresses and CIDR ranges as 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 text to its 32-bit value; NULL when not an address."""
    parts = [F.regexp_extract(ip, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    ok = ip.rlike(_IPV4)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    valid = ok & (parts[0] <= 255) & (parts[1] <= 255) & (parts[2] <= 255) & (parts[3] <= 255)
    return F.when(valid, value)


def cidr_prefix(cidr: Column) -> Column:
    return F.split_part(cidr, F.lit("/"), F.lit(2)).try_cast("int")


def cidr_low(cidr: Column) -> Column:
    """First address of a CIDR block (host bits cleared)."""
    base = ipv4_to_long(F.split_part(cidr, F.lit("/"), F.lit(1)))
    return base - F.pmod(base, block_size(cidr_prefix(cidr)))


def block_size(prefix: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - prefix)


def cidr_bounds(cidr: Column) -> Column:
    """``struct(lo, hi)`` of a CIDR block."""
    lo = cidr_low(cidr)
    return F.struct(lo.alias("lo"), (lo + block_size(cidr_prefix(cidr)) - 1).alias("hi"))


def masked(ip_long: Column, prefix: Column) -> Column:
    """The network address of ``ip_long`` under ``prefix`` bits."""
    return ip_long - F.pmod(ip_long, block_size(prefix))
