"""Backup storage per account: daily volumes, what they cost, and how much to reserve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE = ("account", "tier", "redundancy")
MOVEMENTS = {"written_gb": "write", "deleted_gb": "delete", "restored_gb": "restore"}


def daily_volumes(ledger: DataFrame, as_of: str = "2025-04-11") -> DataFrame:
    """Per account, tier and redundancy, and for every UTC day from the first entry to the day before ``as_of``:
    gigabytes written, deleted and restored, and ``stored_gb`` at the day's end, which may be negative.

    Repeated entries count once. Only days with movements are ordered; each then fills the days up to the
    next one, so no task ever holds or sorts the days of many accounts.
    """
    entries = (ledger.where((F.col("posted_at") < F.lit(as_of).cast("timestamp")) & F.col("movement").isin(*MOVEMENTS.values()))
               .dropDuplicates(["entry_id"]))
    moved = entries.groupBy(*LINE, F.to_date("posted_at").alias("day")).agg(
        *[F.sum(F.when(F.col("movement") == kind, F.col("gb")).otherwise(0)).alias(name) for name, kind in MOVEMENTS.items()])
    by_day = Window.partitionBy(*LINE).orderBy("day")
    levels = moved.select("*", F.sum(F.col("written_gb") - F.col("deleted_gb")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("stored_gb"),
                          F.coalesce(F.lead("day").over(by_day), F.lit(as_of).cast("date")).alias("_until"))
    days = levels.withColumnRenamed("day", "_moved").withColumn("day", F.explode(F.sequence("_moved", F.date_sub("_until", 1))))
    return days.select(*LINE, "day", *[F.when(F.col("day") == F.col("_moved"), F.col(c)).otherwise(0).alias(c) for c in MOVEMENTS], "stored_gb")


def storage_cost(volumes: DataFrame, prices: DataFrame, period: str = "month") -> DataFrame:
    """Gigabytes and their cost per line, ``period`` ('month' or 'day') and charge.

    Storage is charged per gigabyte and day, replication per gigabyte written, retrieval and egress per
    gigabyte restored. Charges without volume have no row; one without a price costs NULL.
    """
    start = F.trunc("day", "month") if period == "month" else F.col("day")
    sums = volumes.groupBy(*LINE, start.alias(period)).agg(*[F.sum(c).alias(c) for c in ("stored_gb", "written_gb", "restored_gb")])
    charges = {"storage": "stored_gb", "replication": "written_gb", "retrieval": "restored_gb", "egress": "restored_gb"}
    charge = F.explode(F.array(*[F.struct(F.lit(name).alias("charge"), F.col(volume).alias("quantity")) for name, volume in charges.items()]))
    used = sums.select(*LINE, period, charge.alias("_charge")).select(*LINE, period, "_charge.*").where("quantity <> 0")
    return used.join(prices, ["tier", "redundancy", "charge"], "left").select(
        *LINE, period, "charge", "quantity", (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,6)").alias("cost"))


def _price(prices: DataFrame, charge: str, name: str) -> DataFrame:
    return prices.where(F.col("charge") == charge).select("tier", "redundancy", F.col("price").alias(name))


def reservation_plan(volumes: DataFrame, prices: DataFrame, block: int = 10_000) -> DataFrame:
    """Per line and year the reservation, in whole blocks of gigabytes, that makes the year cheapest.

    Reserved space costs its price every covered day, used or not; only what exceeds it pays the storage
    price. One more gigabyte pays off while more days exceed the reservation than the ratio of the two
    prices asks for, so the best amount is read off the sorted volumes of the year's days, and only the two
    block sizes around it are compared. Lines without both prices are left out.
    """
    volume = F.greatest("stored_gb", F.lit(0)).alias("volume")
    # Days of equal volume are counted before anything is collected, so a task holds the ledger's movements, not its days.
    levels = volumes.groupBy(*LINE, F.year("day").alias("year"), volume).agg(F.count("*").alias("days"))
    years = (levels.groupBy(*LINE, "year").agg(F.sum("days").alias("n"), F.sort_array(F.collect_list(F.struct("volume", "days"))).alias("volumes"))
             .join(_price(prices, "reservation", "reserve"), ["tier", "redundancy"]).join(_price(prices, "storage", "demand"), ["tier", "redundancy"]))
    n, scale = F.col("n"), 1_000_000
    # So many days may exceed the reservation before another gigabyte pays off.
    spared = F.when(F.col("demand") > 0, F.expr(f"(n * CAST(reserve * {scale} AS BIGINT)) div CAST(demand * {scale} AS BIGINT)")).otherwise(n)
    none = F.struct(F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("volume"))
    reached = F.aggregate("volumes", none, lambda found, x: F.struct(
        (found.before + x.days).alias("before"), F.when(found.before < n - spared, x.volume).otherwise(found.volume).alias("volume")))
    best = F.when(spared < n, reached.volume).otherwise(0)

    def cost(reserved: Column) -> Column:
        above = F.aggregate("volumes", F.lit(0).cast("long"), lambda total, x: total + x.days * F.greatest(x.volume - reserved, F.lit(0)))
        gb = lambda x: x.cast("decimal(20,0)")
        return (gb(n * reserved) * F.col("reserve") + gb(above) * F.col("demand")).cast("decimal(38,6)")

    sized = years.withColumn("low", (F.floor(best / block) * block).cast("long")).withColumn("high", (F.ceil(best / block) * block).cast("long"))
    costs = sized.withColumns({"low_cost": cost(F.col("low")), "high_cost": cost(F.col("high")), "on_demand_cost": cost(F.lit(0))})
    lower = F.col("low_cost") <= F.col("high_cost")
    return costs.select(*LINE, "year", F.when(lower, F.col("low")).otherwise(F.col("high")).alias("reserved_gb"),
                        F.when(lower, F.col("low_cost")).otherwise(F.col("high_cost")).alias("cost"), "on_demand_cost")
