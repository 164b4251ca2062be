"""Lifecycle rules of storage buckets: what they would do today, and what they would leave over the coming months."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.storage import OBJECT_KEY, age_days, distinct_objects, on_hold

DELETE, SET_CLASS = "Delete", "SetStorageClass"
STANDARD_CLASSES = ("STANDARD", "MULTI_REGIONAL", "DURABLE_REDUCED_AVAILABILITY")


@dataclass(frozen=True)
class LifecycleRule:
    """Conditions that must all hold from ``age`` days on: ``live`` or not, and one of ``classes`` (None: any).

    With a ``target`` the rule changes the storage class, without one it deletes.
    """

    age: int
    live: bool | None = None
    classes: tuple[str, ...] | None = None
    target: str | None = None

    def fits(self, storage_class: Column) -> Column:
        """Whether the rule applies to an object of this class once it is old enough."""
        live = F.lit(True) if self.live is None else F.col("is_live") == F.lit(self.live)
        return live & (F.lit(True) if self.classes is None else F.coalesce(storage_class.isin(*self.classes), F.lit(False)))


ARCHIVE_RULES = (LifecycleRule(60, classes=STANDARD_CLASSES, target="NEARLINE"), LifecycleRule(90, live=True, classes=("NEARLINE",)),
                 LifecycleRule(10, live=False))
POLICIES = {
    "tiering": (LifecycleRule(365, classes=STANDARD_CLASSES, target="NEARLINE"), LifecycleRule(1095, classes=("NEARLINE",), target="COLDLINE")),
    "cleanup": (LifecycleRule(30, live=True), LifecycleRule(10, live=False)),
    "archive": (LifecycleRule(1825),),
    "mixed": ARCHIVE_RULES,
}


def lifecycle_actions(objects: DataFrame, as_of: str = "2025-04-11T00:00:00Z", rules: Sequence[LifecycleRule] = ARCHIVE_RULES) -> DataFrame:
    """The plan of one run: at most one action per generation, deletion before a class change, then the first rule.

    A hold blocks deletion only. Nothing is deleted here; the plan is returned.
    """
    rows, age = distinct_objects(objects), age_days(F.col("created_at"), F.to_timestamp(F.lit(as_of)))
    delete, target = F.lit(False), F.lit(None).cast("string")
    for rule in reversed(rules):
        applies = (age >= rule.age) & rule.fits(F.col("storage_class"))
        if rule.target is None:
            delete |= applies & ~on_hold()
        else:
            target = F.when(applies, F.lit(rule.target)).otherwise(target)
    action = F.when(delete, F.lit(DELETE)).when(target.isNotNull(), F.lit(SET_CLASS))
    return (rows.select(*OBJECT_KEY, age.alias("age_days"), action.alias("action"), F.when(~delete, target).alias("target_class"))
            .where(F.col("action").isNotNull()))


def _longest_chain(rules: Sequence[LifecycleRule]) -> int:
    """The most class changes that one object can go through."""
    changes = [r for r in rules if r.target is not None]

    def length(storage_class: str | None, passed: tuple[str, ...]) -> int:
        if storage_class in passed:
            raise ValueError(f"the rules change storage classes in a circle: {' -> '.join([*passed, storage_class])}")
        after = (length(r.target, (*passed, storage_class) if storage_class else passed) for r in changes
                 if storage_class is None or r.classes is None or storage_class in r.classes)
        return max((1 + n for n in after), default=0)

    return length(None, ())


def _next(rules: Sequence[LifecycleRule], storage_class: Column, since: Column, deletes: bool) -> Column:
    """The earliest age, ``since`` or later, at which a rule of the given kind acts, with its target class."""
    found = [F.when(r.fits(storage_class), F.struct(F.greatest(since, F.lit(r.age)).alias("age"), F.lit(i).alias("rule"), F.lit(r.target).cast("string").alias("target")))
             for i, r in enumerate(rules) if (r.target is None) == deletes]
    none = F.lit(None).cast("struct<age: int, rule: int, target: string>")
    return F.least(*found, none) if found else none


def lifecycle_projection(objects: DataFrame, as_of: str = "2025-04-11", months: int = 12,
                         policies: Mapping[str, Sequence[LifecycleRule]] = POLICIES) -> DataFrame:
    """What daily runs of each policy alone would leave in each bucket on the first day of the coming months.

    For every object the ages at which rules act on it are computed at once, one class change after the
    other, instead of run by run. At most one action per run, deletion first; a hold blocks deletion only.
    """
    start = F.lit(as_of).cast("date")
    rows = distinct_objects(objects).where(F.col("created_at") < start.cast("timestamp")).select(
        "bucket", "storage_class", "size", "is_live", on_hold().alias("held"), age_days(F.col("created_at"), start.cast("timestamp")).alias("age"))
    firsts = F.sequence(F.add_months(F.trunc(start, "month"), 1), F.add_months(F.trunc(start, "month"), months), F.expr("interval 1 month"))
    found = None
    for name, rules in policies.items():
        staged = rows.withColumns({"class": F.col("storage_class"), "since": F.col("age"), "gone": F.lit(None).cast("int"),
                                   "stages": F.array(F.struct(F.col("age").alias("from"), F.col("storage_class").alias("class")))})
        for _ in range(_longest_chain(rules) + 1):
            staged = staged.withColumns({"_delete": F.when(~F.col("held"), _next(rules, F.col("class"), F.col("since"), True)["age"]),
                                         "_change": _next(rules, F.col("class"), F.col("since"), False)})
            changes = F.col("gone").isNull() & F.col("_change").isNotNull() & (F.col("_delete").isNull() | (F.col("_change.age") < F.col("_delete")))
            stage = F.struct(F.col("_change.age").alias("from"), F.col("_change.target").alias("class"))
            staged = staged.withColumn("_changes", F.coalesce(changes, F.lit(False))).withColumns({
                "gone": F.coalesce("gone", F.when(~F.col("_changes"), F.col("_delete"))),
                "stages": F.when(F.col("_changes"), F.concat("stages", F.array(stage))).otherwise(F.col("stages")),
                "class": F.when(F.col("_changes"), F.col("_change.target")).otherwise(F.col("class")),
                "since": F.when(F.col("_changes"), F.col("_change.age") + 1).otherwise(F.col("since"))})
        dated = (staged.select("bucket", "size", "age", "gone", "stages", F.explode(firsts).alias("month"))
                 .withColumn("at", F.col("age") + F.date_diff("month", start)).where(F.col("gone").isNull() | (F.col("gone") > F.col("at"))))
        now = F.element_at(F.filter("stages", lambda s: s["from"] <= F.col("at")), -1)["class"]
        left = dated.groupBy(F.lit(name).alias("policy"), "bucket", "month", now.alias("storage_class")).agg(
            F.count("*").alias("objects"), F.sum("size").alias("bytes"))
        found = left if found is None else found.unionByName(left)
    return found
