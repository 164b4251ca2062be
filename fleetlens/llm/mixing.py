"""Mix sources to target weights: token budgets down a tree of domains, languages and sources.

A budget is divided among the children of a node by weight. A child that cannot use its share,
because its texts have been repeated as often as allowed, leaves the rest to its siblings; only
when a whole family is short does the shortage pass to the ancestor's siblings. Each leaf then
takes its budget from its documents in seeded random order, epoch after epoch.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.tables import landed, read_table
from fleetlens.llm.token_counts import token_count

_SEP = "\x1f"


def text_form(text: Column, long_from: int = 4_000) -> Column:
    """The domain of a text by its form: long reads and short pieces."""
    return F.when(F.length(text) >= long_from, "long").otherwise("short")


def _names(levels: Sequence[str]) -> list[str]:
    return [f"_level{i}" for i in range(len(levels))]


def allocate(leaves: DataFrame, names: Sequence[str], budget: float, max_epochs: int,
             weights: Mapping[tuple[str, ...], float], smoothing: float) -> DataFrame:
    """Leaves (``names``, ``tokens``) with their ``budget`` in tokens, at most ``max_epochs`` times their tokens."""
    fixed = F.create_map(*[F.lit(x) for path, w in weights.items() for x in (_SEP.join(path), float(w))]) if weights else None
    nodes = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    tree = {}
    for depth in range(len(names), 0, -1):  # upwards: what each node can take at most
        path = F.concat_ws(_SEP, *names[:depth])
        own = F.pow(F.col("tokens").cast("double"), F.lit(smoothing))
        weight = F.coalesce(fixed[path], own) if fixed is not None else own
        nodes = (nodes.groupBy(*names[:depth]).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"))
                 .withColumn("weight", F.when(F.col("tokens") > 0, weight).otherwise(0.0))
                 .withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)))
        tree[depth] = nodes
    given = None
    for depth in range(1, len(names) + 1):  # downwards: shares, filled up to each node's room
        parent = names[:depth - 1]
        level = (tree[depth].withColumn("have", F.lit(float(budget))) if given is None
                 else tree[depth].join(given.select(*parent, F.col("budget").alias("have")), parent))
        family = Window.partitionBy(*parent)
        order = F.when(F.col("room") > 0, F.col("room") / F.col("weight")).otherwise(0.0)
        sorted_family = family.orderBy("order", names[depth - 1])
        upto, onward = sorted_family.rowsBetween(Window.unboundedPreceding, 0), sorted_family.rowsBetween(0, Window.unboundedFollowing)
        level = (level.withColumn("order", order)
                 .withColumn("full", F.col("order") * F.sum("weight").over(onward)
                             <= F.col("have") - (F.sum("room").over(upto) - F.col("room")))
                 .withColumn("left", F.col("have") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family))
                 .withColumn("among", F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(family))
                 .withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.col("left") * F.col("weight") / F.col("among"))))
        given = level.select(*names[:depth], "tokens", "budget")
    return given


def _digit(hashed: Column, level: int) -> Column:
    return F.shiftrightunsigned(hashed, 56 - 8 * level).bitwiseAND(F.lit(255))


def mix_sources(docs: DataFrame, levels: Sequence[Column], tokens: Column, budget: int | None = None,
                weights: Mapping[tuple[str, ...], float] | None = None, smoothing: float = 0.7,
                max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """Choose documents so that the leaves of a tree hold their share of ``budget`` tokens.

    ``levels`` are the tree's columns from the top. ``weights`` maps paths such as ``("long", "en")``
    to weights among siblings; a node without one weighs its tokens to the power ``smoothing``
    (0: all siblings alike, 1: as they come). Without ``budget``, as many tokens are chosen as there are.

    Returns the chosen rows with all their columns, once per epoch that reaches them: ``epoch`` from 0,
    and ``prefix_tokens``, null for whole documents, else how many tokens of this last document of a
    leaf's prefix the budget covers. Columns so named are replaced. Null levels count as empty strings,
    documents without tokens are chosen in every complete epoch, an empty table stays empty.
    """
    names = _names(levels)
    keys = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names)]
    sized = landed(docs.select(F.col(id_col).alias("_id"), *keys, F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")), "mix-sizes")
    leaves = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    wanted = min(total if budget is None else budget, total * max_epochs)
    shares = allocate(leaves, names, wanted, max_epochs, weights or {}, smoothing)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    plan = landed(shares.withColumn("_epochs", whole)
                  .withColumn("_rest", F.greatest(F.lit(0), F.round(F.col("budget") - F.col("_epochs") * F.col("tokens")).cast("long")))
                  .select(*names, "_epochs", "_rest"), "mix-shares")

    def hashed(epoch: str, ident: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(epoch), F.col(ident))

    # The last, partial epoch: find the place in hash order where the rest of the budget ends,
    # one byte of the hash at a time, so that no leaf is ever sorted as a whole.
    edge = sized.join(plan.where("_rest > 0"), names).withColumn("_hash", hashed("_epochs", "_id")).withColumn("_before", F.lit(0).cast("long"))
    for level in range(2):
        digit = f"_digit{level}"
        edge = edge.withColumn(digit, _digit(F.col("_hash"), level))
        running = Window.partitionBy(*names).orderBy(digit)
        place = (edge.groupBy(*names, digit).agg(F.sum("tokens").alias("n"), F.first("_rest").alias("rest"), F.first("_before").alias("b"))
                 .withColumn("upto", F.col("b") + F.sum("n").over(running))
                 .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("n") < F.col("rest")))
                 .select(*names, F.col(digit).alias("_at"), (F.col("upto") - F.col("n")).alias("_upto")))
        place = landed(place, "mix-edge")
        edge = (edge.join(place, names).where(F.col(digit) == F.col("_at"))
                .withColumn("_before", F.col("_upto")).drop("_at", "_upto"))
        plan = plan.join(place.select(*names, F.col("_at").alias(digit)), names, "left")
    within = Window.partitionBy(*names).orderBy("_hash", "_id")
    last = (edge.withColumn("_start", F.col("_before") + F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
            .where(F.col("_start") < F.col("_rest"))
            .groupBy("_id").agg(F.min(F.least(F.col("tokens"), F.col("_rest") - F.col("_start"))).alias("_taken"), F.min("tokens").alias("_all")))
    last, plan = landed(last, "mix-last"), landed(plan, "mix-plan")

    chosen = (docs.drop("epoch", "prefix_tokens").select("*", F.col(id_col).alias("_id"), *keys)
              .join(plan, names, "left").join(last, "_id", "left").withColumn("_hash", hashed("_epochs", "_id")))
    first, second = _digit(F.col("_hash"), 0), _digit(F.col("_hash"), 1)
    before = (first < F.col("_digit0")) | ((first == F.col("_digit0")) & (second < F.col("_digit1")))
    times = F.col("_epochs") + F.when(before | F.col("_taken").isNotNull(), 1).otherwise(0)
    cut = (F.col("epoch") == F.col("_epochs")) & (F.col("_taken") < F.col("_all"))
    return (chosen.withColumn("epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))))
            .withColumn("prefix_tokens", F.when(cut, F.col("_taken")))
            .select(*[c for c in docs.columns if c not in ("epoch", "prefix_tokens")], "epoch", "prefix_tokens"))


def mixed_documents(spark: SparkSession, data_dir: str, smoothing: float = 0.7, max_epochs: int = 4,
                    tokenizer_file: str | None = None) -> DataFrame:
    """The documents of a training run: as many tokens as the table has, evened out over forms, languages and sources."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, [text_form(F.col("text")), F.col("lang"), F.col("source")], token_count(F.col("text"), path),
                        smoothing=smoothing, max_epochs=max_epochs)
    return mixed.select("doc_id", text_form(F.col("text")).alias("domain"), "lang", "source", "epoch", "prefix_tokens")
