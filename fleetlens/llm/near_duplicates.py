"""Near-duplicate documents: SetSketch registers propose groups, full shingle sets confirm links.

A register holds the truncated, exponentially spaced minimum of random values over a text's
shingles. Equal registers are likely for similar sets, so texts that agree on a band of registers
meet in a bucket. There the joint likelihood of two sketches estimates their similarity, and what
may be similar enough is compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.shingles import sequence_key, shingles, word_hashes
from fleetlens.llm.tables import landed, read_table, sent
from fleetlens.llm.units import slices

# All bands miss a link at 85 % similarity with a probability below one in a million, at 80 % below one in ten thousand.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
SPACING, RATE, TOP = 1.02, 20.0, 4_095
BLOCK = 256
_RNG = np.random.default_rng(7_301)
_MULTIPLY = _RNG.integers(1, 2 ** 64, REGISTERS, np.uint64, endpoint=False) | np.uint64(1)
_FLIP = _RNG.integers(1, 2 ** 64, REGISTERS, np.uint64, endpoint=False)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes. The larger of two sketches, place by place, is that of the union."""
    low = np.full(REGISTERS, np.uint64(2 ** 64 - 1))
    for i in range(0, len(hashes), 1024):
        np.minimum(low, ((hashes[i:i + 1024, None] ^ _FLIP) * _MULTIPLY).min(axis=0), out=low)
    value = -np.log1p(-(low.astype(np.float64) + 1) / (2.0 ** 64 + 4096)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(SPACING)), 0, TOP).astype(np.uint16)


def similarity(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, from how many registers are larger and smaller."""
    a, b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    j = np.linspace(0, 1, 41)[:, None] * np.minimum(a / b, b / a)
    up, down = (np.maximum(-np.log1p(-x * (SPACING - 1) / SPACING) / np.log(SPACING), 1e-9) for x in (a - b * j, b - a * j))
    fit = above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(np.maximum(1 - up - down, 1e-9))
    return j[fit.argmax(axis=0), np.arange(len(a))]


def band_keys(sketch: Column) -> Column:
    """One key per band of a sketch; sketches that agree on a band share its key."""
    width = ROWS * np.dtype(np.uint16).itemsize
    return F.array(*[F.xxhash64(F.lit(i), F.substring(sketch, i * width + 1, width)) for i in range(BANDS)])


def sketch(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``text_key`` and ``sketch``; the last two are null without words."""
    schema = "doc_id long, n_shingles long, text_key binary, sketch binary"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in slices(batch.column(1), 1 << 18):
                words, counts = word_hashes(texts)
                sizes, keys, sketches = [], [], []
                for own in np.split(words, np.cumsum(counts)[:-1]):
                    found = shingles(own)
                    sizes.append(len(found))
                    if not len(found):
                        keys.append(None), sketches.append(None)
                        continue
                    keys.append(sequence_key(own))
                    sketches.append(registers(found).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(sketches, pa.binary())],
                    names=["doc_id", "n_shingles", "text_key", "sketch"])
                first += len(texts)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(rows, schema)


def _sketched(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A block with each id once, in ascending order, and its ids, set sizes and registers."""
    ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    regs = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(len(ids), REGISTERS)
    return table, ids, table.column("n_shingles").to_numpy().astype(np.float64), regs


def _likely_pairs(table: pa.Table, sizes: np.ndarray, regs: np.ndarray, percent: int) -> np.ndarray:
    """Estimated similarity and both places of the pairs in a block that may be links between different roots.

    In a block of several parts, only documents of different parts are paired.
    """
    root, part = table.column("root").to_numpy(), table.column("part").to_numpy()
    whole, near = (part == part[0]).all(), [np.zeros((4, 0), np.int64)]
    for i in range(len(sizes) - 1):
        low, high = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
        j = i + 1 + np.flatnonzero((root[i + 1:] != root[i]) & (whole | (part[i + 1:] != part[i])) & (100 * low >= percent * high))
        above, below = (regs[i] > regs[j]).sum(axis=1), (regs[i] < regs[j]).sum(axis=1)
        agree = REGISTERS - above - below >= REGISTERS // 3
        near.append(np.stack([np.full(agree.sum(), i), j[agree], above[agree], below[agree]]))
    near, pairs = np.concatenate(near, axis=1), [np.zeros((3, 0))]
    for k in range(0, near.shape[1], 4096):
        i, j, above, below = near[:, k:k + 4096]
        estimate = similarity(above, below, sizes[i], sizes[j])
        pairs.append(np.stack([estimate, i, j])[:, estimate >= percent / 100 - 0.25])
    return np.concatenate(pairs, axis=1)


def _closest_earlier(table: pa.Table) -> pa.Table:
    """For each document of a block, the one with a smaller id whose sketch agrees with its own in most registers."""
    _, ids, _, regs = _sketched(table)
    agree = [(regs[:i] == regs[i]).sum(axis=1) for i in range(1, len(ids))]
    return pa.table({"doc_id": pa.array(ids[1:], pa.int64()), "near": pa.array([ids[a.argmax()] for a in agree], pa.int64()),
                     "agree": pa.array([a.max() for a in agree], pa.int64())})


def _undecided(percent: int):
    """The documents of a block that may be linked to one with a different root."""
    def find(table: pa.Table) -> pa.Table:
        table, _, sizes, regs = _sketched(table)
        _, i, j = _likely_pairs(table, sizes, regs, percent)
        return table.take(pa.array(np.union1d(i, j).astype(np.int64))).select(["key", "block", "doc_id", "root", "part", "n_shingles", "sketch"])

    return find


def _link_block(percent: int):
    """Links that join the documents of one block, a spanning forest of them at most, confirmed on full sets."""
    def link(table: pa.Table) -> pa.Table:
        table, ids, sizes, regs = _sketched(table)
        texts, sets = table.column("text"), {}

        def of(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = shingles(word_hashes(texts.slice(i, 1).combine_chunks())[0])
            return sets[i]

        _, group = np.unique(table.column("root").to_numpy(), return_inverse=True)
        up = list(range(group.max() + 1))

        def top(i: int) -> int:
            while up[i] != i:
                up[i] = i = up[up[i]]
            return i

        links, pairs = [], _likely_pairs(table, sizes, regs, percent)
        for i, j in pairs[1:, np.argsort(-pairs[0], kind="stable")].astype(np.int64).T.tolist():
            a, b = top(group[i]), top(group[j])
            if a == b:
                continue
            both = len(np.intersect1d(of(i), of(j), assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                up[a] = b
                links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return link


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` of their union or more.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links)
    and ``kept``, true for one id of each group. Texts that are null or have no word are groups of
    their own; a shorter text counts as one shingle. Ids must be integers and should be unique; rows
    that repeat an id count as one document. Other columns are ignored.

    Only links that join groups are looked for, so a large group of copies costs about as much as its
    number of texts. Each text is first compared with the closest earlier one that its sketch meets in
    any bucket; that joins most groups. Then buckets are compared for links between different groups:
    sketches first, and texts only where their sketches leave a link possible.

    Buckets of more than ``BLOCK`` texts are cut into blocks that share one text. The texts which stay
    apart from the bucket's main group are then cut into blocks of their own, and each of these is
    compared with every block of the bucket, one pair of blocks at a time.
    """
    sketches = landed(sketch(docs, id_col, text_col), "sketches")
    copies = landed(sketches.where("n_shingles > 0").groupBy("text_key", "n_shingles").agg(F.min("doc_id").alias("first_id")), "copies")
    alone = landed(sketches.join(copies.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "sketches")
    banded = alone.select("doc_id", F.explode(band_keys(F.col("sketch")).cast("array<long>")).alias("key"))
    # Bands that gather the same texts are one bucket.
    buckets = (banded.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
               .where("n > 1").groupBy("n", "hub", "members").agg(F.min("key").alias("key")))
    members = landed(banded.join(buckets.select("key", "n", "hub"), "key"), "buckets")

    def spread(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", "key"), blocks)

    blocks = F.ceil(F.col("n") / BLOCK)
    every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    # Only texts that meet others in a bucket are read again, once.
    wanted = sent(landed(members.select("doc_id").distinct(), "candidate-ids"))
    texts = landed(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                   .join(wanted, "doc_id"), "candidates")
    facts = landed(alone.select("doc_id", "n_shingles", "sketch").join(wanted, "doc_id"), "candidate-sketches")

    def confirmed(placed: DataFrame) -> DataFrame:
        return landed(placed.join(texts, "doc_id").groupBy("key", "block").applyInArrow(_link_block(percent), "a long, b long"), "near-links")

    def links(placed: DataFrame) -> DataFrame:
        schema = "key long, block long, doc_id long, root long, part long, n_shingles long, sketch binary"
        return confirmed(landed(placed.join(facts, "doc_id").groupBy("key", "block").applyInArrow(_undecided(percent), schema), "undecided"))

    hubs = members.where("doc_id = hub and n > 1")
    placed = (members.where("doc_id != hub").select("key", spread(blocks).alias("block"), "doc_id")
              .unionByName(hubs.select("key", every.alias("block"), "doc_id")))
    closest = landed(placed.join(facts, "doc_id").groupBy("key", "block").applyInArrow(_closest_earlier, "doc_id long, near long, agree long")
                     .groupBy("doc_id").agg(F.max_by("near", F.struct("agree", -F.col("near"))).alias("key")), "closest")
    # A text that is the closest of many meets them in blocks.
    followers = (closest.join(closest.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "key")
                 .select("key", spread(F.col("blocks")).alias("block"), "doc_id", F.lit(1).cast("long").alias("part")))
    pairs = followers.unionByName(followers.select("key", "block", F.col("key").alias("doc_id"), F.lit(0).cast("long").alias("part")).distinct())
    found = confirmed(pairs.withColumn("root", F.col("doc_id")).join(facts, "doc_id"))
    rooted = placed.join(components(found).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    more = links(rooted.withColumn("root", F.coalesce("root", "doc_id")).withColumn("part", F.lit(0).cast("long")))
    groups = components(found.unionByName(more))
    large = members.where(F.col("n") > BLOCK)
    if large.limit(1).count():
        rooted = landed(large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                        .withColumn("root", F.coalesce("root", "doc_id")), "large-buckets")
        main = (rooted.groupBy("key", "root").agg(F.count("*").alias("size"))
                .groupBy("key").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.ceil(F.max("size") / BLOCK).alias("mains"),
                                    F.ceil((F.sum("size") - F.max("size")) / BLOCK).alias("others")).where("others > 0"))
        # The main group's blocks come first; they meet all later blocks, which also meet each other and themselves.
        apart, total = F.col("root") != F.col("main"), F.col("mains") + F.col("others")
        part = F.when(apart, F.col("mains") + spread(F.col("others"))).otherwise(spread(F.col("mains")))
        met = F.explode(F.sequence(F.when(apart, F.lit(0)).otherwise(F.col("mains")), total - 1))
        placed = (rooted.join(main, "key").select("key", "doc_id", "root", part.alias("part"), total.alias("total"), met.alias("met"))
                  .select("key", (F.least("part", "met") * F.col("total") + F.greatest("part", "met")).alias("block"), "doc_id", "root", "part"))
        more = links(placed)
        if more.limit(1).count():
            groups = components(groups.toDF("a", "b").unionByName(more))
    first = copies.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    return (sketches.select("doc_id", "n_shingles", "text_key").join(first, ["text_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
