"""Score texts by a Katz backoff model over words, learnt from part of the documents.

All pairs of neighbouring words keep their counts, discounted after Good and Turing. The probability
that this frees goes to all other followers of a word in proportion to their own probability, with a
weight that makes the sum exactly one. Single words are discounted in the same way; what they free is
the probability of an unknown word.

Pairs take several times the space of their texts. They are dealt out by their second word, a part of
all words at a time, and each is sent once: what it adds to its text's score is found where it is counted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.shingles import mix, word_hashes
from fleetlens.llm.tables import landed, read_table
from fleetlens.llm.units import slices

# Codes of the end of a text, counted as a word, and of the place before its first word.
END, START = 1, 2
# The id of texts that are only learnt from.
UNASKED = -(1 << 63)
# Counts above this are reliable and keep their value.
RELIABLE = 5
# The texts are read once for each part of the words; only the pairs of one part are on disk at a time.
PARTS = 4
# About so many pairs are counted together. The pairs of a word with more than ``FREQUENT`` are dealt out one by one.
BUCKET, FREQUENT = 2_000_000, 1 << 18
# Numbers of pairs that occur once, twice, and so on.
TIMES = [f"times_{r}" for r in range(1, RELIABLE + 2)]
SUMS = ["n", "known", "base", "score", *TIMES]


def neighbours(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of the word before each, and how many each text has.

    Every text ends with one ``END``, so an empty or null text is the pair ``START``, ``END``.
    """
    hashes, counts = word_hashes(texts)
    hashes, ends = hashes.view(np.int64), np.cumsum(counts)
    return np.insert(hashes, ends - counts, START), np.insert(hashes, ends, END), counts + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``word``, how often it occurs (``n``), and how often in texts to ``learn`` from (``count``)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in slices(batch.column(0), 1 << 20):
                learn = batch.column(1).slice(first, len(part)).to_numpy(zero_copy_only=False)
                first += len(part)
                _, words, sizes = neighbours(part)
                found, place, n = np.unique(words, return_inverse=True, return_counts=True)
                learnt = np.bincount(place[np.repeat(learn, sizes)], minlength=len(found))
                yield pa.RecordBatch.from_pydict({"word": found, "n": n, "count": learnt})

    return (texts.select("text", "learn").mapInArrow(rows, "word long, n long, count long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("count").alias("count")))


def discounts(times: dict[int, int]) -> dict[int, float]:
    """The share of each count up to ``RELIABLE`` that is kept, from how many items occur so often.

    Where too few items make the estimate useless, half an occurrence is taken off instead.
    """
    found = {}
    rest = (RELIABLE + 1) * times.get(RELIABLE + 1, 0) / max(1, times.get(1, 0))
    for r in range(1, RELIABLE + 1):
        good = (r + 1) * times.get(r + 1, 0) / (r * times[r]) if times.get(r) else 0.0
        kept = (good - rest) / (1 - rest) if rest < 1 else 0.0
        found[r] = kept if 0 < kept < 1 else 1 - 0.5 / r
    return found


def dealt_pairs(texts: DataFrame, part: int, buckets: int, frequent: np.ndarray) -> DataFrame:
    """The pairs of one part of the words, packed by ``bucket``: 64-bit ``doc_id``, ``before`` and ``word``, and ``learn``.

    A word has all its pairs in one bucket, unless it is ``frequent``.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for own in slices(batch.column(1), 1 << 20):
                ids, learn = (batch.column(i).slice(first, len(own)).to_numpy(zero_copy_only=False) for i in (0, 2))
                first += len(own)
                before, words, sizes = neighbours(own)
                key = np.where(np.isin(words, frequent), mix(before.view(np.uint64)), np.uint64(0)) + words.view(np.uint64)
                place = (mix(key) % np.uint64(PARTS * buckets)).astype(np.int32)
                chosen = np.flatnonzero(place % PARTS == part)
                chosen = chosen[np.argsort(place[chosen], kind="stable")]
                text = np.repeat(np.arange(len(ids)), sizes)[chosen]
                starts = np.flatnonzero(np.diff(place[chosen], prepend=-1))
                packed = {name: [x.tobytes() for x in np.split(values, starts[1:])] if len(starts) else [] for name, values in
                          (("doc_id", ids[text]), ("before", before[chosen]), ("word", words[chosen]), ("learn", learn[text]))}
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(place[chosen][starts], pa.int32())}
                                                 | {name: pa.array(values, pa.binary()) for name, values in packed.items()})

    return (texts.select("doc_id", "text", "learn")
            .mapInArrow(rows, "bucket int, doc_id binary, before binary, word binary, learn binary"))


def _summed(keys: np.ndarray, times: np.ndarray, **sums: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Each different key with its sums and, for each count in ``TIMES``, how many of its rows have it."""
    found, place = np.unique(keys, return_inverse=True)
    width = len(TIMES) + 2
    table = np.bincount(place * width + np.minimum(times, width - 1), minlength=len(found) * width).reshape(-1, width)
    return found, {k: np.bincount(place, x, len(found)) for k, x in sums.items()} | dict(zip(TIMES, table.T[1:-1]))


def _count_bucket(frequent: np.ndarray, counts: np.ndarray, chance: Callable[[np.ndarray], np.ndarray]):
    """Count the pairs of a bucket and sum up what they add to each text and to each word before them.

    Rows with ``doc_id`` alone are sums of texts, those with ``before`` alone are sums over the different
    followers of a word, and those with both are pairs of a text that were never learnt.
    """
    def rows(doc: np.ndarray | None, before: np.ndarray | None, sums: dict[str, np.ndarray]) -> pa.Table:
        size = len(before if doc is None else doc)
        keys = [pa.nulls(size, pa.int64()) if x is None else pa.array(x, pa.int64()) for x in (doc, before)]
        kinds = [pa.float64() if name in ("base", "score") else pa.int64() for name in SUMS]
        return pa.table(keys + [pa.array(sums.get(name, np.zeros(size)).astype(kind.to_pandas_dtype())) for name, kind in zip(SUMS, kinds)],
                        names=["doc_id", "before", *SUMS])

    def count(table: pa.Table) -> pa.Table:
        doc, before, words, learn = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in
                                     (("doc_id", np.int64), ("before", np.int64), ("word", np.int64), ("learn", np.bool_)))
        order = np.lexsort((before, words))
        doc, before, words, learn = doc[order], before[order], words[order], learn[order]
        first = np.flatnonzero(np.r_[True, (np.diff(words) != 0) | (np.diff(before) != 0)])
        times = np.add.reduceat(learn, first, dtype=np.int64)
        start = np.flatnonzero(np.r_[True, np.diff(words[first]) != 0])
        seen, word = np.add.reduceat(times, start), words[first][start]
        _, here, there = np.intersect1d(word, frequent, assume_unique=True, return_indices=True)
        seen[here] = counts[there]
        seen = np.repeat(seen, np.diff(np.r_[start, len(first)]))
        own = chance(seen)
        # The counts of the words before all words of a text are those of the words themselves and its end.
        adds = np.log10(np.maximum(times, 1)) - np.log10(np.maximum(seen, 1)) + np.where(times == 0, np.log10(own), 0)

        pair = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(doc)]))
        asked = np.flatnonzero(doc != UNASKED)
        doc, before_doc, pair = doc[asked], before[asked], pair[asked]
        texts, sums = _summed(doc, times[pair], n=np.ones(len(doc)), known=seen[pair] > 0, base=np.log10(seen + 1.0)[pair], score=adds[pair])
        learnt, new = times > 0, times[pair] == 0
        heads, followers = _summed(before[first][learnt], times[learnt], n=times[learnt], score=own[learnt])
        return pa.concat_tables([rows(texts, None, sums), rows(None, heads, followers), rows(doc[new], before_doc[new], {"n": np.ones(new.sum())})])

    return count


def score_marked(texts: DataFrame) -> DataFrame:
    """As ``score_texts``, over one table whose column ``learn`` marks the texts to learn from; ``UNASKED`` ids get no score."""
    words = landed(word_counts(texts), "words")
    size, total, kinds = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "count")], F.count_if(F.col("count") > 0)).first()
    frequent = sorted(tuple(r) for r in words.where(F.col("n") > FREQUENT).select("word", "count").collect())
    hashes, counts = (np.array([r[i] for r in frequent], np.int64) for i in (0, 1))
    often = dict(words.where(F.col("count").between(1, RELIABLE + 1)).groupBy("count").agg(F.count("*")).collect())
    single = discounts(often)
    lost = sum(r * (1 - share) * often.get(r, 0) for r, share in single.items())
    unknown = max(lost, 0.5) / max(total, 1)
    scale = (1 - unknown) / max(total - lost, 1e-12)
    shares = np.array([0.0, *single.values(), 1.0])

    def chance(seen: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * shares[np.minimum(seen, RELIABLE + 1)] * scale, unknown)

    buckets = -(-size // (PARTS * BUCKET)) or 1
    schema = "doc_id long, before long, " + ", ".join(f"{c} {'double' if c in ('base', 'score') else 'long'}" for c in SUMS)
    sums = reduce(DataFrame.unionByName, [
        landed(dealt_pairs(texts, part, buckets, hashes).groupBy("bucket").applyInArrow(_count_bucket(hashes, counts, chance), schema)
               .groupBy("doc_id", "before").agg(*[F.sum(c).alias(c) for c in SUMS]), "pair-sums") for part in range(PARTS)])

    followed = sums.where(F.col("doc_id").isNull())
    double = discounts({r: n or 0 for r, n in enumerate(followed.agg(*[F.sum(c) for c in TIMES]).first(), 1)})
    freed = sum(F.col(c) * (r * (1 - double[r])) for r, c in enumerate(TIMES[:RELIABLE], 1))
    weight = F.greatest(freed / F.col("n") / F.greatest(1 - F.col("score"), F.lit(1e-12)), F.lit(1e-12))
    backoff = followed.groupBy("before").agg(*[F.sum(c).alias(c) for c in SUMS]).select("before", F.log10(weight * F.col("n")).alias("adds"))
    new = (sums.where(F.col("doc_id").isNotNull() & F.col("before").isNotNull()).join(backoff, "before", "left")
           .select("doc_id", (F.col("n") * F.coalesce("adds", F.lit(0.0))).alias("score")))
    kept = sum(F.col(c) * math.log10(double[r]) for r, c in enumerate(TIMES[:RELIABLE], 1))
    return (sums.where(F.col("before").isNull()).select("doc_id", "n", "known", "base", (F.col("score") + kept).alias("score"))
            .unionByName(new, allowMissingColumns=True)
            .groupBy("doc_id").agg(F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                                   (F.sum("base") - F.sum("n") * math.log10(total + kinds + 1)).alias("base_score"), F.sum("score").alias("score")))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The log10 probability of each text of ``docs`` under a model of the texts of ``training``.

    Both tables have ``doc_id`` and ``text``. Returns ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (of them, seen in training), ``train_tokens``, ``base_score`` (single words with one
    added to each count) and ``score``. Words are compared by 64-bit hashes. Rows that repeat an id are
    scored as one text. Without training texts, every word is unknown.
    """
    def marked(texts: DataFrame, ids: Column, learn: bool) -> DataFrame:
        return texts.select(ids.cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.lit(learn).alias("learn"))

    return score_marked(marked(docs, F.col("doc_id"), False).unionByName(marked(training, F.lit(UNASKED), True)))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~held_out).alias("learn"))
    return score_marked(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
