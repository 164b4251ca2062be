"""Rank documents by the words they share with queries, reading only the best part of each word's list.

Documents are indexed once by the words of the queries. Every task then lists, for each word, its
documents by falling impact, and answers each query by the best-position algorithm: it reads all
lists of the query step by step, looks up each new document in every list, and notes how far each
list has been seen without a gap. No unseen document can score more than the entries behind those
best positions together, so reading stops once that sum is below the last of the documents to return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.shingles import word_hashes
from fleetlens.llm.tables import landed, read_table
from fleetlens.llm.units import offsets_of, slices

# Terms are stretches of ASCII letters and digits and of all characters beyond ASCII.
_IN_TERM = np.array([chr(b).isalnum() or b > 127 for b in range(256)], np.int8)
# Queries answered in one pass over the index, and entries of the table of places that a task holds.
QUERY_BLOCK, PLACES = 500, 1 << 25
_NOWHERE = np.iinfo(np.uint16).max
INDEX_DDL = "doc_id long, n long, terms array<int>, times array<int>"


@dataclass
class Queries:
    """Queries as positions in the sorted hashes of all their terms."""

    ids: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        hashes, counts = word_hashes(rows.column("text").combine_chunks(), _IN_TERM)
        vocabulary, places = np.unique(hashes, return_inverse=True)
        each = [np.unique(part, return_counts=True) for part in np.split(places, np.cumsum(counts)[:-1])]
        return cls(rows.column("item_id").to_numpy(), vocabulary, [t for t, _ in each], [n for _, n in each])


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document with terms their number ``n``, and which terms of the vocabulary it has how often."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in slices(batch.column(1), 1 << 20):
                hashes, counts = word_hashes(texts, _IN_TERM)
                place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                hit = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                keys, times = np.unique(np.repeat(np.arange(len(texts)), counts)[hit] * len(vocabulary) + place[hit], return_counts=True)
                doc, term = np.divmod(keys, max(len(vocabulary), 1))
                at = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(counts), pa.ListArray.from_arrays(at, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(at, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"]).filter(pa.array(counts > 0))
                first += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, INDEX_DDL)


class ImpactLists:
    """The documents of each term by falling impact, and the place of each document in each list."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((doc, -impact, term))
        doc, term = doc[order], term[order]
        self.ids, self.impact = ids, np.append(impact[order], 0)
        self.first = np.searchsorted(term, np.arange(n_terms))
        self.places = np.full((n_terms, len(ids)), _NOWHERE, np.uint16)
        self.places[term, doc] = np.arange(len(term)) - self.first[term]

    def _impacts(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.impact[np.where(places == _NOWHERE, len(self.impact) - 1, self.first[terms].reshape(-1, *[1] * (places.ndim - 1)) + places)]

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray], step: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best documents of these lists and those ``known`` before."""
        places, (scores, ids) = self.places[terms], known
        seen, depth = np.zeros(len(self.ids), bool), step
        while True:
            new = np.flatnonzero((places < depth).any(axis=0) & ~seen)
            seen[new] = True
            found = times @ self._impacts(terms, places[:, new])
            scores, ids = np.concatenate([scores, found[found > 0]]), np.concatenate([ids, self.ids[new][found > 0]])
            top = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top], ids[top]
            # The best entry of each list that belongs to a document not seen yet.
            unseen = np.where(seen, _NOWHERE, places).min(axis=1)
            most = int(times @ self._impacts(terms, unseen))
            if most == 0 or (len(scores) == k and most < scores[-1]):
                return scores, ids
            depth *= 2


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Terms are compared in
    lower case (A to Z) by 64-bit hashes. A term weighs ``1000 ln((2N + 2) / (2 df + 1))``, rounded down,
    with N documents that have terms; each occurrence counts less than the one before and less in a
    long document. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, ties to the smaller id.

    Null texts have no terms. Documents without an id count, but are not returned. Of queries that share
    an id the one with the first text in order counts. Queries are answered in blocks.
    """
    spark, kinds = docs.sparkSession, "item_id long, doc_id long, score long"
    asked = queries.where(F.col("text").isNotNull()).groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")).where("item_id is not null")
    blocks, found = ceil(asked.count() / QUERY_BLOCK), spark.createDataFrame([], kinds)
    for block in range(blocks):
        wanted = Queries.of(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        found = found.unionByName(_search_block(docs, wanted, k, kinds))
    best = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, wanted: Queries, k: int, kinds: str) -> DataFrame:
    index = landed(index_documents(docs, wanted.vocabulary), "term-index")
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(wanted.vocabulary), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the queries
        weights[term] = int(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
    room = min(1 << 14, max(256, PLACES // max(len(weights), 1)))

    def lists(rows: pa.Table) -> ImpactLists:
        counts, terms = np.diff(offsets_of(rows.column("terms").combine_chunks().value_lengths().to_numpy())), rows.column("terms").combine_chunks().flatten().to_numpy()
        times, doc = rows.column("times").combine_chunks().flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(rows)), counts)
        size = 75 + 25 * rows.column("n").to_numpy() * n_docs // n_terms
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * size[doc]))
        return ImpactLists(rows.column("doc_id").to_numpy(), doc, terms, impact, len(weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted.ids)
        waiting, n = [], 0

        def read() -> None:
            part = lists(pa.Table.from_batches(waiting))
            for i, (terms, times) in enumerate(zip(wanted.terms, wanted.times)):
                if len(terms):
                    best[i] = part.best(terms, times, k, best[i])

        for batch in batches:
            for start in range(0, batch.num_rows, room):
                waiting.append(batch.slice(start, room))
                n += waiting[-1].num_rows
                if n >= room:
                    read()
                    waiting, n = [], 0
        if n:
            read()
        yield pa.RecordBatch.from_pydict({"item_id": np.repeat(wanted.ids, [len(s) for s, _ in best]), "doc_id": np.concatenate([d for _, d in best]),
                                          "score": np.concatenate([s for s, _ in best])})

    return index.where(F.col("doc_id").isNotNull()).mapInArrow(rank, kinds)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, among all documents."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
