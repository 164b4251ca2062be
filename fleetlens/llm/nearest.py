"""Approximate nearest neighbours by multi-probe hashing with Gaussian (2-stable) projections.

A table cuts the space into cells by a few random projections, each rounded down to a multiple of a
width. A query visits cells in the order of the estimated probability that a neighbour of typical
closeness lies there, until the tables together are likely enough to have met it; all vectors of
the visited cells are then ranked by their exact cosine. Queries whose neighbours turn out to be less
close than that search once more, as far as the closeness that they found asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.tables import landed, read_table
from fleetlens.llm.vectors import as_matrix, usable

BLOCK = 8_192
# Neighbours may be less close than expected by this much before a query searches again, and at worst as close as the second.
SLACK, LEAST_COSINE = 0.05, 0.05
_ERF = np.vectorize(erf, otypes=[float])


@dataclass
class Cells:
    """The hash tables: projections, offsets, cell width and the closeness expected of neighbours."""

    directions: np.ndarray  # table, dimension, projection
    offsets: np.ndarray
    width: float
    cosine: float
    chance: float

    @property
    def reach(self) -> int:
        """Cells further out than this are counted to the last one: unit vectors rarely get there."""
        return int(np.ceil(4 / self.width))

    def places(self, unit: np.ndarray) -> np.ndarray:
        """Projections of unit vectors: table, vector, projection."""
        return np.einsum("nd,tdk->tnk", unit, self.directions) + self.offsets[:, None]

    def codes(self, cells: np.ndarray) -> np.ndarray:
        side = 2 * self.reach + 1
        return ((cells + self.reach) * side ** np.arange(cells.shape[-1])).sum(axis=-1)

    def of(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        return self.codes(np.clip(np.floor(self.places(unit) / self.width), -self.reach, self.reach).astype(np.int64))

    def probes(self, unit: np.ndarray, cosine: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each table and vector the cells to visit for neighbours of the given closeness, most promising first."""
        reach, k = self.reach, self.directions.shape[2]
        steps = np.arange(-reach, reach + 1)
        edges = np.concatenate([[-np.inf], steps[1:] * self.width, [np.inf]])
        grid = np.stack(np.meshgrid(*[np.arange(len(steps))] * k, indexing="ij"), axis=-1).reshape(-1, k)
        codes = self.codes(steps[grid])
        lengths = np.linalg.norm(self.directions, axis=1) / self.directions.shape[1] ** 0.5
        for table, place in enumerate(self.places(unit)):
            mean = (place - self.offsets[table]) * cosine[:, None] + self.offsets[table]
            spread = lengths[table] * (2 - 2 * cosine[:, None] ** 2) ** 0.5
            upto = 0.5 * _ERF((edges - mean[:, :, None]) / spread[:, :, None])
            inside = np.diff(upto, axis=2)
            for i, one in enumerate(inside):
                chance = np.prod(one[np.arange(k), grid], axis=1)
                order = np.argsort(-chance, kind="stable")
                yield table, i, codes[order[:np.searchsorted(np.cumsum(chance[order]), self.chance) + 1]]


def fit_cells(vectors: DataFrame, neighbours: int, recall: float = 0.97, tables: int = 2, projections: int = 4, width: float = 2.5,
              sample: int = 4_000, seed: int = 0) -> Cells | None:
    """Draw the tables, and learn from at most ``sample`` vectors how close neighbours are."""
    rows = (vectors.select("first_id", "embedding").orderBy(F.xxhash64(F.lit(seed), "first_id"), "first_id").limit(sample).toArrow())
    if not rows.num_rows:
        return None
    x = as_matrix(rows.column("embedding"))
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = np.sort(x[:200] @ x.T, axis=1)[:, ::-1][:, 1:neighbours + 1]
    cosine = float(np.clip(np.median(near[:, -1]), 0.05, 0.99)) if near.size else 0.5
    rng = np.random.default_rng(seed)
    return Cells(rng.normal(size=(tables, x.shape[1], projections)), rng.uniform(0, width, (tables, projections)), width, cosine,
                 1 - (1 - recall) ** (1 / tables))


def _rank_cell(neighbours: int):
    """The nearest found for each query of one block of a cell."""
    def rank(items: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if items.num_rows and queries.num_rows:
            x, asked = as_matrix(items.column("embedding")), queries.column("query_id").to_numpy()
            norms, ids = np.linalg.norm(x, axis=1), items.column("ids").to_pylist()
            for start in range(0, len(asked), 256):
                q = as_matrix(queries.column("embedding").slice(start, 256))
                score = (q @ x.T) / np.linalg.norm(q, axis=1)[:, None] / norms
                n = min(neighbours + 1, len(x))
                least = np.partition(score, len(x) - n, axis=1)[:, len(x) - n] - 1e-12
                for query, row, limit, vector in zip(asked[start:start + 256], score, least, q):
                    near = np.flatnonzero(row >= limit)
                    # The same sum for equal vectors, wherever they stand in a matrix.
                    exact = [float((vector * x[i]).sum() / (np.sqrt((vector * vector).sum()) * np.sqrt((x[i] * x[i]).sum()))) for i in near]
                    found = sorted((-s, v) for s, i in zip(exact, near) for v in ids[i] if v != query)[:neighbours]
                    out["query_id"] += [query] * len(found)
                    out["vec_id"] += [v for _, v in found]
                    out["score"] += [-s for s, _ in found]
        return pa.table({k: pa.array(v, pa.float64() if k == "score" else pa.int64()) for k, v in out.items()})

    return rank


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, recall: float = 0.97) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each query, by cosine.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own id. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id. Vectors that are null, zero or hold
    null or non-finite components take no part. Equal vectors are compared once: of them only the
    smallest ids can be among the nearest.
    """
    kinds = "query_id long, rank int, vec_id long, score double"
    clean = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding"))
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    items = landed(clean.withColumn("n", order).where(F.col("n") <= neighbours + 1)
                   .groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.array_sort(F.collect_set("vec_id")).alias("ids")), "vectors")
    cells = fit_cells(items, neighbours, recall)
    if cells is None:
        return vectors.sparkSession.createDataFrame([], kinds)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column("embedding"))
                for table, codes in enumerate(cells.of(x / np.linalg.norm(x, axis=1)[:, None])):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), table, np.int32)), pa.array(codes), *batch.columns],
                                                     names=["table", "cell", *batch.schema.names])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column("embedding"))
                cosine = batch.column("cosine").to_numpy()
                for table, i, codes in cells.probes(x / np.linalg.norm(x, axis=1)[:, None], cosine):
                    own = batch.slice(i, 1).drop_columns("cosine")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([table], pa.int32()), pa.array([codes], pa.list_(pa.int64())), *own.columns], names=["table", "cells", *own.schema.names])

    placed = items.select("first_id", "ids", "embedding").mapInArrow(place, "table int, cell long, first_id long, ids array<long>, embedding array<float>")
    asked = queries.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<float>").alias("embedding"))

    def search(wanted: DataFrame) -> DataFrame:
        visits = (wanted.mapInArrow(visit, "table int, cells array<long>, query_id long, embedding array<float>")
                  .withColumn("cell", F.explode("cells")).drop("cells"))
        return _best(_rank_visits(placed, visits, neighbours), neighbours)

    first = landed(search(asked.withColumn("cosine", F.lit(cells.cosine))), "neighbours")
    reached = first.groupBy("query_id").agg(F.min("score").alias("last"), F.count("*").alias("n"))
    closeness = F.when(F.col("n") == neighbours, F.greatest("last", F.lit(LEAST_COSINE))).otherwise(LEAST_COSINE)
    further = (asked.join(reached, "query_id", "left").withColumn("cosine", F.coalesce(closeness, F.lit(LEAST_COSINE)))
               .where(F.col("cosine") < cells.cosine - SLACK).select("query_id", "embedding", "cosine"))
    found = first.drop("rank").unionByName(search(further).drop("rank")).distinct()
    return _best(found, neighbours).select("query_id", "rank", "vec_id", "score")


def _best(found: DataFrame, neighbours: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= neighbours)


def _rank_visits(placed: DataFrame, visits: DataFrame, neighbours: int) -> DataFrame:
    """The nearest vectors in all cells that each query visits.

    Vectors and queries of a cell are both cut into blocks, and each pair of blocks is a task of its own.
    """
    blocks, every = F.ceil(F.count("*") / BLOCK).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sizes = landed(placed.groupBy("table", "cell").agg(blocks.alias("blocks"))
                   .join(visits.groupBy("table", "cell").agg(blocks.alias("parts")), ["table", "cell"]), "cells")
    items_in = (placed.join(sizes, ["table", "cell"]).withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))
                .withColumn("part", every("parts")).drop("blocks", "parts"))
    asked_in = (visits.join(sizes, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int"))
                .withColumn("block", every("blocks")).drop("blocks", "parts"))
    keys = ["table", "cell", "block", "part"]
    return (items_in.groupBy(*keys).cogroup(asked_in.groupBy(*keys))
            .applyInArrow(_rank_cell(neighbours), "query_id long, vec_id long, score double").distinct())


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
