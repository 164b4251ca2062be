"""Near-duplicate vectors: 8-bit tile products with error bounds, settled in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.tables import landed, read_table

TILE = 1_024


def usable(vector: Column) -> Column:
    """Vectors that have a direction: not null, no null or non-finite component, not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scale, the exact length of the error and of the coded vector."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    codes = np.rint(x / scale).astype(np.int8)
    coded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(x - coded, axis=1), np.linalg.norm(coded, axis=1)


def possible_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors whose cosine may reach ``threshold``; no pair that does is missing.

    With x = qx + ex and y = qy + ey, x.y differs from qx.qy by at most |ex||qy| + |ey|.
    """
    (cx, sx, ex, _), (cy, sy, ey, ny) = quantise(x), quantise(y)
    exact = np.float32 if x.shape[1] < 1_000 else np.float64  # sums of products stay below 2**24
    product = (cx.astype(exact) @ cy.astype(exact).T) * sx[:, None] * sy
    return np.nonzero(product + np.outer(ex, ny) + ey + 1e-9 >= threshold)


def _link_tile(threshold: float):
    def link(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[-2].as_py(), key[-1].as_py()
        tile, ids = table.column("tile").to_numpy(), table.column("first_id").to_numpy()
        vectors, copies = as_matrix(table.column("embedding")), table.column("copies").to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        unit = vectors / norms[:, None]
        a, b = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        i, j = possible_pairs(unit[a], unit[b], threshold)
        i, j = a[i], b[j]
        keep = i < j if low == high else slice(None)
        i, j = i[keep], j[keep]
        sure = np.concatenate([np.zeros(0, bool)] + [
            np.einsum("nd,nd->n", vectors[i[k:k + 65_536]], vectors[j[k:k + 65_536]]) / (norms[i[k:k + 65_536]] * norms[j[k:k + 65_536]]) >= threshold
            for k in range(0, len(i), 65_536)])
        i, j = i[sure], j[sure]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = ids.copy()
        while True:  # the smallest id reachable inside the tile
            low_i = np.minimum(root[i], root[j])
            new = root.copy()
            np.minimum.at(new, i, low_i)
            np.minimum.at(new, j, low_i)
            if (new == root).all():
                break
            root = new
        some = links > 0
        return pa.table({"first_id": ids[some], "links": links[some].astype(np.int64), "root": root[some]})

    return link


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``, and group them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns per row ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest id reachable) and ``kept``.
    Vectors without a label or a direction link with nothing. Equal vectors are compared once and
    counted as often as they occur. All vectors of a label must have the same length. A label is cut
    into tiles of about ``TILE`` different vectors, and each pair of tiles is a task of its own.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding"), "label")
    valid = rows.where(F.col("label").isNotNull() & usable(F.col("embedding")))
    different = landed(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    tiles = different.groupBy("label").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    placed = (different.join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int"))
              .select("*", other).withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
              .drop("tiles", "other"))
    found = landed(placed.groupBy("label", "low", "high").applyInArrow(_link_tile(threshold), "first_id long, links long, root long"), "vector-links")
    groups = components(found.select("first_id", "root"))
    linked = (different.join(found.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
              .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("label", "embedding", "first_id", "copies", "links", "root"))
    same = rows.withColumn("ok", F.col("label").isNotNull() & usable(F.col("embedding")))
    return (same.join(linked, ["label", "embedding"], "left")
            .select("vec_id",
                    F.when(F.col("ok"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
                    F.when(F.col("ok"), F.coalesce("root", "first_id")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
