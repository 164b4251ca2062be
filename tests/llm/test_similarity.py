"""Near duplicates and nearest vectors against brute force on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import near_duplicates, nearest, vectors
from tests.llm.helpers import words


def _groups(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_document_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that the largest group spans blocks
    rng, texts = random.Random(3), ["", None, "one two", "One  TWO", "one two three four five", "x"]
    for family in range(12):
        base = words(80, family)
        for _ in range(30 if family == 0 else 3):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(80)] = "edited"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = _groups(range(len(texts)), linked)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_blocks_bound_a_bucket_of_different_texts(spark, monkeypatch):
    size, link = 16, near_duplicates._link_block

    def bounded(percent):
        def run(table):
            assert table.num_rows <= 4 * size
            return link(percent)(table)
        return run

    monkeypatch.setattr(near_duplicates, "BLOCK", size)
    monkeypatch.setattr(near_duplicates, "_link_block", bounded)
    monkeypatch.setattr(near_duplicates, "band_keys", lambda sketch: F.array(F.lit(1)))  # all texts share one bucket
    texts = [words(60, i) for i in range(100)]
    texts += [[*text[:58], "new", "end"] for text in texts[:40]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: i if i < 100 else i - 100 for i in range(140)}


def test_likelihood_estimates_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2 ** 63, 1_000).astype(np.uint64)
    b = np.concatenate([a[:900], rng.integers(0, 2 ** 63, 100).astype(np.uint64)])
    x, y = near_duplicates.registers(a), near_duplicates.registers(b)
    found = near_duplicates.similarity(np.array([(x > y).sum()]), np.array([(x < y).sum()]), np.array([1e3]), np.array([1e3]))
    assert abs(found[0] - 900 / 1_100) < 0.15
    assert (np.maximum(x, y) == near_duplicates.registers(np.union1d(a, b))).all()


def _rows():
    rng, rows = np.random.default_rng(5), []
    for i in range(40):
        base = rng.normal(size=16)
        for _ in range(4):
            rows.append((len(rows), (base + rng.normal(size=16) * rng.choice([0, 0.1, 0.2])).astype(np.float32).tolist(), i % 3))
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] * 16]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)]
    rows.append((len(rows), rows[0][1], None))
    return rows


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 20)
    rows = _rows()
    good = {i: np.array(v, "f8") for i, v, label in rows[:160]}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    linked = [(i, j) for i in good for j in good if i > j and rows[i][2] == rows[j][2] and cosine(good[i], good[j]) >= 0.98]
    want, links = _groups([r[0] for r in rows], linked), {r[0]: 0 for r in rows}
    for pair in linked:
        for i in pair:
            links[i] += 1
    assert linked
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], want[i]) for i in links}


def test_nearest_vectors_reach_recall(spark):
    rows = _rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {}
    for r in nearest.nearest(table, table.where("vec_id % 5 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    good = {i: np.array(v, "f8") for i, v, _ in rows if i < 160 or i == len(rows) - 1}
    hits = total = 0
    for q in (i for i in good if i % 5 == 0):
        best = sorted((-round(float(good[q] @ v / np.sqrt((good[q] @ good[q]) * (v @ v))), 12), i) for i, v in good.items() if i != q)[:5]
        assert sorted(found[q]) == [1, 2, 3, 4, 5] and q not in {v for v, _ in found[q].values()}
        hits, total = hits + len({i for _, i in best} & {v for v, _ in found[q].values()}), total + 5
    assert hits / total >= 0.9


def test_lonely_vectors_find_their_neighbours_too(spark):
    # Three quarters of these made-up vectors stand in close clusters, so that neighbours are expected to be close.
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(50, 32))
    x = np.concatenate([centres.repeat(24, axis=0) + 0.15 * rng.normal(size=(1_200, 32)), rng.normal(size=(400, 32))]).astype("f4")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest(table, table.where("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for part in (range(0, 1_200, 10), range(1_200, 1_600, 10)):
        hits = sum(len(found[q] & set(np.argsort(-(unit @ unit[q]))[1:6].tolist())) for q in part)
        assert hits / (5 * len(part)) >= 0.9


def test_blocks_bound_the_queries_of_a_cell(spark, monkeypatch):
    table = spark.createDataFrame(_rows(), "vec_id long, embedding array<float>, label int")
    want = sorted(map(tuple, nearest.nearest(table, table).collect()))
    size, rank = 8, nearest._rank_cell

    def bounded(neighbours):
        def run(items, queries):
            assert queries.num_rows <= 3 * size
            return rank(neighbours)(items, queries)
        return run

    monkeypatch.setattr(nearest, "BLOCK", size)
    monkeypatch.setattr(nearest, "_rank_cell", bounded)
    assert sorted(map(tuple, nearest.nearest(table, table).collect())) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(none).count() == 0 and nearest.nearest(none, none).count() == 0
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
