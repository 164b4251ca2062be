"""Periodic runs against a search of every stretch of a text."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import periodic_runs
from tests.llm.helpers import ODD_TEXTS, words


def brute_force(found: list[str]) -> tuple[list[tuple[int, int, int]], str]:
    """All runs (start, length, period), and the words that stay."""
    n, best = len(found), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and found[end] == found[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(6, 4 * period):
                best.setdefault((i, length), period)
            i = end + 1
    runs = sorted((start, length, period) for (start, length), period in best.items())
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(found) if i not in gone)


def made_texts() -> list[str]:
    rng = random.Random(11)
    texts = ["a " * n for n in (1, 5, 6, 7, 40, 131)] + [" ".join("ab" * 20 + "c" + "ab" * 3 + "a" * 9), " ".join("aab" * 9 + "aabaab" * 4 + "b")]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            unit = rng.choices("abc", k=rng.randint(1, rng.choice([3, 12, 40])))
            parts += (unit * rng.randint(1, 9))[:rng.randint(1, 250)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    return texts


@pytest.mark.parametrize("tile", [periodic_runs.TILE_WORDS, 64, 32])
def test_runs_equal_a_search_of_all_stretches(spark, tile):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "an older column") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_runs(docs, tile=tile).collect()
    assert len(rows) == len(texts)
    for row in rows:
        runs, collapsed = brute_force(texts[row.doc_id].split())
        assert ([tuple(r) for r in row.runs], row.collapsed) == (runs, collapsed), texts[row.doc_id]


def test_odd_and_long_texts(spark):
    # Made-up texts: one run has a period longer than a tile.
    unit = words(20_000, 4)
    texts = [*ODD_TEXTS, "", None, " ".join(["x", *unit * 4, "y"]), "é " * 50_000 + "z"]
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.text, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs.collapse_runs(docs).collect()}
    assert found[(None, "")] == found[("", "")] == []
    assert found[(texts[-2], " ".join(["x", *unit, "y"]))] == [(1, 80_000, 20_000)]
    assert found[(texts[-1], "é z")] == [(0, 50_000, 1)]
    assert ("a  b", "a b") in found


def test_copies_of_a_long_text_and_no_rows(spark):
    text = " ".join(words(50, 1) * 5)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    rows = periodic_runs.collapse_runs(docs, tile=64).collect()
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(0, 250, 50)]] * 3
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
