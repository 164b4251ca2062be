"""Mixing, language ID, the backoff model and tool calls on small made-up rows."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import language_id, language_model, mixing, tool_calls
from tests.llm.helpers import words


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "l0 string, l1 string, tokens long")
    shares = mixing.allocate(leaves, ["l0", "l1"], 400.0, 1, {}, 0.0)
    assert {(r.l0, r.l1): r.budget for r in shares.collect()} == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    shares = mixing.allocate(leaves, ["l0", "l1"], 400.0, 1, {("a",): 3.0, ("b",): 1.0}, 0.0)
    assert {(r.l0, r.l1): r.budget for r in shares.collect()} == {("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 100}


def test_mixing_spends_the_budget_exactly(spark):
    rows = [(i, "en" if i % 10 else "fr", i % 7 + 1) for i in range(2_000)] + [(5_000, None, 3), (5_001, "fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, n long")
    mixed = mixing.mix_sources(docs, [F.col("lang")], F.col("n"), budget=6_000, smoothing=0.0, max_epochs=4, seed=1)
    spent = {r.lang: (r.s, r.e) for r in mixed.groupBy("lang").agg(F.sum(F.coalesce("prefix_tokens", "n")).alias("s"), F.max("epoch").alias("e")).collect()}
    assert spent[None] == (12, 3)
    assert abs(spent["en"][0] - 2_994) <= 1 and abs(spent["fr"][0] - 2_994) <= 1 and spent["fr"][1] == 3
    assert mixing.mix_sources(docs.limit(0), [F.col("lang")], F.col("n")).count() == 0


def test_language_of_held_out_texts(spark):
    made = {"aa": "abcde", "bb": "vwxyz"}  # two made-up languages with letters of their own
    rows = [(i, " ".join("".join(made[k][ord(c) % 5] for c in w) for w in words(40, i)), k) for i in range(120) for k in made]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 80"), epochs=8)
    found = docs.where("doc_id >= 80").select("lang", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert sum(r.lang == r.f.lang_pred for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language_id.identify(F.col("text"), model).alias("f")).collect()
    assert [tuple(r.f) for r in odd] == [("und", 0.0)] * 3
    assert language_id.fit(docs.limit(0)) is None


def test_copies_do_not_fill_the_language_sample(spark):
    rows = [(" ".join(words(40, i)), "aa" if i % 2 else "bb") for i in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    first = docs.orderBy(F.xxhash64(F.lit(0), "text")).limit(1)
    copies = first.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("n")
    assert language_id.fit(docs.unionByName(copies), sample_rows=30, epochs=1).languages == ["aa", "bb"]


def test_followers_of_a_word_sum_to_one(spark):
    texts = [(i, " ".join(w[:1] for w in words(30, i))) for i in range(60)]
    training = spark.createDataFrame(texts, "doc_id long, text string")
    followers = [*"abcdefgh", "", "unseen"]
    asked = spark.createDataFrame([(i, f"a {w}".strip()) for i, w in enumerate(followers)] + [(99, "a")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(asked, training).collect()}
    # P(a w end) = P(a) P(w | a) P(end | w): take the last factor off by texts that end after w.
    ends = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame([(i, w) for i, w in enumerate(followers)], "doc_id long, text string"), training).collect()}
    assert scores[8] == pytest.approx(scores[99])
    assert all(s < 0 for s in scores.values()) and all(s < 0 for s in ends.values())
    assert scores[9] < min(scores[i] for i in range(8))
    assert language_model.score_texts(asked, training.limit(0)).count() == len(scores)


def test_pairs_seen_once_keep_a_probability_of_their_own(spark):
    texts = [[w[:2] for w in words(60, i)] for i in range(13)]
    single, double = Counter(), Counter()
    for text in texts[:12]:
        single.update([*text, ""])
        double.update(zip(["^", *text], [*text, ""]))
    assert sum(n == 1 for n in double.values()) > len(double) / 2
    total, followed = sum(single.values()), single | {"^": single[""]}
    kept = lambda counts: {k: n * language_model.discounts(Counter(counts.values())).get(n, 1.0) for k, n in counts.items()}
    unknown = 1 - sum(kept(single).values()) / total
    chance = {w: n / total for w, n in kept(single).items()}
    given = {pair: n / followed[pair[0]] for pair, n in kept(double).items()}

    def probability(before, word):
        if (before, word) in given:
            return given[before, word]
        after = [w for b, w in given if b == before]
        weight = (1 - sum(given[before, w] for w in after)) / (1 - sum(chance[w] for w in after)) if after else 1.0
        return weight * chance.get(word, unknown)

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, docs.where("doc_id < 12")).collect()}
    assert found == {i: pytest.approx(sum(math.log10(probability(*p)) for p in zip(["^", *t], [*t, ""]))) for i, t in enumerate(texts)}


def test_scores_do_not_depend_on_how_pairs_are_dealt_out(spark, monkeypatch):
    texts = [[w[:2] for w in words(60, i)] for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    together = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 8")).collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 10)
    monkeypatch.setattr(language_model, "BUCKET", 40)
    apart = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 8")).collect()}
    assert {i: r.score for i, r in apart.items()} == {i: pytest.approx(r.score) for i, r in together.items()}

    learnt = Counter(w for t in texts[:8] for w in [*t, ""])
    for i, text in enumerate(texts):
        tokens = [*text, ""]
        assert (apart[i].n_tokens, apart[i].n_known, apart[i].train_tokens) == (61, sum(w in learnt for w in tokens), 8 * 61)
        assert apart[i].base_score == pytest.approx(sum(math.log10((learnt[w] + 1) / (8 * 61 + len(learnt) + 1)) for w in tokens))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [(1, "c", 1, "add", '{"y": 2, "x": 1}', ["b"]), (1, "b", 3, "add", '{"x": "one"}', ["a", "gone"]), (1, "a", 5, "add", '{"x": 1, "z": [1,  2]}', []),
             (1, "p", 6, "add", '{"x": 1}', ["q"]), (1, "q", 7, "nothing", "{broken", ["p"]), (2, None, 1, "add", None, None),
             (3, "twice", 1, "add", '{"x": 1} {"x": 2}', [])]
    results = [(1, "a", 6, "3"), (1, "a", 9, "later"), (1, "c", 8, 'say "x"'), (1, "lost", 9, "5")]
    tools = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", False)])], "name string, parameters array<struct<name: string, type: string, required: boolean>>")
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), tools).collect()
    rows = {r.call_id: r for r in found}
    assert len(found) == 8
    assert [rows[k].step for k in "abcpq"] == [0, 1, 2, None, None]
    assert rows["c"].message == '{"arguments":{"x":1,"y":2},"id":"c","name":"add","result":"say \\"x\\""}'
    assert rows["a"].problems == ["unknown z"] and json.loads(rows["a"].message)["result"] == "3"
    assert rows["b"].problems == ["x is not integer", "no result"]
    assert rows["q"].problems == ["unknown tool", "waits for itself", "no result"]
    assert json.loads(rows["q"].message)["arguments"] == "{broken"
    assert rows["twice"].problems == ["arguments are not a JSON object", "no result"]
    assert json.loads(rows["twice"].message)["arguments"] == '{"x": 1} {"x": 2}'
    assert rows["lost"].problems == ["no call"] and rows[None].problems == ["arguments are not a JSON object", "no result"]
