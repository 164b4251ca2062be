"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import mixing
from tests.llm.helpers import words


def test_copies_with_four_fifths_in_common_are_dropped(spark):
    base = words(204, 1)  # 200 shingles
    near, apart = [*base[:184], *words(20, 2)], [*base[:160], *words(44, 3)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(apart))], "doc_id long, text string")
    # 180 of 220 different shingles in common are 82 %; 156 of 244 are 64 %.
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_texts_stay_in_place_when_copies_are_dropped(spark):
    docs = spark.createDataFrame([(i, " ".join(words(30, i // 2))) for i in range(40)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_documents_get_the_language_identified(spark):
    # Made-up languages: one writes with the letters a to d, the other with m to p.
    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcd"), "one") for i in range(60)] + [(i, text("mnop"), "two") for i in range(60, 120)]
    rows += [(200, text("abcd"), None), (201, text("mnop"), None), (202, "", "one"), (203, None, "one"), (204, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i: "one" for i in [*range(60), 200]} | {i: "two" for i in [*range(60, 120), 201]}
    with pytest.raises(ValueError, match="language to learn from"):
        corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_mixed_texts_hold_the_token_budget(spark):
    # Made-up texts; those of the second source have many more tokens per word.
    rows = [(i, " ".join(words(60, i)), "en", "a") for i in range(30)] + [(i, "漢字é" * 300, "zh", "b") for i in range(30, 33)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    def tokens(table):
        found = corpus_pipeline.encode_to_tokens(spark, table, "").groupBy("lang").agg(F.sum("n_tokens").alias("tokens"))
        return {r.lang: r.tokens for r in found.collect()}

    had = tokens(docs)
    leaves = spark.createDataFrame(list(had.items()), "lang string, tokens long")
    budgets = {r.lang: r.budget for r in mixing.allocate(leaves, ["lang"], sum(had.values()), 4, {}, 0.7).collect()}
    assert tokens(corpus_pipeline.mix_to_weights(spark, docs, "")) == {k: pytest.approx(n, abs=4) for k, n in budgets.items()}


def test_languages_are_identified_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = corpus_pipeline.keep_known_languages(spark, docs, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
