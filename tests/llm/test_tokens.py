"""Token counts, BPE and token files against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import byte_bpe, library_tokens, mixing, token_counts, token_files
from tests.llm.helpers import ODD_TEXTS, words

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
JSON, RANKS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TEXTS = [*ODD_TEXTS, " ".join(words(900, 1)), "\n".join(words(50, 2))]


@pytest.fixture(scope="module")
def expected():
    return [e.ids for e in Tokenizer.from_file(JSON).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.mark.parametrize("chunk,overlap", [(16_384, 1_024), (300, 60), (64, 8), (9, 2)])
def test_chunked_counts_equal_the_library(expected, chunk, overlap):
    counts = token_counts.count_texts(library_tokens.library_encoder(JSON), pa.array(TEXTS), chunk, overlap)
    assert counts.tolist() == [len(ids) for ids in expected]


def test_time_for_a_text_without_spaces_grows_with_its_length():
    encoder, seen = library_tokens.library_encoder(JSON), []
    count = token_counts.count_chunked
    text = "漢字" * 20_000

    class Watched(library_tokens.ByteLevelEncoder):
        def __init__(self):
            self.__dict__.update(encoder.__dict__)

        def ids(self, part):
            seen.append(len(part))
            return encoder.ids(part)

    assert count(Watched(), text, 3_000, 100) == len(encoder.ids(text))
    assert sum(seen) < 3 * len(text)


@pytest.mark.parametrize("name,kind", [("byte_bpe_50k", library_tokens.ByteLevelEncoder), ("word_bpe_49k", library_tokens.WordEncoder)])
def test_fast_encoders_equal_the_library(name, kind):
    pieces = ["a", "b", "s", "re", "ve", " ", "  ", "\n", "'", "'s", "'ll", "!", "1", "23", "É", "漢", "İ", "Σ", "\x1c", "\u2009", "\u0301", "é",
              "ß", "Ⅷ", "²", "<|endoftext|>", "\0", "🎉", "\x85"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(3_000)] + TEXTS
    path = os.path.join(FOLDER, f"{name}.json")
    encoder = library_tokens.library_encoder(path)
    assert isinstance(encoder, kind)
    ids, at = encoder.encode(pa.array(texts))
    library = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [e.ids for e in library]


def test_bpe_equals_the_library_and_decodes_to_the_text(spark):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("token_ids", F.lit("an older column"))
    for row in byte_bpe.encode_documents(docs, RANKS).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_rank_queue_gives_lowest_rank_then_leftmost():
    queue = byte_bpe.RankQueue(70_000)
    items = [(69_999, 1), (5, 9), (5, 2), (256, 0), (0, 7), (5, 4)]
    for rank, position in items:
        queue.push(rank, position)
    assert [queue.pop() for _ in items] == sorted(items)
    assert queue.pop() is None
    queue.push_all(*np.array(items).T)
    assert [(rank, at.tolist()) for rank, at in (queue.pop_bucket() for _ in range(4))] == [(0, [7]), (5, [2, 4, 9]), (256, [0]), (69_999, [1])]
    assert queue.pop_bucket() is None


def test_words_merged_together_equal_the_library():
    bpe = byte_bpe.ByteBpe.from_file(RANKS)
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(5)
    made = ["a" * n for n in range(1, 64)] + ["".join(rng.choice("aab é漢") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    made = [w for w in made if w.encode() not in bpe.ranks]
    assert bpe.merge_many([w.encode() for w in made]) == [library.encode_ordinary(w) for w in made]
    assert bpe.merge(b"ab" * 20_000) == library.encode_ordinary("ab" * 20_000)
    small = byte_bpe.ByteBpe({b"a": 5, b"b": 4, b"ab": 3, b"aba": 0, b"ba": 300})  # a later merge may have a lower rank
    assert small.merge_many([b"ababa", b"bab"]) == [small.merge(b"ababa"), small.merge(b"bab")] == [[0, 300], [4, 3]]


def test_segment_gives_every_token_without_decoding():
    ids = np.random.default_rng(0).choice([3, 200, 300, 65_000, 70_000, 2 ** 31], 3_000)
    segment = token_files.Segment(token_files.pack(np.array([4, 9]), np.array([1_000, 2_000]), ids))
    assert segment.ids().tolist() == ids.tolist()
    assert [segment.token(i) for i in range(len(ids))] == ids.tolist()


def test_token_files_keep_order_and_ids(spark, expected, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, JSON, segment_bytes=2_000)
    start = 0
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    assert len(rows) == len(TEXTS)
    for i, ids in enumerate(expected):
        assert rows[i].start == start
        assert np.frombuffer(rows[i].token_bytes, "<u4").tolist() == [*ids, 0]
        start += len(ids) + 1


def test_mixed_documents_hold_as_many_tokens_as_the_table(spark, tmp_path):
    # Made-up texts; one language writes without spaces.
    rows = [(i, " ".join(words(60, i)), "en", "a") for i in range(30)] + [(i, "漢字" * 300, "zh", "b") for i in range(30, 33)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sizes = docs.select("doc_id", token_counts.token_count(F.col("text"), JSON).alias("n"))
    spent = mixing.mixed_documents(spark, str(tmp_path), tokenizer_file=JSON).join(sizes, "doc_id").agg(F.sum(F.coalesce("prefix_tokens", "n"))).first()[0]
    assert spent == pytest.approx(sizes.agg(F.sum("n")).first()[0], abs=2)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(docs, RANKS).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "none"), JSON)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
