"""Packed sequences hold every id once and are full."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import packing
from tests.llm.helpers import ODD_TEXTS, words

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


def _pieces(sizes):
    return [packing.Piece(i, 0, n, np.arange(n, dtype=np.uint32)) for i, n in enumerate(sizes)]


def test_long_documents_are_spread_by_cost():
    placed, rest = packing.deal(_pieces([60, 60, 20, 20, 20, 20]), np.array([100, 100]), 10)
    assert not rest
    by_sequence = defaultdict(list)
    for sequence, _, piece in placed:
        by_sequence[sequence].append(len(piece.ids))
    assert sorted(by_sequence[0]) == sorted(by_sequence[1]) == [20, 20, 60]


def test_what_fits_nowhere_is_cut_to_fill_the_gaps():
    placed, rest = packing.deal(_pieces([70, 70, 70]), np.array([100, 100]), 10)
    assert [len(p.ids) for p in rest] == [10]
    assert sorted((s, o, p.doc_id, p.start, len(p.ids)) for s, o, p in placed) == [
        (0, 0, 0, 0, 70), (0, 70, 2, 0, 30), (1, 0, 1, 0, 70), (1, 70, 2, 30, 30)]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_every_id_lies_in_one_piece_and_nothing_is_padded(spark):
    texts = [*ODD_TEXTS, *(" ".join(words(n, n)) for n in range(1, 90, 3)), " ".join(words(2_000, 9)), "same", "same"]
    rows = [(i, t, "an older column") for i, t in enumerate(texts)] + [(0, "", "an older column")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    expected = sorted([*e.ids, 7] for e in Tokenizer.from_file(WORDS).encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False))
    found = packing.pack_documents(docs, WORDS, 7, length=128, pool=4).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.token_bytes) // 4 > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.token_bytes, "<u4").tolist()))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128 and end.bit_count() == 1
    first = parts.pop(0)  # an id that two empty rows have
    whole = [ids for _, _, ids in first]
    for pieces in parts.values():
        joined = [i for _, _, ids in sorted(pieces) for i in ids]
        assert {n for _, n, _ in pieces} == {len(joined)} and sorted(pieces)[0][0] == 0
        whole.append(joined)
    assert sorted(whole) == expected


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS, 1).count() == 0
