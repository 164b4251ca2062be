"""Pack documents into training sequences of equal length and about equal attention cost.

A document costs its length plus a share of its length squared, since its tokens attend to each
other only. Documents are dealt from the longest to the shortest, each to the sequence that costs
least so far and still has room for it; those that fit nowhere whole are cut to fill the gaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.library_tokens import library_encoder
from fleetlens.llm.tables import read_table
from fleetlens.llm.units import slices

PIECE_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary"


@dataclass
class Piece:
    """Consecutive ids of one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
                Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at:]))


def deal(pieces: list[Piece], rooms: np.ndarray, width: int) -> tuple[list[tuple[int, int, Piece]], list[Piece]]:
    """Place pieces in sequences with the given ``rooms``: (sequence, offset, piece), and what is left over.

    With at least as many ids as there is room, every sequence ends up full.
    """
    free, cost, placed, unfit = rooms.copy(), np.zeros(len(rooms)), [], []
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        size = len(piece.ids)
        best = int(np.where(free >= size, cost, np.inf).argmin())
        if free[best] < size:
            unfit.append(piece)
            continue
        placed.append((best, int(rooms[best] - free[best]), piece))
        free[best] -= size
        cost[best] += size * (1 + size / (6 * width))
    rest = []
    for piece in unfit:  # the largest gaps first, for the fewest cuts
        while len(piece.ids) and free.any():
            gap = int(free.argmax())
            part, piece = piece.cut(int(free[gap]))
            placed.append((gap, int(rooms[gap] - free[gap]), part))
            free[gap] -= len(part.ids)
        if len(piece.ids):
            rest.append(piece)
    return placed, rest


def _last_rooms(total: int, length: int) -> np.ndarray:
    """Full sequences, then one for each power of two that the rest of the ids consists of."""
    rest = total % length
    return np.array([length] * (total // length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)


def _table(placed: list[tuple[int, int, Piece]], first: int) -> pa.RecordBatch:
    pieces = [p for _, _, p in placed]
    columns = {"doc_id": [p.doc_id for p in pieces], "start": [p.start for p in pieces], "length": [len(p.ids) for p in pieces],
               "doc_tokens": [p.doc_tokens for p in pieces], "sequence_id": [first + s for s, _, _ in placed], "offset": [o for _, o, _ in placed]}
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()}
                                      | {"token_bytes": pa.array([p.ids.tobytes() for p in pieces], pa.binary())})


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2_048, pool: int = 256, width: int = 1_024) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, null texts are empty, and rows that
    repeat an id are packed each by itself. ``end_id`` follows every document. ``pool`` sequences are
    filled at a time, and ``width`` is the width of the model, which sets the weight of the squared term.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``token_bytes``, the ids as
    little-endian unsigned 32-bit integers. Sequences are full, but for a few at the end of each task
    whose lengths are powers of two; none needs padding.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, following = library_encoder(tokenizer_file), TaskContext.get().partitionId() << 36
        waiting, tokens = [], 0
        full = np.full(pool, length, np.int64)
        for batch in batches:
            first = 0
            for texts in slices(batch.column(1), 1 << 20):
                ids, at = encoder.encode(texts)
                whole = []
                for doc_id, a, b in zip(batch.column(0).slice(first, len(texts)).to_pylist(), at[:-1], at[1:]):
                    piece = Piece(doc_id, 0, int(b - a) + 1, np.append(ids[a:b], np.uint32(end_id)).astype("<u4"))
                    while len(piece.ids) > length:
                        part, piece = piece.cut(length)
                        whole.append((len(whole), 0, part))
                    waiting.append(piece)
                    tokens += len(piece.ids)
                first += len(texts)
                if whole:
                    yield _table(whole, following)
                    following += len(whole)
                while tokens >= pool * length:
                    taken, size = 0, 0
                    while size < pool * length:
                        size += len(waiting[taken].ids)
                        taken += 1
                    placed, rest = deal(waiting[:taken], full, width)
                    yield _table(placed, following)
                    following += pool
                    waiting, tokens = rest + waiting[taken:], tokens - pool * length
        if waiting:
            yield _table(deal(waiting, _last_rooms(tokens, length), width)[0], following)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECE_DDL)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; each piece with the CRC-32 of its ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path, end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
