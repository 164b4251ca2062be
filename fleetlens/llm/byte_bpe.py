"""Byte-level BPE from a rank file: encoding by a queue over merge ranks, and decoding.

Short words are merged together, all that wait for the same rank in one step.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_table
from fleetlens.llm.units import UnitEncoder, gather, slices

# The split pattern that belongs to the rank files.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Matches of up to so many bytes are merged together, longer ones each by itself.
SHORT = 64


class RankQueue:
    """Positions to merge, lowest rank first and leftmost first within a rank.

    A bit per rank says whether its bucket holds positions, and a bit per word of those bits
    says whether the word has any, so finding the next rank takes two find-first-set steps
    however many ranks and positions there are.
    """

    _SHIFT = 8

    def __init__(self, n_ranks: int):
        self._words = [0] * ((n_ranks >> self._SHIFT) + 1)
        self._summary = 0
        self._buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets.get(rank)
        if bucket is None:
            self._buckets[rank] = [position]
            word = rank >> self._SHIFT
            self._words[word] |= 1 << (rank & 255)
            self._summary |= 1 << word
        else:
            heappush(bucket, position)

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Many entries at once, to be taken out by ``pop_bucket``."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order].tolist()
        if not positions:
            return
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(positions)]):
            if rank not in self._buckets:
                self.push(rank, positions[a])
                a += 1
            self._buckets[rank] += positions[a:b]

    def pop_bucket(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and all positions that wait for it, in order."""
        if not self._summary:
            return None
        word = (self._summary & -self._summary).bit_length() - 1
        bits = self._words[word]
        low = bits & -bits
        rank = (word << self._SHIFT) | (low.bit_length() - 1)
        self._words[word] = bits ^ low
        if bits == low:
            self._summary ^= 1 << word
        return rank, np.sort(np.array(self._buckets.pop(rank)))

    def pop(self) -> tuple[int, int] | None:
        if not self._summary:
            return None
        word = (self._summary & -self._summary).bit_length() - 1
        bits = self._words[word]
        low = bits & -bits
        rank = (word << self._SHIFT) | (low.bit_length() - 1)
        bucket = self._buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self._buckets[rank]
            self._words[word] = bits ^ low
            if bits == low:
                self._summary ^= 1 << word
        return rank, position


class ByteBpe:
    """A vocabulary of byte strings; the id of a token is also the rank of its merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self._longest = ranks, max(map(len, ranks))
        self._queue = RankQueue(max(ranks.values()) + 1)
        by_id = sorted((i, t) for t, i in ranks.items())
        self._lengths = np.zeros(by_id[-1][0] + 1, np.int64)
        self._lengths[[i for i, _ in by_id]] = [len(t) for _, t in by_id]
        self._bytes = np.frombuffer(b"".join(t for _, t in by_id), np.uint8)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        # Two tokens that together are a token, as one number, and the rank of their merge.
        pairs = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t))
                       if t[:k] in ranks and t[k:] in ranks)
        self._pairs, self._pair_ranks = np.array([*pairs, (2 ** 62, -1)], np.int64).T.copy()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, word: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        ranks, longest, queue = self.ranks, self._longest, self._queue
        if (known := ranks.get(word)) is not None:
            return [known]
        n = len(word)
        end = list(range(1, n + 1))  # of the part that begins here; 0 once merged into the part before
        before = list(range(-1, n))
        for i in range(n - 1):
            if (rank := ranks.get(word[i:i + 2])) is not None:
                queue.push(rank, i)
        while (item := queue.pop()) is not None:
            rank, i = item
            middle = end[i]
            if not middle or middle >= n:
                continue
            last = end[middle]
            if last - i > longest or ranks.get(word[i:last]) != rank:
                continue  # the parts here have changed since this entry was made
            end[i], end[middle] = last, 0
            if last < n:
                before[last] = i
                if end[last] - i <= longest and (r := ranks.get(word[i:end[last]])) is not None:
                    queue.push(r, i)
            if i:
                p = before[i]
                if last - p <= longest and (r := ranks.get(word[p:last])) is not None:
                    queue.push(r, p)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i:end[i]]])
            i = end[i]
        return ids

    def merge_many(self, words: list[bytes]) -> list[list[int]]:
        """Ids of many short matches, merged together.

        The lowest rank of all is the next one of every word that waits for it, so each step merges
        the leftmost such pair of all these words at once.
        """
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends, n = np.cumsum(sizes), int(sizes.sum())
        word_of = np.repeat(np.arange(len(words)), sizes)
        # Place n stands for what is outside a word; no pair has it.
        ids = np.append(self._byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends - sizes] = n
        current, changed, queue = np.full(n + 1, -1), np.arange(n), self._queue
        while True:
            pairs = ids[changed] << 32 | ids[after[changed]]
            at = np.searchsorted(self._pairs, pairs)
            ranks = np.where(self._pairs[at] == pairs, self._pair_ranks[at], -1)
            current[changed] = ranks
            found = ranks >= 0
            queue.push_all(ranks[found], changed[found])
            if (item := queue.pop_bucket()) is None:
                break
            rank, waiting = item
            waiting = waiting[current[waiting] == rank]  # the others have changed since
            owners = word_of[waiting]
            again = np.flatnonzero(owners[1:] == owners[:-1]) + 1
            if len(again):
                queue.push_all(np.full(len(again), rank), waiting[again])
                waiting = np.delete(waiting, again)
            middle = after[waiting]
            last = after[middle]
            ids[waiting], ids[middle], current[middle] = rank, -1, -1
            after[waiting], before[last] = last, waiting
            left = before[waiting]
            changed = np.concatenate([left[left < n], waiting])
        kept = np.flatnonzero(ids[:n] >= 0)
        flat, stops = ids[kept].tolist(), np.searchsorted(kept, ends).tolist()
        return [flat[a:b] for a, b in zip([0, *stops], stops)]

    def encode_units(self, units: list[str]) -> list[list[int]]:
        parts = [SPLIT.findall(unit) for unit in units]
        words = {word: word.encode() for found in parts for word in found}
        short = [word for word, data in words.items() if len(data) <= SHORT and data not in self.ranks]
        ids = dict(zip(short, self.merge_many([words[word] for word in short])))
        ids.update((word, self.merge(data)) for word, data in words.items() if word not in ids)
        return [[i for word in found for i in ids[word]] for found in parts]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the number of bytes of each id."""
        lengths = self._lengths[ids]
        return gather(self._bytes, self._starts[ids], lengths), lengths


@functools.lru_cache(maxsize=4)
def _loaded(rank_file: str) -> tuple[ByteBpe, UnitEncoder]:
    bpe = ByteBpe.from_file(rank_file)
    return bpe, UnitEncoder(bpe.encode_units)


def encode(text: Column | str, rank_file: str) -> Column:
    """Token ids of a text column; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, encoder = _loaded(rank_file)
        for texts in batches:
            for part in slices(texts, 1 << 20):
                ids, at = encoder.encode(part)
                yield pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))

    return ids_of(text)


def token_count(text: Column | str, rank_file: str) -> Column:
    """Number of token ids of a text column; null and empty texts have none."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, encoder = _loaded(rank_file)
        for texts in batches:
            for part in slices(texts, 1 << 20):
                yield pa.array(np.diff(encoder.encode(part)[1]))

    return count(text)


def decode(ids: Column | str, rank_file: str) -> Column:
    """The bytes that a column of token ids stands for; null gives no bytes.

    They are bytes, not text: a cut sequence of ids may end inside a character.
    """

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe, _ = _loaded(rank_file)
        for rows in (part for batch in batches for part in (batch.slice(i, 500) for i in range(0, len(batch), 500))):
            flat = rows.flatten().to_numpy(zero_copy_only=False)
            counts = np.asarray(pc.fill_null(pc.list_value_length(rows), 0))
            data, lengths = bpe.decode(flat)
            at = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
            yield pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])

    return bytes_of(ids)


def rank_file_or_default(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Documents with ``token_ids`` and the text ``decoded`` from them; columns so named are replaced."""
    encoded = docs.withColumn("token_ids", encode(F.col("text"), rank_file))
    return encoded.withColumn("decoded", decode(F.col("token_ids"), rank_file))


def digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_round_trips(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document, and return digests by which both can be compared."""
    return digests(encode_documents(read_table(spark, data_dir, "documents"), rank_file_or_default(rank_file)))
