"""Token-id files with random access: ids are cut into 8-bit levels with continuation bitmaps.

A segment holds the ids of consecutive documents. Level 0 has the low byte of every id, level 1
the next byte of those ids that have one, and so on. A bitmap per level says which entries go on,
and a directory of counts, one per 512 bits, gives the place of an entry's next byte. Reading one
token therefore takes a few lookups and decodes nothing else. Frequent tokens have small ids in
most vocabularies, so many ids take little more than a byte.

Segments are stored as rows of a Parquet table: Spark then commits them atomically and any file
system it knows will do.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fleetlens.llm.library_tokens import library_encoder
from fleetlens.llm.tables import read_table
from fleetlens.llm.units import slices
from fleetlens.session import work_path

MAGIC, BLOCK_BITS = b"DAC1", 512
SEGMENT_DDL = "shard int, shard_start long, n_tokens long, first_doc_id long, segment binary"


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: documents in order, ``lengths`` ids each."""
    out = [np.asarray(doc_ids, "<i8").tobytes(), np.asarray(lengths, "<i8").tobytes()]
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        n = len(rest)
        levels.append(n)
        out.append(rest.astype(np.uint8).tobytes())
        if not more.any():
            break
        bits = np.packbits(np.concatenate([more, np.zeros(-n % BLOCK_BITS, bool)]), bitorder="little")
        ones = np.bitwise_count(bits.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.uint32)
        out += [bits.tobytes(), (np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes()]
        rest = rest[more] >> 8
    return MAGIC + struct.pack(f"<II{len(levels)}I", len(doc_ids), len(levels), *levels) + b"".join(out)


class Segment:
    """A packed segment, read in place."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        n_docs, n_levels = struct.unpack_from("<II", data, 4)
        sizes = struct.unpack_from(f"<{n_levels}I", data, 12)
        self._at, self._data = 12 + 4 * n_levels, data
        self.doc_ids, self.lengths = self._take("<i8", n_docs), self._take("<i8", n_docs)
        self._levels = []
        for i, n in enumerate(sizes):
            low = self._take("u1", n)
            blocks = -(-n // BLOCK_BITS) if i + 1 < n_levels else 0
            self._levels.append((low, self._take("u1", blocks * BLOCK_BITS // 8), self._take("<u4", blocks)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        values = np.frombuffer(self._data, kind, n, self._at)
        self._at += values.nbytes
        return values

    def token(self, position: int) -> int:
        """The id at one position, without decoding any other."""
        value = 0
        for level, (low, bits, ranks) in enumerate(self._levels):
            value |= int(low[position]) << (8 * level)
            if not len(bits) or not bits[position >> 3] >> (position & 7) & 1:
                return value
            block = position // BLOCK_BITS
            before = bits[block * BLOCK_BITS // 8:position >> 3]
            within = int(np.bitwise_count(before).sum()) + int(bits[position >> 3] & ((1 << (position & 7)) - 1)).bit_count()
            position = int(ranks[block]) + within
        return value

    def ids(self) -> np.ndarray:
        """All ids in order."""
        value = None
        for low, bits, _ in reversed(self._levels):
            here = low.astype(np.uint32)
            if value is not None:
                here[np.unpackbits(bits, count=len(low), bitorder="little").view(bool)] |= value << np.uint32(8)
            value = here
        return value


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 0,
                      segment_bytes: int = 4 << 20) -> None:
    """Encode whole texts and write their ids in ascending ``doc_id`` order.

    ``end_id`` is appended to every document (None: nothing is). Null texts are empty. A segment
    takes about ``segment_bytes`` of text, a longer document one of its own.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, done = library_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for texts in slices(batch.column("text"), segment_bytes):
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_numpy(zero_copy_only=False)
                first += len(texts)
                ids, at = encoder.encode(texts)
                lengths = np.diff(at)
                if end_id is not None:
                    ids, lengths = np.insert(ids, at[1:], end_id), lengths + 1
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array([shard], pa.int32()), "shard_start": [done], "n_tokens": [len(ids)],
                     "first_doc_id": [int(doc_ids[0])], "segment": pa.array([pack(doc_ids, lengths, ids)], pa.binary())})
                done += len(ids)

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENT_DDL).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and ``token_bytes``.

    ``token_bytes`` are the ids as little-endian unsigned 32-bit integers.
    """
    schema = T._parse_datatype_string(SEGMENT_DDL)
    segments = spark.read.schema(schema).parquet(path)
    # One row per task that wrote: as few as there were shuffle partitions.
    shards = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("segment")):
                segment = Segment(data.as_py())
                ends = np.cumsum(segment.lengths)
                at = np.concatenate([[0], ends * 4]).astype(np.int32)
                ids = segment.ids().astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment.doc_ids), pa.array(start + ends - segment.lengths),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(at), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "token_bytes"])

    return (segments.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("shard_start")).alias("start"), "segment")
            .mapInArrow(documents, "doc_id long, start long, token_bytes binary"))


def stored_token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back, and describe each document's ids.

    Returns doc_id, start, n_tokens (with the end id) and the CRC-32 of the stored ids.
    """
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"))
