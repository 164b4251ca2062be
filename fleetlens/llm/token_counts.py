"""Token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.library_tokens import ByteLevelEncoder, LibraryEncoder, WordEncoder, library_encoder
from fleetlens.llm.tables import read_table
from fleetlens.llm.units import slices

CHUNK_BYTES, OVERLAP_BYTES = 1 << 20, 4_096
# Places that byte-level tokenizers never join over, whatever the text before and after them:
# before white space, and where letters or digits end.
STABLE = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")


class _Text:
    """One text as bytes, encoded stretch by stretch."""

    def __init__(self, encoder: ByteLevelEncoder, text: str):
        self._encoder, self.data = encoder, text.encode()
        self._specials = [(m.start(), m.end()) for s in encoder.specials for m in regex.finditer(regex.escape(s.encode()), self.data)]

    def cut(self, at: int) -> int:
        """The first place from ``at`` on that does not lie inside a character."""
        while at < len(self.data) and self.data[at] & 0xC0 == 0x80:
            at += 1
        return min(at, len(self.data))

    def token_ends(self, start: int, end: int) -> np.ndarray:
        return start + np.cumsum(self._encoder.bytes_of[self._encoder.ids(self.data[start:end].decode())])

    def stable(self, start: int, end: int) -> list[int]:
        """Stable places strictly between two places, none of them inside a special string."""
        text = self.data[start:end].decode()
        places, at, done = [], start, 0
        for found in STABLE.finditer(text):
            at, done = at + len(text[done:found.start()].encode()), found.start()
            if start < at < end and not any(a < at < b for a, b in self._specials):
                places.append(at)
        return places


def count_chunked(encoder: ByteLevelEncoder, text: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """Tokens of ``text`` from chunks that overlap, spliced where both have a token end at a stable place.

    An overlap without such a place is widened to twice its size, up to the last splice. If there is
    none in the whole chunk, it is one single word so far, and the chunk grows to twice its size.
    """
    whole = _Text(encoder, text)
    size, done, total = len(whole.data), 0, 0
    end = whole.cut(chunk)
    left = whole.token_ends(0, end)
    while end < size:
        back, splice = overlap, None
        while splice is None:
            start = max(done, whole.cut(end - back))
            places = whole.stable(start, end)
            if places:
                upto = whole.cut(max(start + chunk, end + 1))
                right = whole.token_ends(start, upto)
                common = np.intersect1d(np.intersect1d(left, right), places)
                splice = int(common[0]) if len(common) else None
            if splice is None and start == done:
                break
            back *= 2
        if splice is None:
            end = whole.cut(done + 2 * (end - done))
            left = whole.token_ends(done, end)
            continue
        total += int(np.searchsorted(left, splice, side="right"))
        left, done, end = right[right > splice], splice, upto
    return total + len(left)


def count_texts(encoder: ByteLevelEncoder | WordEncoder | LibraryEncoder, texts: pa.Array, chunk: int = CHUNK_BYTES,
                overlap: int = OVERLAP_BYTES) -> np.ndarray:
    """Tokens of each text; null counts as empty. Tokenizers that are not byte-level take texts whole."""
    if not isinstance(encoder, ByteLevelEncoder):
        return np.diff(encoder.encode(texts)[1])
    long = pc.fill_null(pc.greater(pc.binary_length(texts), chunk), False).to_numpy(zero_copy_only=False)
    counts = np.diff(encoder.encode(pc.if_else(pa.array(long), "", texts))[1])
    for i in np.flatnonzero(long):
        counts[i] = count_chunked(encoder, texts[i].as_py(), chunk, overlap)
    return counts


def token_count(text: Column | str, tokenizer_file: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> Column:
    """Number of tokens of a text column, as the tokenizer's own library counts them.

    No begin, end or added tokens; no truncation. Null and empty texts have 0 tokens.
    """
    if not 0 < 2 * overlap <= chunk:
        raise ValueError("the overlap must be positive and at most half a chunk")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = library_encoder(tokenizer_file)
        for texts in batches:
            for part in slices(texts):
                yield pa.array(count_texts(encoder, part, chunk, overlap), pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
