"""64-bit hashes of the words and word shingles of texts, for whole batches at a time.

Words are the stretches between ASCII white space, with A to Z in lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_RNG = np.random.default_rng(20_240_501)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_VISIBLE = np.ones(256, np.int8)
_VISIBLE[[9, 10, 11, 12, 13, 32]] = 0
_VALUE = _RNG.integers(1, 2 ** 64, 256, np.uint64, endpoint=False)[_FOLD]
_BASE = 0x9E3779B97F4A7C15
_PLACES = _RNG.integers(1, 2 ** 64, SHINGLE_WORDS, np.uint64, endpoint=False) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 16)
        known = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
        if size <= 2 << 20:
            _POWERS[base] = known
    return known[:n]


def word_hashes(texts: pa.Array, in_word: np.ndarray = _VISIBLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and the number of words of each text; null is empty.

    ``in_word`` tells for each byte whether it belongs to words; spaces must not.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "").cast(pa.binary())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    data = np.frombuffer(b" ".join(texts.to_pylist()) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(in_word[data], prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    # A word is the sum of its bytes' values times powers of the base, counted from its start.
    inverse = powers(pow(_BASE, -1, 2 ** 64), len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUE[data] * inverse[1:], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * powers(_BASE, len(data) + 1)[starts])
    return hashes, np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)])))


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingle hashes of one text, sorted; a shorter text is one shingle, an empty one none."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for j, place in enumerate(_PLACES[:len(words)]):
        total += words[j:j + n] * place
    return np.unique(mix(total))


def sequence_key(words: np.ndarray) -> bytes:
    """128 bits that stand for the whole sequence of words."""
    return b"".join(int((words * powers(base, len(words))).sum(dtype=np.uint64)).to_bytes(8, "little")
                    for base in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
