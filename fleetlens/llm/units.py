"""Split texts where byte-level tokenizers always split them, and encode each distinct piece once.

The split pattern of byte-level BPE tokenizers never lets a token cross these points: before a
single space or newline that a visible character follows, and around longer runs of white space
as the pattern itself cuts them. The pieces between them ("units") can be encoded separately, so
a text costs a hash lookup per word instead of a run of the tokenizer.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it; Python's \s also has the separators \x1c to \x1f.
_SPACE = r"[^\S\x1c-\x1f]"
_VISIBLE = r"[\S\x1c-\x1f]"
UNIT = re.compile(rf" ?{_VISIBLE}+|{_SPACE}+(?!{_VISIBLE})|{_SPACE}")
# Texts in which white space is more than single spaces and newlines between words.
_IRREGULAR = (r"[ \n][ \n]|[ \n]$|[\t\x0b\x0c\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
# Stands before a piece that is a unit as it is; no regular text holds it.
_BARE = "\r"

Ragged = tuple[np.ndarray, np.ndarray]


def slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Consecutive runs of ``texts`` of about ``max_bytes`` each, one text at least.

    They keep the memory of a worker small whatever the size of its batches; what Arrow has freed
    goes back to the system at the end.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, joined."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


class UnitEncoder:
    """Token ids of texts, from an encoder of single units.

    ``encode_units`` maps strings to lists of ids. Texts that hold one of ``specials`` are handed
    to it whole, since such strings may be tokens of their own. About ``max_units`` units are
    remembered; those not seen for longest are forgotten, which changes the time taken, never a result.
    """

    def __init__(self, encode_units: Callable[[list[str]], list[list[int]]], specials: tuple[str, ...] = (),
                 max_units: int = 250_000):
        self._encode, self._max, self._known, self._older = encode_units, max_units, {}, {}
        self._specials = "|".join(re.escape(s) for s in specials)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces of all texts and how many each text has."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        odd = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        whole = (pc.match_substring_regex(texts, self._specials).to_numpy(zero_copy_only=False)
                 if self._specials else np.zeros(len(texts), bool))
        odd = odd | whole
        plain = texts.filter(pa.array(~odd))
        split = pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise(_BARE, plain, ""), "\n", " \n"), " ")
        counts = np.zeros(len(texts), np.int64)
        counts[~odd] = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        if not odd.any():
            return split.flatten(), counts
        where = np.flatnonzero(odd)
        lists = [[t] if whole[i] else UNIT.findall(t) for i, t in zip(where, texts.filter(pa.array(odd)).to_pylist())]
        counts[where] = [len(x) for x in lists]
        values = pa.concat_arrays([split.flatten(), pa.array([_BARE + u for x in lists for u in x], pa.string())])
        first = np.zeros(len(texts), np.int64)
        first[~odd] = offsets_of(counts[~odd])[:-1]
        first[where] = len(values) - counts[where].sum() + offsets_of(counts[where])[:-1]
        return values.take(pa.array(gather(np.arange(len(values)), first, counts))), counts

    def _blobs(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        if len(self._known) > self._max // 2:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        known.update((p, older[p]) for p in pieces if p in older and p not in known)
        missing = [p for p in pieces if p not in known]
        if missing:
            units = [p[1:] if p[:1] == _BARE else p if p[:1] == "\n" else " " + p for p in missing]
            for p, ids in zip(missing, self._encode(units)):
                known[p] = struct.pack(f"<{len(ids)}I", *ids)
        return [known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of all texts in a row, and the offsets at which texts begin and end."""
        pieces, counts = self._pieces(texts)
        coded = pieces.dictionary_encode()
        blobs = self._blobs(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        codes = coded.indices.to_numpy(zero_copy_only=False)
        ids = gather(np.frombuffer(b"".join(blobs), "<u4"), offsets_of(lengths)[:-1][codes], lengths[codes])
        return ids, offsets_of(lengths[codes])[offsets_of(counts)]
