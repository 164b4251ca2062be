"""Token ids exactly as the ``tokenizers`` library gives them, several times faster.

A byte-level BPE vocabulary is a list of merge ranks, which a rank encoder applies without keeping
the library's record of every token. Vocabularies that mark the end of a word get the mark as a byte
that no text holds. Files of any other kind are read by the library itself.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fleetlens.llm.units import offsets_of

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [("NFC", None), ("Replace", r"\s+"), ("Lowercase", None)]
_END = "\0"
_LETTER, _NUMBER, _OTHER = 1, 2, 3
# What may follow an apostrophe that begins a contraction.
_SHORT_ENDS, _LONG_ENDS = "stmd", ("re", "ve", "ll")

Ragged = tuple[np.ndarray, np.ndarray]


def _byte_names() -> dict[str, int]:
    """The printable characters by which vocabulary files write bytes."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _joined(parts: list[np.ndarray]) -> Ragged:
    ids = np.concatenate(parts) if parts else np.zeros(0)
    return ids.astype(np.uint32), offsets_of(np.fromiter(map(len, parts), np.int64, len(parts)))


class LibraryEncoder:
    """Any tokenizer file, read by the library."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of all texts in a row, and the offsets at which texts begin and end; null is empty."""
        return _joined([self.ids(t or "") for t in texts.to_pylist()])


class ByteLevelEncoder:
    """Byte-level BPE; the tokenizer's special strings inside texts are special tokens."""

    def __init__(self, vocab: dict[str, int], specials: dict[str, int]):
        import tiktoken

        names = _byte_names()
        ranks = {bytes(names[c] for c in token): i for token, i in vocab.items() if token not in specials}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=specials)
        self.specials = tuple(specials)
        self.bytes_of = np.zeros(max([*ranks.values(), *specials.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in specials.items())]:
            self.bytes_of[i] = len(token)

    def ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of all texts in a row, and the offsets at which texts begin and end; null is empty."""
        return _joined([self.ids(t or "") for t in texts.to_pylist()])


@functools.cache
def _classes() -> np.ndarray:
    """Letter, number, other or white space (0) for every code point."""
    found = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (0, r"\s+")):
        for run in regex.finditer(pattern, every):
            found[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    found[0] = 0
    return found


def _word_ends(points: np.ndarray) -> np.ndarray:
    """Where the matches of the word pattern end, in code points that begin and end with white space."""
    kinds = _classes()[points]
    ends = (kinds[:-1] != 0) & ((kinds[1:] != kinds[:-1]) | (kinds[:-1] == _NUMBER))
    marks = np.flatnonzero(points[:-3] == ord("'"))
    marks = marks[kinds[marks - 1] != _OTHER]
    after = points[marks + 1]
    short = np.isin(after, [ord(c) for c in _SHORT_ENDS])
    long = np.zeros(len(marks), bool)
    for first, second in _LONG_ENDS:
        long |= (after == ord(first)) & (points[marks + 2] == ord(second))
    ends[marks[short | long]] = False
    ends[marks[short] + 1] = True
    ends[marks[long] + 2] = True
    return np.flatnonzero(ends) + 1


class WordEncoder:
    """BPE over lower-case words whose last symbol carries the mark of a word's end."""

    def __init__(self, vocab: dict[str, int], specials: dict[str, int], suffix: str, library: LibraryEncoder):
        import tiktoken

        names, self._library = _byte_names(), library
        tokens = {}
        for token, i in vocab.items():
            if token not in specials:
                body = token.removesuffix(suffix)
                tokens[bytes(names[c] for c in body) + (_END.encode() if body != token else b"")] = i
        # A last byte takes its mark before anything is merged.
        marked = [bytes([b, 0]) for b in range(256)]
        order = [*marked, *sorted((t for t in tokens if len(t) > 1 and t not in set(marked)), key=tokens.get), *(bytes([b]) for b in range(256))]
        self._encoding = tiktoken.Encoding("ranks", pat_str=r"[^\s\x00]+\x00|\x00", special_tokens={},
                                           mergeable_ranks={t: rank for rank, t in enumerate(order)})
        self._ids = np.array([tokens.get(t, 0) for t in order], np.uint32)
        self._border = order.index(_END.encode())
        self._odd = regex.compile("|".join(map(regex.escape, [_END, *specials])))

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of all texts in a row, and the offsets at which texts begin and end; null is empty."""
        rows = [t or "" for t in texts.to_pylist()]
        odd = {i: self._library.ids(t) for i, t in enumerate(rows) if self._odd.search(t)}
        # Each text is followed by a lone mark, which comes out as a token of its own.
        plain = _END.join([" ", *("" if i in odd else _lowered(t) for i, t in enumerate(rows)), " "])
        points = np.frombuffer(plain.encode("utf-32-le"), np.uint32)
        found = self._encoding.encode_to_numpy(np.insert(points, _word_ends(points), 0).tobytes().decode("utf-32-le"), disallowed_special=())
        borders = np.flatnonzero(found == self._border)
        ids = self._ids[found]
        return _joined([odd[i] if i in odd else ids[a + 1:b] for i, (a, b) in enumerate(zip(borders[:-1], borders[1:]))])


def _lowered(text: str) -> str:
    """Composed characters in lower case, each by itself."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@functools.lru_cache(maxsize=4)
def library_encoder(tokenizer_file: str) -> LibraryEncoder | ByteLevelEncoder | WordEncoder:
    """The fastest encoder that gives the ids of a ``.json`` tokenizer file, without begin, end or added tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    model, before, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    specials = {t["content"]: t["id"] for t in added}
    plain = (model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "fuse_unk", "byte_fallback"))
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added) and not spec.get("truncation"))
    steps = before.get("pretokenizers", [before])
    if plain and not spec.get("normalizer") and not model.get("end_of_word_suffix") and len(steps) == 1 \
            and steps[0].get("type") == "ByteLevel" and steps[0].get("use_regex", True) and not steps[0]["add_prefix_space"]:
        return ByteLevelEncoder(model["vocab"], specials)
    normalizers = [(n["type"], n.get("pattern", {}).get("Regex")) for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    if plain and model.get("end_of_word_suffix") and normalizers == _WORD_NORMALIZERS and len(steps) == 2 \
            and steps[0].get("pattern") == {"Regex": _WORDS} and steps[0].get("behavior") == "Removed" and steps[1].get("use_regex") is False:
        return WordEncoder(model["vocab"], specials, model["end_of_word_suffix"], LibraryEncoder(tokenizer_file))
    return LibraryEncoder(tokenizer_file)
