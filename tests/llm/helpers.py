"""Rows that several tests of this folder use. All texts are made up for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = ["", None, " ", "a  b", "a \n b", "\n\na\t b  c", " x", "a\x1cb !\x1c! c", "it's  'll we'll\n", "x<|endoftext|>y  <|endoftext|> z",
             "é" * 50 + " 漢字 漢字　漢 \U0001f389\U0001f389", "a" * 3000, "ab " * 300 + "   " + "q\n" * 40 + "  zz" * 500, "\r\n\r\nabc \r\n d"]


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]
