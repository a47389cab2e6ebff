import re
import unicodedata

import numpy as np
import pytest
from domainsift.operators.tokens import SUBWORD_SPECIALS, subword_vocabulary


def _words(text: str) -> list[str]:
    apart = [f" {c} " if unicodedata.category(c)[0] == "P" or c in "$+<=>^`|~" else c for c in text.lower()]
    return "".join(apart).split()


def _length(text: str, pieces: set[str]) -> int:
    total = 2
    for part in re.split(r"(\[CLS\]|\[SEP\])", text):
        if part in ("[CLS]", "[SEP]"):
            total += 1
            continue
        for word in _words(part):
            cut, rest = 0, word
            while rest:
                fits = [n for n in range(1, len(rest) + 1) if ("##" if cut else "") + rest[:n] in pieces]
                if not fits:
                    cut = 1
                    break
                cut, rest = cut + 1, rest[max(fits):]
            total += cut
    return total


def test_small_vocabulary_keeps_characters_and_the_most_frequent_words(spark):
    rows = spark.createDataFrame([("[CLS] aba aba cb [SEP]",), ("Cb. aba",), (None,), ("",)], "text string")
    found = {r.token: r.token_id for r in subword_vocabulary(rows, "text", size=5).collect()}
    # Both words are over 0.1% of all, so the vocabulary outgrows its size.
    assert list(found) == [*SUBWORD_SPECIALS, "##a", "##b", ".", "a", "c", "aba", "cb"]
    assert sorted(found.values()) == list(range(12))
