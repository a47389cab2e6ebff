"""Fast tokenising inside tasks for tokenizers that drop white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Text to encode at once. The more there is, the more of its words are repeats; working arrays take about 10 times this.
ENCODED_BYTES = 8 << 20

# Distinct words remembered by a task before it starts afresh.
REMEMBERED = 400_000

# New words that go to the tokenizer as one text.
_TOGETHER = 4096

_TAIL = ".,!?;:#$%&*|<>()"


def _cuts(values: pa.Array) -> np.ndarray:
    """Where the values of a large string or binary array begin in its data, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)


def _cut(kind: pa.DataType, cuts: np.ndarray, data) -> pa.Array:
    """The large string or binary array whose values lie between ``cuts`` in ``data``."""
    return pa.Array.from_buffers(kind, len(cuts) - 1, [None, pa.py_buffer(np.ascontiguousarray(cuts)), pa.py_buffer(data or b"")])


class WordEncoder:
    """Token ids of whole texts.

    Corpora repeat their words, and if white space separates tokens without leaving one, the ids of a text are those
    of its words in a row. Arrow finds the distinct words and puts their ids in place, so that only words which are
    new to the task are handled one by one. A tokenizer that treats white space, case or punctuation otherwise gets whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._by_word = self._whole(["One,  two\nTHREE"]) == [b"".join(self._whole(["one", ",", "two", "three"]))]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; plain ones many at a time, cut where tokens end a word."""
        plain = [w for w in words if w.isalpha()]
        for at in range(0, len(plain), _TOGETHER):
            some = plain[at : at + _TOGETHER]
            whole = self._whole([" ".join(some)])[0]
            ends = np.flatnonzero(self._ends[np.frombuffer(whole, "<u4")]) + 1
            if len(ends) == len(some):
                cuts = (4 * np.append(0, ends)).tolist()
                self._words.update(zip(some, (whole[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))
        rest = [w for w in words if w not in self._words]
        self._words.update(zip(rest, self._whole(rest), strict=True))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, as bytes."""
        # Letters and the punctuation after them are tokens of their own; special tokens are neither.
        special = pc.match_substring(words, "<|")
        words = pc.if_else(special, words, pc.ascii_lower(words))
        letters = pc.ascii_rtrim(words, _TAIL)
        last = pc.utf8_slice_codeunits(letters, -1)
        # The one letter whose lower case ends in a mark, which joins the punctuation.
        special = pc.or_(special, pc.equal(last, "İ"))
        apart = pc.and_not(pc.utf8_is_alpha(last), special)
        cuts = np.repeat(_cuts(words), 2)[:-1]
        cuts[1::2] += pc.if_else(apart, pc.binary_length(letters), pc.binary_length(words)).to_numpy()
        parts = _cut(pa.large_string(), cuts, words.buffers()[2]).dictionary_encode()

        texts = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [t for t in texts if t not in self._words]
        if len(self._words) + len(new) > REMEMBERED:
            self._words.clear()
            new = texts
        if new:
            self._learn(new)
        ids = pa.array([self._words[t] for t in texts], pa.large_binary()).take(parts.indices)
        return _cut(pa.large_binary(), _cuts(ids)[::2], ids.buffers()[2])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin (one more at the end).

        ``data`` holds the UTF-8 bytes of the texts and ``offsets`` where each begins, one more at the end.
        """
        texts = _cut(pa.large_string(), offsets, data.tobytes())
        if self._by_word:
            split = pc.ascii_split_whitespace(texts)
            words = split.flatten().dictionary_encode()
            ids, firsts = self._word_ids(words.dictionary).take(words.indices), split.offsets.to_numpy()
        else:
            ids, firsts = pa.array(self._whole(texts.to_pylist()), pa.large_binary()), slice(None)
        return np.frombuffer(ids.buffers()[2] or b"", "<u4"), _cuts(ids)[firsts] // 4
