"""Naming the language of a text from word frequencies, with character grams for unseen words."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.llm.tables import map_batches
from domainsift.llm.textarrays import text_slices
from domainsift.session import materialize

#: Expected number of training documents taken of each language, chosen by a hash of their ids.
DOCS_PER_LANGUAGE = 4_000

# Entries of the model, most frequent first. Rarer words fall back to character grams.
MAX_WORDS, MAX_GRAMS = 60_000, 60_000
LONGEST_GRAM = 4

# Longer runs of letters are not words and teach nothing; they are still scored by their grams.
LONGEST_WORD = 64

# A score is the chance of the best language for a text of this many average words.
SCORE_WORDS = 8

_WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log frequency per language (columns) of known words and character grams.

    ``words`` and ``grams`` name rows of ``shares``; its last row stands for words without a known gram.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    shares: np.ndarray

    def rows(self, word: str) -> list[int]:
        """The row of a known word, else those of its longest known gram at each letter."""
        if word in self.words:
            return [self.words[word]]
        marked, found, row_of = f" {word} ", [], self.grams.get
        for at in range(len(marked) - 1):
            for end in range(at + LONGEST_GRAM, at, -1):
                row = row_of(marked[at:end])
                if row is not None:
                    found.append(row)
                    break
        return found or [len(self.shares) - 1]


class _Scores(dict):
    """Word to row of a growing score table, so that a text is scored by one lookup and one mean."""

    LIMIT = 300_000

    def __init__(self, model: LanguageModel):
        super().__init__()
        self._model = model
        self._table = np.zeros((2048, len(model.languages)), np.float32)
        self._new: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        self._new.append(self._model.rows(word))
        self[word] = row = len(self)
        return row

    def mean(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self._new:
            counts = np.fromiter(map(len, self._new), np.int64, len(self._new))
            parts = np.fromiter(chain.from_iterable(self._new), np.int64, counts.sum())
            sums = np.add.reduceat(self._model.shares[parts], np.cumsum(counts) - counts, axis=0)
            while len(self) > len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
            self._table[len(self) - len(counts) : len(self)] = sums / counts[:, None]
            self._new = []
        return self._table[at].mean(axis=0, dtype=np.float64)


def _log_shares(counts: DataFrame, key: str, size: int, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The ``size`` most frequent keys with their smoothed log share in each language."""
    wide = counts.groupBy(key).pivot("lang", languages).agg(F.sum("n"))
    totals = np.array([r or 0 for r in wide.agg(*[F.sum(f"`{name}`") for name in languages]).first()], float)
    shown = sum((F.coalesce(F.col(f"`{name}`"), F.lit(0)) for name in languages), F.lit(0))
    top = wide.orderBy(shown.desc(), key).limit(size).fillna(0).toPandas()
    shares = np.log((top[languages].to_numpy(float) + 0.5) / (totals + 0.5 * max(1, len(top)))).astype(np.float32)
    return top[key].tolist(), shares


def train_language_model(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Count words and character grams in a bounded, repeatable sample of (doc_id, text, lang)."""
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, docs_per_language / sizes[k])]), F.col("lang"))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_003)) / 1_000_003
    found = labelled.filter(place < share).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word")
    )
    found = found.filter(F.length("word") <= LONGEST_WORD)
    words = materialize(found.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language_words")
    marked = words.select("lang", "n", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"))
    starts = F.sequence(F.lit(1), F.length("word"))
    pieces = F.flatten(F.array(*[
        F.transform(starts, lambda at, size=size: F.substring(F.col("word"), at, F.lit(size)))
        for size in range(1, LONGEST_GRAM + 1)
    ]))
    grams = marked.select("lang", "n", F.explode(F.array_distinct(pieces)).alias("gram")).filter("gram != ' '")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    known, word_shares = _log_shares(words, "word", MAX_WORDS, languages)
    pieces, gram_shares = _log_shares(materialize(grams, "language_grams"), "gram", MAX_GRAMS, languages)
    unseen = np.zeros((1, len(languages)), np.float32)
    return LanguageModel(
        languages, {w: i for i, w in enumerate(known)}, {g: len(known) + i for i, g in enumerate(pieces)},
        np.concatenate([word_shares, gram_shares, unseen]),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, from ``text`` alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is everything if the
    model knows no language. Of equally likely languages the first by name wins.
    """
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    given, languages = docs.columns, model.languages
    schema = T.StructType(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double")

    def slices(batches):
        # Whole texts go back to Spark, which holds each batch it gets in memory outside its heap.
        for batch in batches:
            for row, _, offsets in text_slices(batch.column("text")):
                yield batch.slice(row, len(offsets) - 1)

    def name(batches):
        known = None
        for batch in slices(batches):
            names, scores = [], []
            for text in batch.column("text"):
                if known is None or len(known) > _Scores.LIMIT:
                    known = _Scores(sent.value)
                found = _WORD.findall(text.as_py().lower()) if text.is_valid and languages else []
                # Fractions and raised digits pass for words, but are no letters.
                if any(c.isalpha() for word in found for c in word):
                    mean = known.mean(found)
                    best = int(mean.argmax())
                    names.append(languages[best])
                    scores.append(1 / np.exp(SCORE_WORDS * (mean - mean[best])).sum())
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            columns = {c: batch.column(c) for c in given}
            yield columns | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_batches(docs, name, schema, streams=True)
