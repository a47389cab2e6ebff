"""Rule-based document quality: simple counts, and a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into a fixed number of buckets. One pass counts buckets over the
whole corpus and over a trusted part of it, by language, so that a language with little trusted text
does not pass for junk. The smoothed ratio of the two multinomials then weighs each document, divided
by its length. Every document is held against the same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsift.llm.repeats import covered
from domainsift.llm.tables import map_batches
from domainsift.llm.textarrays import IS_SPACE, RollingHash, mix, text_slices, word_codes, word_spans
from domainsift.session import materialize

BUCKET_BITS = 16

# Added to the found and to the expected count of each bucket. Buckets expected less often than this in
# trusted text stay near 0, so rare words count little in a corpus of any size, and common ones fully.
PRIOR_COUNT = 5

# Languages that are counted apart, the most common ones; all others count as one.
LANGUAGES = 128

# Average log ratio per word and word pair below which a document is dropped.
MIN_RATIO = -0.1

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# Bits of the bitmap that finds probably trusted documents: for each trusted id, and at most (16 MB). A fuller one only lets more texts pass.
SLOTS_PER_ID, MAX_SLOTS = 16, 1 << 27

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def _features(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, then of every word pair inside a text; and their text."""
    shift = np.uint64(64 - BUCKET_BITS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = RollingHash(codes).grams(2)
    inside = text[1:] == text[:-1]
    buckets = np.append(mix(codes) >> shift, pairs[inside] >> shift).astype(np.int64)
    return buckets, np.append(text, text[1:][inside])


def _language_number(docs: DataFrame) -> Column:
    """A number below LANGUAGES for the language of a document, 0 for null and rare ones."""
    sizes = docs.filter("lang is not null").groupBy("lang").count()
    common = [r["lang"] for r in sizes.orderBy(F.desc("count"), "lang").limit(LANGUAGES - 1).collect()]
    known = F.array(*map(F.lit, common)).cast("array<string>")
    return F.coalesce(F.array_position(known, F.col("lang").cast("string")), F.lit(0)).cast("int")


def bucket_counts(docs: DataFrame) -> DataFrame:
    """(bucket, raw, trusted) over all texts; ``docs`` comes from :func:`mark_trusted`, with ``text`` and ``lang``.

    ``raw`` is weighted so that each language has the same share of it as of the trusted text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros((2, LANGUAGES << BUCKET_BITS), np.int64)
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            lang = batch.column("lang").to_numpy().astype(np.int64) << BUCKET_BITS
            for row, data, offsets in text_slices(batch.column("text")):
                starts, ends, first = word_spans(data, offsets)
                buckets, text = _features(word_codes(data, starts, ends), first)
                buckets += lang[text + row]
                again = trusted[text + row]
                np.add.at(totals[0], buckets[~again], 1)
                np.add.at(totals[1], buckets[again], 1)
        held = np.flatnonzero(totals.any(axis=0))
        yield {
            "lang": (held >> BUCKET_BITS).astype(np.int32), "bucket": (held & ((1 << BUCKET_BITS) - 1)).astype(np.int32),
            "raw": totals[0][held], "trusted": totals[1][held],
        }

    numbered = docs.select("text", "trusted", _language_number(docs.filter(~F.col("trusted"))).alias("lang"))
    parts = map_batches(numbered, count, "lang int, bucket int, raw long, trusted long", streams=True)
    sums = [F.sum(c).alias(c) for c in ("raw", "trusted")]
    counts = materialize(parts.groupBy("lang", "bucket").agg(*sums), "bucket_counts")
    weights = counts.groupBy("lang").agg((F.sum("trusted") / F.sum("raw")).alias("weight"))
    weighted = counts.join(F.broadcast(weights), "lang").withColumn("raw", F.col("raw") * F.col("weight"))
    return weighted.groupBy("bucket").agg(*sums)


def log_ratios(counts: DataFrame) -> np.ndarray:
    """The log ratio of each bucket, trusted over raw: one number for each of 65,536 buckets."""
    rows = counts.toPandas()
    raw, trusted = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    raw[rows["bucket"]], trusted[rows["bucket"]] = rows["raw"], rows["trusted"]
    expected = raw * (trusted.sum() / max(1, raw.sum()))
    return np.log((trusted + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def may_be_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All ``docs`` whose doc_id is in ``ids``, and a few others: ids are looked up by hash in a bitmap of bounded size."""
    slots = min(MAX_SLOTS, max(1, ids.count()) * SLOTS_PER_ID)
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(slots))
    block, place = F.shiftright(slot, 15), slot.bitwiseAND(32767)
    maps = ids.groupBy(block.alias("__block")).agg(F.bitmap_construct_agg(place).alias("__map"))
    byte = F.conv(F.hex(F.substring("__map", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("__block", block).join(F.broadcast(maps), "__block")
    return found.filter(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1).select(*docs.columns)


def mark_trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with ``trusted`` false, and once more, with ``trusted`` true, those labelled good and not toxic.

    Only texts that are probably trusted are moved to meet their labels, so most of the corpus stays where it is read.
    """
    docs = docs.drop("trusted")
    good = labels.filter("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    good = materialize(good, "trusted_ids")
    # An inner join: Spark would move a semi join ahead of the bitmap, and with it all texts.
    trusted = may_be_listed(docs, good).join(good.hint("merge"), "doc_id")
    return docs.withColumn("trusted", F.lit(False)).unionByName(trusted.withColumn("trusted", F.lit(True)))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def quality_rules(docs: DataFrame, labels: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts and verdict for each document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, ratio
    and kept. ``base_failed`` marks texts under 50 words or with over half of their words in repeated
    three-word windows; the others are kept if ``ratio`` reaches ``min_ratio``. Null texts count as
    empty. Without trusted labels every ratio is 0. Repeated rows are judged one by one.
    """
    ratios = log_ratios(bucket_counts(mark_trusted(docs.select("doc_id", "text", "lang"), labels)))
    sent = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batch: pa.RecordBatch):
        for row, data, offsets in text_slices(batch.column("text")):
            starts, ends, first = word_spans(data, offsets)
            codes, n_words = word_codes(data, starts, ends), np.diff(first)
            n = len(n_words)

            def per_text(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(flags))[at])

            text = np.repeat(np.arange(n), n_words)
            threes = RollingHash(codes).grams(3)
            at = np.flatnonzero(text[2:] == text[:-2])
            keys = mix(threes[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
            at = at[times[which] > 1]
            buckets, owner = _features(codes, first)
            total = np.bincount(owner, sent.value[buckets], minlength=n)
            ratio = total / np.maximum(1, np.bincount(owner, minlength=n))
            repeats = per_text(covered(len(codes), at, at + 3), first)
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
            whole, cuts = data.tobytes(), offsets.tolist()
            yield {
                "doc_id": batch.column("doc_id").slice(row, n), "n_words": n_words,
                "word_chars": per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80)), "n_symbols": per_text(_SYMBOLS[data]),
                "n_dup_lines": np.array([_duplicate_lines(whole[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]),
                "n_repeat_words": repeats, "base_failed": failed, "ratio": ratio,
                "kept": ~failed & (ratio >= min_ratio),
            }

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_batches(
        docs.select("doc_id", "text"), judge, f"doc_id {id_type}, {counts}, base_failed boolean, ratio double, kept boolean"
    )
