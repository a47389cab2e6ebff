"""Finding evaluation passages inside training documents by greedy string tiling.

Benchmarks are taken in blocks of bounded size, each sent to all tasks and held against every document in one
scan without a shuffle. Word grams shared with an item are seeds. For each document and item that
share enough of them, the longest common run of words not yet covered is marked as a tile, again and
again, so a passage whose parts were put in another order is still covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsift.llm.repeats import words
from domainsift.llm.tables import attach, map_batches, with_part
from domainsift.llm.textarrays import RollingHash, text_slices

SEED_WORDS, MIN_COVERAGE = 5, 0.8

# Benchmark text per block (bytes). A block takes about ten times this in each task.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 22

# Case and ASCII punctuation don't matter: capitals become small letters, punctuation becomes space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[i for i in range(33, 127) if not chr(i).isalnum()]] = 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed hashes inside texts, their word positions, and each text's first word."""
    codes, first = words(_PLAIN[data], offsets)
    grams = RollingHash(codes).grams(SEED_WORDS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(grams)]
    at = np.flatnonzero(np.arange(SEED_WORDS, SEED_WORDS + len(grams)) <= first[text + 1])
    return grams[at], at, first


@dataclass
class Block:
    """Benchmark items and their seeds, sorted by hash."""

    ids: pa.Array
    lengths: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str], id_type: pa.DataType | None) -> Block:
        _, data, offsets = next(text_slices(pa.array(texts, pa.string()), 1 << 62))
        grams, at, first = _grams(data, offsets)
        order = np.argsort(grams, kind="stable")
        item = np.searchsorted(first, at[order], "right") - 1
        return cls(pa.array(ids, id_type), np.diff(first), grams[order], item, at[order] - first[item])

    def quick_filter(self) -> np.ndarray:
        held = np.zeros(1 << _FILTER_BITS, bool)
        held[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True
        return held


def tiled_words(item_at: np.ndarray, text_at: np.ndarray, seed: int = SEED_WORDS) -> int:
    """Words of an item covered by tiles, given the places where its seeds lie in a text.

    Each round takes the longest common run (leftmost in the item, then in the text) and drops all
    seeds that touch its words on either side.
    """
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at, total = item_at[order], text_at[order], 0
    while len(item_at):
        first = np.flatnonzero(np.append(True, (np.diff(text_at - item_at) != 0) | (np.diff(item_at) != 1)))
        length = np.diff(np.append(first, len(item_at))) + seed - 1
        best = first[np.lexsort((text_at[first], item_at[first], -length))[0]]
        longest = int(length.max())
        total += longest
        free = np.ones(len(item_at), bool)
        for at in (item_at, text_at):
            free &= (at + seed <= at[best]) | (at >= at[best] + longest)
        item_at, text_at = item_at[free], text_at[free]
    return total


def _matches(block: Block, held: np.ndarray, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, int]]:
    for row, data, offsets in text_slices(texts):
        grams, at, first = _grams(data, offsets)
        near = held[grams >> np.uint64(64 - _FILTER_BITS)]
        grams, at = grams[near], at[near]
        left, right = np.searchsorted(block.seeds, grams), np.searchsorted(block.seeds, grams, "right")
        counts = right - left
        each = np.repeat(np.arange(len(grams)), counts)
        seed = left[each] + np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        text = np.searchsorted(first, at[each], "right") - 1
        item, item_at, text_at = block.item[seed], block.place[seed], at[each]
        order = np.lexsort((item, text))
        text, item, item_at, text_at = (x[order] for x in (text, item, item_at, text_at))
        cuts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(text)], strict=False):
            least = coverage * block.lengths[item[a]]
            seeded = np.unique(item_at[a:b])
            if SEED_WORDS + np.minimum(np.diff(seeded), SEED_WORDS).sum() >= least:
                tiled = tiled_words(item_at[a:b], text_at[a:b])
                if tiled >= least:
                    yield row + int(text[a]), int(item[a]), tiled


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for item in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        ids.append(item[0])
        texts.append(item[1])
        size += len(item[1])
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that contain benchmark items: (doc_id, __part, item_id, tiled_words, item_words).

    An item is contained if tiles of at least 5 words cover ``coverage`` of its words. Case and
    ASCII punctuation are ignored. Null texts match nothing, nor do items shorter than 5 words. A
    repeated row gives repeated matches; an empty benchmark gives none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, __part long, item_id {item_type}, tiled_words int, item_words int"
    spark, texts = docs.sparkSession, with_part(docs).select("doc_id", "__part", "text")

    def scan(ids: list, items: list[str]) -> DataFrame:
        sent = spark.sparkContext.broadcast((ids, items))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            block = held = None
            for batch in batches:
                if block is None:
                    block = Block.of(*sent.value, None)
                    held = block.quick_filter()
                found = np.array(list(_matches(block, held, batch.column("text"), coverage)), np.int64).reshape(-1, 3)
                rows, items = pa.array(found[:, 0]), found[:, 1]
                yield {
                    "doc_id": batch.column("doc_id").take(rows), "__part": batch.column("__part").take(rows),
                    "item_id": block.ids.take(pa.array(items)), "tiled_words": found[:, 2].astype(np.int32),
                    "item_words": block.lengths[items].astype(np.int32),
                }

        return map_batches(texts, find, schema, streams=True)

    scans = [scan(*block) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that contain no benchmark item."""
    hit = benchmark_matches(docs, benchmark, coverage).select("doc_id", "__part").distinct().withColumn("hit", F.lit(True))
    name = "__hit"
    return attach(with_part(docs), hit.withColumnRenamed("hit", name)).filter(F.col(name).isNull()).drop("__part", name)
