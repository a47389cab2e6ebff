"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is quadratic. Each one is therefore embedded as the bit counts of its 32
two-bit segments. The Manhattan distance of two embeddings never exceeds the number of differing
bits. Segments are dealt to groups: with at most ``max_bits`` differences, all but ``max_bits`` groups have equal
counts, so each choice of that many groups is a grid whose cells hold all near pairs between them.
Within a cell, the Manhattan distance sorts out most pairs and the exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsift.llm.tables import attach, map_batches, whole_groups, with_part
from domainsift.llm.textarrays import text_slices
from domainsift.operators.graph import components
from domainsift.session import materialize

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 4, 4, 42

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Cells up to this size are compared pair by pair in one vector operation per distance; in larger
# ones a search follows near fingerprints, so that links stay as many as members.
SMALL_CELL = 16


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """One 64-bit fingerprint per text: bits set in over half of its shingle hashes; 0 without words."""
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.split()
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends + 1).tolist()
        ends = ends[min(shingle, len(words)) - 1 :].tolist() if words else []
        hashes += [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=False)]
        counts[i] = len(ends)
    out = np.zeros(len(texts), np.uint64)
    held = np.flatnonzero(counts)
    if len(held):
        values, first = np.array(hashes, np.uint64), np.cumsum(counts[held]) - counts[held]
        # One bit at a time: all at once would take 64 numbers a shingle.
        for bit in np.arange(64, dtype=np.uint64):
            ones = np.add.reduceat(values >> bit & np.uint64(1), first).astype(np.int64)
            out[held] |= (2 * ones > counts[held]).astype(np.uint64) << bit
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, __part, fingerprint long) of each text, from its lower-cased word shingles."""

    def find(batch: pa.RecordBatch):
        for row, data, offsets in text_slices(batch.column("text")):
            lower, at = _LOWER[data].tobytes(), offsets.tolist()
            found = _fingerprints([lower[a:b] for a, b in zip(at, at[1:], strict=False)], shingle)
            yield {
                "doc_id": batch.column("doc_id").slice(row, len(found)),
                "__part": batch.column("__part").slice(row, len(found)), "fingerprint": found.view(np.int64),
            }

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "__part", "text"), find, f"doc_id {id_type}, __part long, fingerprint long")


def _segment_counts(x: np.ndarray) -> np.ndarray:
    """The set bits of each two-bit segment: 0, 1 and 2 written as 00, 01 and 11.

    In this code the differing bits of two embeddings are their Manhattan distance.
    """
    low, next_bit = np.uint64(_LOW_BITS), x >> np.uint64(1)
    return ((x & next_bit & low) << np.uint64(1)) | ((x | next_bit) & low)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs within ``max_bits``: first by the distance of segment counts, then exactly."""
    near = np.bitwise_count(_segment_counts(a) ^ _segment_counts(b)) <= max_bits
    near[near] = np.bitwise_count((a ^ b)[near]) <= max_bits
    return near


def _cell_links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each cell; rows are sorted by cell."""
    first = np.flatnonzero(np.append(True, np.diff(cells) != 0))
    sizes = np.diff(np.append(first, len(cells)))
    end = np.repeat(first + sizes, sizes)
    left, right = [], []
    at = np.flatnonzero(np.repeat(sizes <= SMALL_CELL, sizes))
    for step in range(1, SMALL_CELL):
        at = at[at + step < end[at]]
        a, b = prints[at], prints[at + step]
        near = _near(a, b, max_bits)
        left.append(a[near])
        right.append(b[near])
    for start, size in zip(first[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        rest = prints[start : start + size]
        while len(rest):
            frontier, rest = [rest[0]], rest[1:]
            while frontier and len(rest):
                here = frontier.pop()
                near = _near(np.full(len(rest), here), rest, max_bits)
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), here))
                right.append(found)
                frontier.extend(found)
    return np.concatenate(left), np.concatenate(right)


def _group_count(prints: int, max_bits: int) -> int:
    """The number of segment groups that costs least: more groups mean more grids, but emptier cells.

    Random bits agree in the count of a two-bit segment with chance 3/8. The result is the same for any choice.
    """

    def cost(groups: int) -> float:
        return comb(groups, max_bits) * (1 + prints * 0.375 ** (_SEGMENTS * (groups - max_bits) / groups))

    return min(range(max_bits + 1, max_bits + 8), key=cost)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct values of ``fingerprint``. Near pairs are connected, not all listed.
    """
    groups = _group_count(prints.count(), max_bits)
    value, low = F.col("fingerprint"), F.lit(_LOW_BITS)
    next_bit = F.shiftrightunsigned(value, 1)
    both, either = value.bitwiseAND(next_bit).bitwiseAND(low), value.bitwiseOR(next_bit).bitwiseAND(low)
    grid = prints.withColumn("counts", F.shiftleft(both, 1).bitwiseOR(either))
    cells = []
    for chosen in combinations(range(groups), groups - max_bits):
        mask = sum(3 << (2 * s) for s in range(_SEGMENTS) if s * groups // _SEGMENTS in chosen)
        mask -= (mask >> 63) << 64
        cells.append(F.xxhash64(F.lit(mask), F.col("counts").bitwiseAND(F.lit(mask))))
    grid = grid.select(F.explode(F.array(*cells)).alias("cell"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table in whole_groups(batches, "cell"):
            cell, found = (table.column(c).to_numpy() for c in ("cell", "fingerprint"))
            a, b = _cell_links(cell, found.view(np.uint64), max_bits)
            yield {"a": a.view(np.int64), "b": b.view(np.int64)}

    grid = grid.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return map_batches(grid, link, "a long, b long", streams=True)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per text with its near-duplicate component.

    Returns (doc_id, __part, fingerprint long, component_id, kept): texts link at ``max_bits`` or
    fewer differing fingerprint bits, ``component_id`` is the smallest id reachable over links (null only if all ids are
    null) and ``kept`` marks one text of each component. Texts of fewer words than a shingle are
    one shingle; texts without words, null ones too, have fingerprint 0 and link like any other.
    """
    found = materialize(fingerprints(with_part(docs), shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__part")).alias("first")
    prints = materialize(found.groupBy("fingerprint").agg(first), "distinct_fingerprints")
    groups = components(near_links(prints.select("fingerprint"), max_bits))
    member = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    member = materialize(member, "components")
    named = member.groupBy("component").agg(F.min("first").alias("first"))
    named = member.select("fingerprint", "component").join(named, "component").select("fingerprint", "first")
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("__part") == F.col("first.__part"))
    return found.join(named, "fingerprint").select(
        "doc_id", "__part", "fingerprint", F.col("first.doc_id").alias("component_id"), chosen.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id."""
    kept = near_duplicates(docs, shingle, max_bits).filter("kept").select("doc_id", "__part").distinct()
    return attach(with_part(docs), kept, "inner").dropDuplicates(["doc_id", "__part"]).drop("__part")
