"""Packing tokenised documents into few training sequences of fixed length.

Pieces longer than a third of a sequence fit at most twice beside each other, so the longest is matched
with the longest that still fits, again and again. Shorter pieces then go, longest first, into the tightest gap left.
Pieces of equal length are interchangeable: the plan is made from the number of pieces of each length, which is
small whatever the corpus holds, and pieces take their places by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.llm.tables import map_batches, numbered, with_part
from domainsift.llm.textarrays import text_slices
from domainsift.llm.tokenizing import ENCODED_BYTES, WordEncoder

SEQUENCE_TOKENS, END_ID = 4096, 1


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise texts, end each with ``end_id``, and cut only those longer than a sequence.

    Returns (doc_id, __part, piece, start, length, ids), ``ids`` as little-endian 32-bit numbers. A null
    text is empty and yields the end token alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = WordEncoder(tokenizer_path)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), ENCODED_BYTES):
                ids, firsts = encoder.encode(data, offsets)
                ids = np.insert(ids, firsts[1:], end_id)
                firsts = firsts + np.arange(len(firsts))
                pieces = -(-np.diff(firsts) // length)
                text = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                cuts = np.append(firsts[text] + piece * length, firsts[-1])
                take = pa.array(row + text)
                yield {
                    "doc_id": batch.column("doc_id").take(take), "__part": batch.column("__part").take(take),
                    "piece": piece.astype(np.int32), "start": piece * length, "length": np.diff(cuts),
                    "ids": pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(4 * cuts), pa.py_buffer(ids)]),
                }

    schema = f"doc_id {id_type}, __part long, piece int, start long, length long, ids binary"
    return map_batches(with_part(docs).select("doc_id", "__part", "text"), encode, schema, streams=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for pieces of each length.

    A row (length, rank, sequence, per_sequence, offset) says that from ``rank`` on, pieces of this length
    fill sequences from ``sequence`` on, ``per_sequence`` in each, the first at ``offset``.
    """
    plan, sequences = [], 0
    ranks = dict.fromkeys(counts, 0)
    gaps: list[int] = []
    bins: dict[int, list[tuple[int, int]]] = {}

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in bins:
                insort(gaps, gap)
            bins.setdefault(gap, []).append((first, number))

    def put(length: int, number: int, first: int, each: int, offset: int) -> None:
        plan.append((length, ranks[length], first, each, offset))
        ranks[length] += number

    large = sorted(length for length, n in counts.items() if n and 3 * length > capacity)
    left = {length: counts[length] for length in large}
    while large:
        longest = large[-1]
        at = bisect_right(large, capacity - longest) - 1
        if at >= 0 and large[at] == longest and left[longest] == 1:
            at -= 1
        partner = large[at] if at >= 0 else 0
        number = left[longest] // 2 if partner == longest else min(left[longest], left.get(partner, left[longest]))
        for length, offset in ((longest, 0), (partner, longest)):
            if length:
                put(length, number, sequences, 1, offset)
                left[length] -= number
                if not left[length]:
                    large.remove(length)
        leave(capacity - longest - partner, sequences, number)
        sequences += number

    for length in sorted((k for k, n in counts.items() if n and 3 * k <= capacity), reverse=True):
        number = counts[length]
        while number:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                opened = -(-number // (capacity // length))
                leave(capacity, sequences, opened)
                sequences += opened
                at = len(gaps) - 1
            gap = gaps[at]
            first, held = bins[gap].pop()
            if not bins[gap]:
                del bins[gap], gaps[at]
            each = min(gap // length, number)
            used = min(held, number // each)
            put(length, used * each, first, each, capacity - gap)
            number -= used * each
            leave(gap, first + used, held - used)
            leave(gap - each * length, first, used)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` has doc_id, part, piece and ``length`` and is read twice, so it should be stored. Sequences are
    filled from 0 without gaps. Equal pieces may trade places between runs.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    sent = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    ranked = numbered(pieces, "length", ["doc_id", "__part", "piece"], "rank")
    given = [c for c in ranked.columns if c != "rank"]
    schema = T.StructType([ranked.schema[c] for c in given]).add("sequence_id", "long").add("offset", "long")
    shift = np.int64(44)  # a length and a rank in one number

    def place(batch: pa.RecordBatch) -> dict:
        plan = sent.value
        length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
        row = plan[np.searchsorted((plan[:, 0] << shift) + plan[:, 1], (length << shift) + rank, "right") - 1]
        step = rank - row[:, 1]
        return {c: batch.column(c) for c in given} | {
            "sequence_id": row[:, 2] + step // row[:, 3], "offset": row[:, 4] + step % row[:, 3] * length
        }

    return map_batches(ranked, place, schema)
