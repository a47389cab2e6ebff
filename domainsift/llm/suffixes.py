"""Removing long byte strings that occurred earlier in a corpus, by sorting suffixes in buckets.

A suffix array of a whole corpus fits no machine, and only suffixes that share their first
``length`` bytes with another matter. Suffixes are therefore dealt to buckets by an anchor inside
those bytes (see :mod:`domainsift.llm.repeats`), which equal suffixes share. Copies of a whole
stretch are settled by one row each; of what is left, tasks sort one block of buckets at a time.

Sorting compares few bytes per suffix. A difference cover picks 3 of every 7 positions such that
any two positions meet a picked pair after the same 0 to 6 bytes. The picked ones are ranked first; a
suffix is then compared by 6 bytes of its own and one such rank, which resolves ties of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.llm.repeats import (
    LocatedRuns, corpus_runs, covered, located, located_windows, repeated_anchors, run_contents, single_bytes,
)
from domainsift.llm.tables import attach, map_batches, whole_groups, with_part
from domainsift.llm.textarrays import text_slices
from domainsift.session import materialize

MATCH_BYTES = 100

# Bytes in a gram whose hash can be an anchor. A match of 100 bytes offers 69 of them: shorter grams make
# fewer runs, longer ones meet fewer chance repeats.
GRAM_BYTES = 32

PERIOD, COVER = 7, (0, 1, 3)

# Distinct stretches under one anchor that a task sorts together (about 130 bytes each). The
# windows of a more common anchor are compared as rows instead, with the same result.
BUCKET_STRETCHES = 20_000


def _ranks(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of rows given by several keys, and each row's rank; equal rows share one."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= np.diff(column[order]) != 0
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


def _joined_bytes(data: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """``count`` (at most 8) bytes from each position as one number."""
    out = np.zeros(len(at), np.uint64)
    for i in range(count):
        out = (out << np.uint64(8)) | data[at + i]
    return out


def earliest_owner(data: np.ndarray, suffixes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, the smallest owner of any suffix with the same first ``length`` bytes."""
    best = owner.copy()
    if not len(suffixes):
        return best
    ranked_length = length - PERIOD + 1
    picked = np.zeros(len(data), bool)
    for shift in range(PERIOD):
        at = suffixes + shift
        picked[at[np.isin(at % PERIOD, COVER)]] = True
    picked = np.flatnonzero(picked)
    eights = [_joined_bytes(data, picked + i, 8) for i in range(0, ranked_length - 8, 8)]
    rank = np.zeros(len(data), np.int64)
    rank[picked] = _ranks([*eights, _joined_bytes(data, picked + ranked_length - 8, 8)])[1]
    for shift in range(PERIOD):
        own = np.flatnonzero(np.isin((suffixes + shift) % PERIOD, COVER))
        at = suffixes[own]
        head = _joined_bytes(data, at, shift)
        tail = _joined_bytes(data, at + shift + ranked_length, PERIOD - 1 - shift)
        order, group = _ranks([(head << np.uint64(8 * (PERIOD - 1 - shift))) | tail, rank[at + shift]])
        first = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if len(order) else order
        if len(order):
            best[own] = np.minimum(best[own], np.minimum.reduceat(owner[own][order], first)[group])
    return best


def _stretches(held: DataFrame, length: int, most: int) -> DataFrame:
    """The source bytes of the runs in ``held`` whose anchor has at most ``most`` stretches."""
    id_type = held.schema["doc_id"].dataType.simpleString()

    def read(batch: pa.RecordBatch):
        located_runs = LocatedRuns(batch.column("runs"))
        for row, data, offsets in text_slices(batch.column("text")):
            owner, runs = located_runs.of_rows(row, row + len(offsets) - 1, lambda runs: runs["contexts"] <= most)
            start = runs["start"] + offsets[owner - row]
            end = start + runs["windows"] + length - 1
            take, whole = pa.array(owner), data.tobytes()
            yield {
                "anchor": runs["anchor"], "doc_id": batch.column("doc_id").take(take),
                "__part": batch.column("__part").take(take), "start": runs["start"],
                "bytes": pa.array([whole[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()),
            }

    return map_batches(held, read, f"anchor long, doc_id {id_type}, __part long, start int, bytes binary")


def _sorted_buckets(stretches: DataFrame, length: int) -> DataFrame:
    """Byte ranges of the stretches that start a match with an earlier one in their bucket."""
    names = ["doc_id", "__part", "start", "end"]
    schema = T.StructType([stretches.schema["doc_id"], stretches.schema["__part"]]).add("start", "integer").add("end", "integer")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            keys = [(c, "ascending") for c in ("doc_id", "__part", "start")]
            table = table.take(pc.sort_indices(table, keys, null_placement="at_start")).combine_chunks()
            for _, data, offsets in text_slices(table.column("bytes").combine_chunks(), 1 << 62):
                windows = np.maximum(np.diff(offsets) - length + 1, 0)
                owner = np.repeat(np.arange(len(windows)), windows)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
                later = np.flatnonzero(earliest_owner(data, offsets[owner] + step, owner, length) < owner)
                if len(later):
                    first = np.append(True, (np.diff(later) > 1) | (np.diff(owner[later]) > 0))
                    last = np.append(first[1:], True)
                    take = owner[later[first]]
                    start = table.column("start").to_numpy()[take]
                    yield pa.RecordBatch.from_arrays([
                        *(table.column(c).take(pa.array(take)).combine_chunks() for c in names[:2]),
                        pa.array((start + step[later[first]]).astype(np.int32)),
                        pa.array((start + step[later[last]] + length).astype(np.int32)),
                    ], names)

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, schema)


def earlier_strings(docs: DataFrame, length: int = MATCH_BYTES, bucket_stretches: int = BUCKET_STRETCHES) -> DataFrame:
    """Byte ranges that also start earlier, per text: (doc_id, __part, spans array<struct<start, end>>)."""
    repeated = materialize(repeated_anchors(corpus_runs(docs, single_bytes, length, GRAM_BYTES)), "string_runs")
    contents = materialize(run_contents(repeated), "string_contents")
    copies = repeated.join(contents.filter("copies > 1").select("anchor", "content", "first"), ["anchor", "content"])
    place = F.struct("doc_id", "__part", "start", "windows")
    spans = copies.filter(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "__part", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    # Stored before texts are shuffled, so the two shuffles don't lie on disk at the same time.
    spans = materialize(spans, "string_copies")
    # Texts are shuffled once: both kinds of runs, and the cut in the end, read them from the same exchange.
    held = located(docs, contents.filter("contexts > 1").select("first.*", "anchor", "contexts", "copies"))
    stretches = _stretches(held, length, bucket_stretches)
    common = located_windows(held, single_bytes, length, lambda runs: runs["contexts"] > bucket_stretches)
    place = F.struct("doc_id", "__part", "start")
    firsts = common.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = common.join(firsts, ["a", "b"]).filter(~place.eqNullSafe(F.col("first")))
    spans = spans.unionByName(_sorted_buckets(stretches, length)).unionByName(
        later.select("doc_id", "__part", "start", (F.col("start") + length).alias("end"))
    )
    return spans.groupBy("doc_id", "__part").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_earlier_strings(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a document of smaller ``doc_id``, or further ahead in the same one, so one copy of
    everything stays. Returns the input's columns without ``text``, and ``kept`` (binary: a cut may
    split a character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of cuts. A null text
    counts as empty. Null ids come first. Different texts with the same id are ordered by a hash;
    rows that repeat an id and its text count as one document.
    """
    docs = with_part(docs.drop("kept", "n_bytes", "n_removed", "n_spans"))
    marked = attach(docs, earlier_strings(docs, length).withColumnRenamed("spans", "__spans")).drop("__part")
    kept = [f for f in marked.schema.fields if f.name not in ("__spans", "text")]
    schema = T.StructType(list(kept)).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")

    def cut(batch: pa.RecordBatch) -> dict:
        texts, counts = [], []
        for text, spans in zip(batch.column("text"), batch.column("__spans"), strict=True):
            text = bytes(text.as_buffer()) if text.is_valid else b""
            gone = cuts = 0
            size = len(text)
            if spans.is_valid:
                start, end = (f.to_numpy(zero_copy_only=False) for f in spans.values.flatten())
                removed = covered(len(text), start, end)
                gone, cuts = int(removed.sum()), int(removed[0]) + int((np.diff(removed.view(np.int8)) > 0).sum())
                text = np.frombuffer(text, np.uint8)[~removed].tobytes()
            counts.append((size, gone, cuts))
            texts.append(text)
        counts = np.array(counts, np.int64).reshape(-1, 3)
        columns = {f.name: batch.column(f.name) for f in kept} | {"kept": pa.array(texts, pa.binary())}
        return columns | {n: np.ascontiguousarray(counts[:, i]) for i, n in enumerate(("n_bytes", "n_removed", "n_spans"))}

    return map_batches(marked, cut, schema)
