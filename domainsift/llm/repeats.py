"""Finding every window of a corpus that occurs more than once, without a row per window.

A window (35 words, 100 bytes) belongs to the run of neighbouring windows whose smallest
gram hash sits at the same place, its anchor. Equal windows have equal anchors, so only
runs under an anchor that occurs again can hold repeats. A run is one row; a corpus has
about one for every (window - gram) / 2 positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsift.llm.tables import attach, map_batches
from domainsift.llm.textarrays import BYTE_CODES, RollingHash, mix, signed, sliding_minimum, text_slices, word_codes, word_spans
from domainsift.session import materialize

#: Turns UTF-8 bytes and text offsets into item hashes and each text's first item.
Items = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    return word_codes(data, starts, ends), first


def single_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], offsets


#: Picks runs by their fields.
Wanted = Callable[[dict[str, np.ndarray]], np.ndarray]


@dataclass
class Runs:
    """Runs of windows, one array item each. ``text`` and ``start`` locate the first window."""

    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def window_runs(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Runs:
    """Cut texts into runs of windows.

    ``codes`` holds the item hashes of all texts, ``bounds`` the first item of each text and
    the end of the last. Texts shorter than a window have no run.
    """
    hashes = RollingHash(codes)
    low, at = sliding_minimum(hashes.grams(gram), window - gram + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(low)]
    whole = np.flatnonzero(np.arange(window, window + len(low)) <= bounds[text + 1])
    if not len(whole):
        none = np.zeros(0, np.int64)
        return Runs(none.view(np.uint64), none.view(np.uint64), none, none, none)
    first = np.flatnonzero(np.append(True, (np.diff(whole) > 1) | (np.diff(at[whole]) != 0) | (np.diff(text[whole]) != 0)))
    start, windows = whole[first], np.diff(np.append(first, len(whole)))
    content = hashes.spans(start, start + windows + window - 1)
    return Runs(low[start], content, text[start], start - bounds[text[start]], windows)


def corpus_runs(docs: DataFrame, items: Items, window: int, gram: int) -> DataFrame:
    """The runs of every text. ``docs`` needs ``doc_id``, ``__part`` and ``text``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batch: pa.RecordBatch):
        for row, data, offsets in text_slices(batch.column("text")):
            runs = window_runs(*items(data, offsets), window, gram)
            at = pa.array(runs.text + row)
            yield {
                "anchor": signed(runs.anchor), "content": signed(runs.content),
                "doc_id": batch.column("doc_id").take(at), "__part": batch.column("__part").take(at),
                "start": runs.start.astype(np.int32), "windows": runs.windows.astype(np.int32),
            }

    return map_batches(
        docs.select("doc_id", "__part", "text"), find,
        f"anchor long, content long, doc_id {id_type}, __part long, start int, windows int",
    )


def repeated_anchors(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once.

    Counts combine on the map side. They are stored before the join, so that both of its sides
    are plain shuffles and Spark can split a hot anchor, such as a passage in a third of all
    documents.
    """
    counts = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    return runs.join(materialize(counts, "repeated_anchors"), "anchor")


def run_contents(repeated: DataFrame) -> DataFrame:
    """One row per distinct run: how often it occurs, where first, and how many runs its anchor has.

    Only if ``contexts`` is over 1 can a window of this run equal one of another run.
    """
    contents = repeated.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "__part", "start", "windows")).alias("first")
    )
    anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts"))
    return contents.join(anchors, "anchor")


def located(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Texts that hold any of ``runs``, with ``runs`` as a list of structs."""
    facts = [F.col(c) for c in runs.columns if c not in ("doc_id", "__part")]
    lists = runs.groupBy("doc_id", "__part").agg(F.collect_list(F.struct(*facts)).alias("runs"))
    return attach(docs.select("doc_id", "__part", "text"), lists, "inner")


class LocatedRuns:
    """The run lists of an Arrow batch as flat arrays, cut by rows."""

    def __init__(self, lists: pa.Array):
        self.counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        self._first = np.append(0, np.cumsum(self.counts))
        flat = lists.flatten()
        self._fields = {f.name: flat.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(flat.type)}

    def of_rows(self, first: int, end: int, wanted: Wanted | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The row of each run, and the runs' fields; of the ``wanted`` runs only, if given."""
        held = slice(self._first[first], self._first[end])
        owner, fields = np.repeat(np.arange(first, end), self.counts[first:end]), {k: v[held] for k, v in self._fields.items()}
        if wanted is None:
            return owner, fields
        keep = wanted(fields)
        return owner[keep], {k: v[keep] for k, v in fields.items()}


def single_windows(docs: DataFrame, runs: DataFrame, items: Items, window: int) -> DataFrame:
    """Every window of the given runs as a row, hashed to 128 bits from the source text.

    ``runs`` has ``doc_id``, ``__part``, ``start``, ``windows`` and ``copies``.
    """
    return located_windows(located(docs, runs.select("doc_id", "__part", "start", "windows", "copies")), items, window)


def located_windows(held: DataFrame, items: Items, window: int, wanted: Wanted | None = None) -> DataFrame:
    """:func:`single_windows` for texts that :func:`located` has joined to their runs."""
    id_type = held.schema["doc_id"].dataType.simpleString()

    def read(batch: pa.RecordBatch):
        located_runs = LocatedRuns(batch.column("runs"))
        for row, data, offsets in text_slices(batch.column("text")):
            codes, first = items(data, offsets)
            owner, runs = located_runs.of_rows(row, row + len(offsets) - 1, wanted)
            windows = runs["windows"].astype(np.int64)
            each = np.repeat(np.arange(len(windows)), windows)
            start = runs["start"][each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
            at, take = start + first[owner[each] - row], pa.array(owner[each])
            yield {
                "a": signed(RollingHash(codes).spans(at, at + window)),
                "b": signed(RollingHash(mix(codes)).spans(at, at + window)),
                "doc_id": batch.column("doc_id").take(take), "__part": batch.column("__part").take(take),
                "start": start.astype(np.int32), "copies": runs["copies"][each],
            }

    return map_batches(held, read, f"a long, b long, doc_id {id_type}, __part long, start int, copies long")


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each of ``length`` positions inside any of the ranges."""
    depth = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(depth[:length]) > 0
