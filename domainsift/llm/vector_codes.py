"""Compressing vectors to one small number per part, with codebooks trained on all vectors.

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry in a codebook for its
position. Codebooks come from rounds of Lloyd's algorithm, in which every entry moves to the mean of its members.

Members live with their entry: parts are dealt to owners by (position, entry, salt) once and then stay in the table
where they arrived. A round only sends on the parts whose nearest entry has changed, and each entry's running sum
takes in what arrived and gives up what left. A member needs no record of having left: the codebooks since its
arrival, which are tiny, tell. All arithmetic is on whole numbers, so sums are exact in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.llm.tables import map_batches
from domainsift.session import materialize

POSITIONS, ENTRIES, ROUNDS = 8, 16, 6

# Components become whole multiples of 1/SCALE, at most LARGEST, so that squared distances fit 64 bits.
SCALE, LARGEST = 4096, 1 << 26

# Owners among which the members of one entry are dealt, so that no entry is one task's work.
SALTS = 64

MEMBERS = "position int, entry int, left int, arrived int, salt int, parts binary"


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part, the lowest on ties, and the squared distance to it."""
    distance = (parts**2).sum(1)[:, None] - 2 * parts @ entries.T + (entries**2).sum(1)
    index = distance.argmin(1)
    return index, distance[np.arange(len(parts)), index]


def _member_blocks(position: int, entry: np.ndarray, left: np.ndarray | int, arrived: int, parts: np.ndarray, salt: int) -> Iterator[tuple]:
    """Parts as rows of MEMBERS, one for each pair of new and former entry."""
    if not len(entry):
        return
    left = np.broadcast_to(left, len(entry))
    order = np.lexsort((left, entry))
    entry, left, parts = entry[order], left[order], parts[order].astype("<i4")
    cuts = np.flatnonzero(np.append(True, (np.diff(entry) != 0) | (np.diff(left) != 0)))
    for start, end in zip(cuts, [*cuts[1:], len(entry)], strict=True):
        yield position, int(entry[start]), int(left[start]), arrived, salt % SALTS, parts[start:end].tobytes()


def _block_columns(rows: list[tuple]) -> dict:
    names = [f.split()[0] for f in MEMBERS.split(", ")]
    columns = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(names, ())
    return {n: pa.array(v, pa.binary() if n == "parts" else pa.int32()) for n, v in columns.items()}


def _settle(members: DataFrame, name: str) -> DataFrame:
    """Send members to their owners and store them there."""
    return materialize(members.repartition("position", "entry", "salt"), name)


def _first_members(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task = TaskContext.get().partitionId()
        for n, batch in enumerate(batches):
            parts = _whole_numbers(batch.column("vector")).reshape(len(batch), len(codebooks), -1)
            found = []
            for position, entries in enumerate(codebooks):
                own = parts[:, position]
                found += _member_blocks(position, nearest(own, entries)[0], -1, 0, own, task + n)
            yield _block_columns(found)

    return map_batches(vectors.select("vector"), assign, MEMBERS, streams=True)


def _movers(members: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Members whose nearest entry changes with the last codebooks of ``history``."""
    width = history[0].shape[2]

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task = TaskContext.get().partitionId()
        for n, batch in enumerate(batches):
            found = []
            for row in batch.to_pylist():
                parts = np.frombuffer(row["parts"], "<i4").reshape(-1, width).astype(np.int64)
                position, entry = row["position"], row["entry"]
                for codebooks in history[row["arrived"] + 1 : -1]:
                    parts = parts[nearest(parts, codebooks[position])[0] == entry]
                new = nearest(parts, history[-1][position])[0]
                moves = new != entry
                found += _member_blocks(position, new[moves], entry, len(history) - 1, parts[moves], task + n)
            yield _block_columns(found)

    return map_batches(members, leave, MEMBERS, streams=True)


def _changes(members: DataFrame, shape: tuple[int, int, int]) -> np.ndarray:
    """By position and entry: the sum of the parts that arrived less those that left, and last their number.

    Each task adds up its own members; what reaches the driver has the size of the codebooks.
    """
    positions, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros((positions, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                parts = np.frombuffer(row["parts"], "<i4").reshape(-1, width)
                change = np.append(parts.sum(0, dtype=np.int64), len(parts))
                total[row["position"], row["entry"]] += change
                if row["left"] >= 0:
                    total[row["position"], row["left"]] -= change
        cell = np.flatnonzero(total)
        yield {"cell": cell, "change": total.ravel()[cell]}

    out = np.zeros(positions * entries * (width + 1), np.int64)
    for cell, change in map_batches(members, add, "cell long, change long", streams=True).groupBy("cell").agg(F.sum("change")).collect():
        out[cell] = change
    return out.reshape(positions, entries, width + 1)


def train_codebooks(vectors: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as whole numbers, by position, entry and place within the part.

    ``vectors`` has ``vec_id`` and ``vector``, all of one length. The vectors of the lowest ids are the first entries;
    with fewer ids there are fewer entries. An id that repeats counts once, with its least vector. An entry without members stays as it is.
    """
    ids = [r[0] for r in vectors.select("vec_id").dropna().distinct().orderBy("vec_id").limit(entries).collect()]
    first = vectors.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    if not first:
        return np.zeros((positions, 0, 0), np.int64)
    start = _whole_numbers(pa.array([r["vector"] for r in first]))
    history = [np.ascontiguousarray(start.reshape(len(first), positions, -1).transpose(1, 0, 2))]
    members = _settle(_first_members(vectors, history[0]), "vector_members")
    sums = _changes(members, history[0].shape)
    for done in range(1, rounds + 1):
        count = sums[:, :, -1:]
        history.append(np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), history[-1]))
        if done < rounds:
            moved = _settle(_movers(members, history), "moved_members")
            sums = sums + _changes(moved, history[0].shape)
            members = members.unionByName(moved)
    return history[-1]


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code``, two hex digits for each part, and ``error``, the squared distance to what the code stands for."""
    names = vectors.columns
    schema = T.StructType([vectors.schema[c] for c in names]).add("code", "string").add("error", "long")

    def encode(batch: pa.RecordBatch) -> dict:
        parts = _whole_numbers(batch.column("vector")).reshape(len(batch), len(codebooks), -1)
        found = [nearest(parts[:, p], entries) for p, entries in enumerate(codebooks)]
        codes = np.stack([index for index, _ in found], 1).astype(np.uint8).tobytes().hex()
        size = 2 * len(codebooks)
        return {c: batch.column(c) for c in names} | {
            "code": pa.array([codes[i : i + size] for i in range(0, len(codes), size)], pa.string()),
            "error": sum(distance for _, distance in found),
        }

    return map_batches(vectors, encode, schema)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame, vector: str = "embedding", positions: int = POSITIONS) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) of every usable vector.

    Rows whose vector is null or holds a null, a NaN or an infinity are left out, as are vectors whose length isn't
    that of the lowest id's. That length must be a multiple of ``positions``. Repeated rows are kept and all count as members. ``label_error`` adds up the errors
    of a label; rows without one belong together. Components beyond 16,384 count as that. An empty table gives no rows.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = embeddings.select("vec_id", "label", F.col(vector).alias("vector")).filter(finite & (F.size("vector") > 0))
    length = usable.agg(F.min_by(F.size("vector"), F.struct(F.col("vec_id").isNull(), "vec_id", "vector"))).first()[0]
    if length is None:
        usable, length = usable.limit(0), positions
    if length % positions:
        raise ValueError(f"vectors of length {length} can't be cut into {positions} equal parts")
    usable = usable.filter(F.size("vector") == length)
    codebooks = train_codebooks(usable, positions)
    coded = materialize(encode_vectors(usable, codebooks).drop("vector"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "codebooks_sha256", F.lit(codebooks_digest(codebooks))
    )
