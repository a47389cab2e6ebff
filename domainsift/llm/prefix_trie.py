"""The trie of conversations: which beginnings they share, and what storing each only once would save.

Conversations are sorted, each as the row of its turns' digests, so those that begin alike are neighbours. A block
of neighbours is a forest: links between neighbours, deepest common beginning first, join components in a union-find,
and every join makes the node at which they branch. Nodes in between have one child and the same members.

Only the beginnings of a block's first and last conversation can continue in the next block. Everything else that hangs on
these two is contracted to a few numbers, and the blocks' ends, two rows each, are merged in one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsift.llm.tables import map_batches
from domainsift.session import materialize

# A turn's digest: 16 bytes of MD5 over role and text, and 4 with the length of the text in UTF-8 bytes.
DIGEST_BYTES = 20

# Turns of a block. A task holds one block at a time.
BLOCK_TURNS = 250_000

NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_POINT = "struct<depth: long, n: long, low: long, children: long, leaves: long, saved: long>"
# A row is a finished node, the end of a block (``sequence``, ``points``) or ids that end where a block does (``sequence``, ``ids``).
_FOREST = f"{_NODE}, ends_sha256 string, parent_key binary, sequence binary, points array<{_POINT}>, ids_from long, ids string"


def turn_digest(role: Column, text: Column) -> Column:
    """What two turns have in common exactly if role and text are equal; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.unhex(F.md5(whole)), F.unhex(F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0")))


def conversation_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, sequence): the digests of a conversation's turns in a row, by ``turn``, null first.

    Rows without a conversation are left out. Repeated turns stay; turns with one number go by digest. Only digests are shuffled, never texts.
    """
    turns = conversations.filter("conv_id is not null").select("conv_id", "turn", turn_digest(F.col("role"), F.col("text")).alias("digest"))
    return turns.groupBy("conv_id").agg(F.expr("listagg(digest) WITHIN GROUP (ORDER BY turn ASC NULLS FIRST, digest)").alias("sequence"))


def _common_turns(a: bytes, b: bytes) -> int:
    end = 0
    while a[end : end + DIGEST_BYTES] == b[end : end + DIGEST_BYTES] and end < min(len(a), len(b)):
        end += DIGEST_BYTES
    return end // DIGEST_BYTES


def _text_bytes(sequence: bytes) -> np.ndarray:
    """Text bytes of a conversation's first 0, 1, ... turns."""
    lengths = np.frombuffer(sequence, np.uint8).reshape(-1, DIGEST_BYTES)[:, 16:].copy().view(">u4")
    return np.append(0, np.cumsum(lengths.astype(np.int64)))


def _prefix_key(sequence: bytes, depth: int) -> bytes:
    return hashlib.md5(sequence[: depth * DIGEST_BYTES]).digest()


class Forest:
    """The branching nodes of one block of sorted sequences. Lists go by node; the first are the distinct sequences' own."""

    def __init__(self, sequences: list[bytes]):
        links = [_common_turns(a, b) for a, b in zip(sequences, sequences[1:], strict=False)]
        self.depth = [len(s) // DIGEST_BYTES for s in sequences]
        self.first, self.last = list(range(len(sequences))), list(range(len(sequences)))
        self.parent = [-1] * len(sequences)
        owner, top = list(range(len(sequences))), list(range(len(sequences)))

        def find(i: int) -> int:
            while owner[i] != i:
                owner[i] = i = owner[owner[i]]
            return i

        # Links of one depth go from left to right, so the right component always branches deeper.
        for i in sorted(range(len(links)), key=lambda i: -links[i]):
            left, right = find(i), find(i + 1)
            node, other = top[left], top[right]
            if self.depth[node] > links[i]:
                self.depth.append(links[i])
                self.first.append(self.first[node])
                self.last.append(self.last[node])
                self.parent.append(-1)
                self.parent[node] = node = len(self.depth) - 1
            self.parent[other] = node
            self.last[node] = self.last[other]
            owner[right], top[left] = left, node


def _block_nodes(sequences: list[bytes], ids: np.ndarray) -> Iterator[dict]:
    """Finished nodes and the two open ends of a block, as rows of _FOREST."""
    new = [i for i, s in enumerate(sequences) if not i or s != sequences[i - 1]]
    members = np.split(ids, new[1:])
    sequences = [sequences[i] for i in new]
    forest = Forest(sequences)
    size, own = len(forest.depth), len(sequences)
    texts = [_text_bytes(s) for s in sequences]
    n, low = [len(m) for m in members] + [0] * (size - own), [int(m[0]) for m in members] + [1 << 63] * (size - own)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    is_open = [forest.first[v] == 0 or forest.last[v] == own - 1 for v in range(size)]
    # The same for what hangs on an open node and is itself finished.
    hanging = {v: [n[v], low[v], 0, 0, 0] for v in range(size) if is_open[v]}
    for v in sorted(range(size), key=lambda v: -forest.depth[v]):
        leaves[v] = leaves[v] or 1
        up = forest.parent[v]
        if up >= 0:
            text = texts[forest.first[v]]
            total = saved[v] + (n[v] - 1) * int(text[forest.depth[v]] - text[forest.depth[up]])
            n[up] += n[v]
            low[up] = min(low[up], low[v])
            children[up] += 1
            leaves[up] += leaves[v]
            saved[up] += total
            if not is_open[v]:
                held = hanging.get(up)
                if held:
                    held[:] = held[0] + n[v], min(held[1], low[v]), held[2] + 1, held[3] + leaves[v], held[4] + total

    closed = np.array([v for v in range(size) if not is_open[v]], np.int64)
    if len(closed):
        yield _closed_columns(forest, closed, sequences, texts, members, n, low, children, leaves, saved, is_open)
    ends = [[], []]
    for v, (count, least, below, tips, bytes_saved) in hanging.items():
        if count:
            ends[forest.first[v] > 0].append((forest.depth[v], count, least, below, tips, bytes_saved))
    names = [f.split(":")[0] for f in _POINT[7:-1].split(", ")]
    at = sorted({0, own - 1})
    yield {"sequence": pa.array([sequences[i] for i in at], pa.binary()),
           "points": [[dict(zip(names, p, strict=True)) for p in points] for points in ends[: len(at)]]}
    for v in range(own):
        if is_open[v]:
            yield {"sequence": pa.array([sequences[v]], pa.binary()), "ids_from": [int(members[v][0])], "ids": [_joined(members[v])]}


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _closed_columns(forest, closed, sequences, texts, members, n, low, children, leaves, saved, is_open) -> dict:
    """Every node from a branching one up to the child of the next, for the branching nodes ``closed``."""
    depth, parent = np.array(forest.depth), np.array(forest.parent)[closed]
    chain = depth[closed] - depth[parent]
    v, up = np.repeat(closed, chain), np.repeat(parent, chain)
    step = np.arange(len(v)) - np.repeat(np.cumsum(chain) - chain, chain)
    at = depth[up] + 1 + step
    first, at_branch = np.array(forest.first)[v], at == depth[v]
    offsets = np.cumsum([0] + [len(t) for t in texts])
    flat = np.concatenate(texts)
    n, low, children, leaves, saved = (np.array(x) for x in (n, low, children, leaves, saved))
    # Where conversations end: a branching node that is a sequence of its own.
    hashes = [NO_ENDS, *(hashlib.sha256(_joined(members[i]).encode()).hexdigest() for i in closed if i < len(members))]
    which = np.zeros(len(depth), np.int64)
    which[closed[closed < len(members)]] = np.arange(1, len(hashes))
    keys = {int(p): _prefix_key(sequences[forest.first[p]], forest.depth[p]) for p in np.unique(parent) if is_open[p]}
    unknown = (step == 0) & np.array(is_open)[up]
    return {
        "conv_id": low[v], "depth": at, "parent_conv_id": np.where(step == 0, low[up], low[v]), "n_convs": n[v],
        "n_children": np.where(at_branch, children[v], 1), "n_leaves": leaves[v],
        "saved_tokens": saved[v] + (n[v] - 1) * (flat[offsets[first] + depth[v]] - flat[offsets[first] + at - 1]),
        "ends_sha256": pa.array(hashes).take(pa.array(np.where(at_branch, which[v], 0))),
        "parent_key": pa.array([keys[u] if x else None for u, x in zip(up.tolist(), unknown.tolist(), strict=True)], pa.binary()),
    }


def _blocks(sequences: DataFrame) -> DataFrame:
    columns = [f.split()[0] for f in _FOREST.split(", points")[0].split(", ")] + ["points", "ids_from", "ids"]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, ids, turns = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                held += part.column("sequence").to_pylist()
                ids.append(part.column("conv_id").to_numpy())
                turns += len(part) + sum(map(len, held[-len(part) :])) // DIGEST_BYTES
                if turns >= BLOCK_TURNS:
                    yield from _block_nodes(held, np.concatenate(ids))
                    held, ids, turns = [], [], 0
        if held:
            yield from _block_nodes(held, np.concatenate(ids))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for found in grow(batches):
            rows = len(next(iter(found.values())))
            yield {c: found[c] if c in found else pa.nulls(rows) for c in columns}

    return map_batches(sequences, filled, _FOREST, streams=True)


def _merge_ends(ends: DataFrame) -> DataFrame:
    """Nodes on the ends of blocks, as (key, parent_key, then the node), from the blocks' ends in order."""
    names = ["key", "parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        path: list[list[int]] = []  # for each depth of the current sequence: members, lowest id, children, leaves, bytes saved
        current, rows = b"", []

        def close(depth: int) -> None:
            """Finish the nodes below ``depth``."""
            text = _text_bytes(current)
            while len(path) > depth + 1:
                at = len(path) - 1
                n, low, children, leaves, saved = path.pop()
                leaves = leaves or 1
                saved += (n - 1) * int(text[at] - text[max(at - 1, 0)])
                rows.append((_prefix_key(current, at), _prefix_key(current, at - 1) if at else None, low, at, n, children, leaves, saved))
                if path:
                    up = path[-1]
                    up[:] = up[0] + n, min(up[1], low), up[2] + 1, up[3] + leaves, up[4] + saved

        def found() -> dict:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = [pa.binary()] * 2 + [pa.int64()] * 6
            return {c: pa.array(v, k) for c, v, k in zip(names, columns, kinds, strict=True)}

        for batch in batches:
            for end in batch.to_pylist():
                close(_common_turns(current, end["sequence"]))
                current = end["sequence"]
                path += [[0, 1 << 63, 0, 0, 0] for _ in range(len(current) // DIGEST_BYTES + 1 - len(path))]
                for p in end["points"]:
                    at = path[p["depth"]]
                    at[:] = at[0] + p["n"], min(at[1], p["low"]), at[2] + p["children"], at[3] + p["leaves"], at[4] + p["saved"]
            yield found()
            rows.clear()
        close(-1)
        yield found()

    schema = "key binary, parent_key binary, " + ", ".join(f"{c} long" for c in names[2:])
    # Two rows a block, whatever the blocks hold.
    return map_batches(ends.repartition(1).sortWithinPartitions("sequence"), merge, schema, streams=True)


def _end_hashes(ids: DataFrame) -> DataFrame:
    """(key, ends_sha256) of sequences that several blocks may end on. Ids are read one block's share at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current, state = None, None
        for batch in batches:
            done = []
            for sequence, text in zip(batch.column("sequence"), batch.column("ids"), strict=True):
                sequence = sequence.as_py()
                if sequence != current:
                    if state:
                        done.append((hashlib.md5(current).digest(), state.hexdigest()))
                    current, state = sequence, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.as_buffer())
            yield {"key": pa.array([k for k, _ in done], pa.binary()), "ends_sha256": pa.array([h for _, h in done], pa.string())}
        if state:
            yield {"key": pa.array([hashlib.md5(current).digest()], pa.binary()), "ends_sha256": pa.array([state.hexdigest()])}

    return map_batches(ids.repartition("sequence").sortWithinPartitions("sequence", "ids_from"), digest, "key binary, ends_sha256 string", streams=True)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``sequences`` has one row per conversation: a ``conv_id`` and a ``sequence`` as :func:`conversation_sequences`
    makes it; null is a conversation without turns. Returned are ``conv_id``, the lowest of the conversations that
    begin so; ``depth`` in turns; the parent's ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the nodes
    without children below or here; ``saved_tokens``, the UTF-8 bytes of text that these conversations repeat from here on; and
    ``ends_sha256`` over the sorted ids of those that end here. No rows give no nodes.
    """
    rows = sequences.select("conv_id", F.coalesce("sequence", F.lit(b"")).alias("sequence"))
    # The ids also cut the copies of one very common conversation into several parts.
    ordered = materialize(rows, "sequences").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    forest = materialize(_blocks(ordered), "trie_blocks")
    merged = materialize(_merge_ends(forest.filter("points is not null").select("sequence", "points")), "trie_ends")
    hashes = _end_hashes(forest.filter("ids is not null").select("sequence", "ids_from", "ids"))
    node = [f.split()[0] for f in _NODE.split(", ")] + ["ends_sha256"]
    closed = forest.filter("conv_id is not null")
    ends = merged.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    below = closed.filter("parent_key is not null").drop("parent_conv_id").unionByName(ends, allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return closed.filter("parent_key is null").select(node).unionByName(below.join(parents, "parent_key", "left").select(node))
