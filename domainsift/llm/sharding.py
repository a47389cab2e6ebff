"""Dealing documents to a fixed number of training shards of nearly equal size.

Documents with equal texts are indivisible groups, so copies never part. Groups are placed by
best-fit decreasing: largest first, each into the fullest shard that still has room, found in a sorted
list of remaining capacities. The smallest capacity that needs no further shard is used.

Groups of equal size are interchangeable, so the plan is made from the number of groups of each size, and groups take
their places by their rank within their size. A corpus of b bytes has fewer than sqrt(2 b) different sizes,
and in practice no more than its longest text has bytes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsift.llm.tables import map_batches, numbered, with_part
from domainsift.session import materialize

SHARDS = 40

# Bytes that a record needs beside its text.
ROW_OVERHEAD = 16


def best_fit(sizes: Sequence[tuple[int, int]], bins: int, capacity: int) -> list[tuple[int, int, int]] | None:
    """Place groups, given as (size, number) by falling size; None if they don't fit.

    A row (size, rank, bin) says that from ``rank`` on, groups of this size go into ``bin``. Once a group has entered the fullest bin
    with room, that bin stays the fullest, so it takes equal groups until it has no more room for one.
    """
    room = [(capacity, b) for b in range(bins)]
    plan = []
    for size, number in sizes:
        rank = 0
        while rank < number:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                return None
            left, chosen = room.pop(at)
            taken = min(number - rank, left // size)
            insort(room, (left - taken * size, chosen))
            plan.append((size, rank, chosen))
            rank += taken
    return plan


def place_groups(counts: dict[int, int], bins: int) -> np.ndarray:
    """Rows (size, rank, bin) as of :func:`best_fit`, with bins filled as evenly as best fit allows.

    ``counts`` has the number of groups of each size. Groups larger than an even share of what is left get a bin of their own.
    """
    sizes = sorted(counts.items(), reverse=True)
    alone, left = [], sum(size * number for size, number in sizes)
    while sizes and len(alone) < bins - 1 and sizes[0][0] * (bins - len(alone)) > left:
        size, number = sizes[0]
        alone.append((size, counts[size] - number, len(alone)))
        left -= size
        sizes[:1] = [(size, number - 1)] if number > 1 else []
    shared = bins - len(alone)
    even, slack = -(-left // shared), 0
    while (placed := best_fit(sizes, shared, even + slack)) is None:
        slack = max(1, even // 100_000, slack * 2)
    # Groups of one size may be split between bins of their own and shared ones.
    first = {size: counts[size] - number for size, number in sizes[:1]}
    plan = alone + [(size, rank + first.get(size, 0), len(alone) + b) for size, rank, b in placed]
    return np.array(sorted(plan), np.int64).reshape(-1, 3)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, __part, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 length plus 16; ``slot`` numbers the rows of a shard from 0. Null
    texts count as empty and are one group with them. Repeated rows each get a slot. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_part(docs.withColumn("text", text)).select(
        "doc_id", "__part", (F.octet_length("text") + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("group"),
    )
    rows = materialize(rows, "shard_rows")
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("group_size")), "shard_groups")
    counts = groups.groupBy("group_size").agg(F.count(F.lit(1)).alias("n")).toPandas()
    plan = place_groups(dict(zip(counts["group_size"].tolist(), counts["n"].tolist(), strict=True)), shards)
    sizes = np.unique(plan[:, 0])
    # The place of a size and a rank in one number, which grows with both.
    starts = (np.searchsorted(sizes, plan[:, 0]) << 38) + plan[:, 1]
    sent = docs.sparkSession.sparkContext.broadcast((sizes, starts, plan[:, 2].astype(np.int32)))

    def place(batch: pa.RecordBatch) -> dict:
        sizes, starts, shard = sent.value
        size, rank = (batch.column(c).to_numpy() for c in ("group_size", "rank"))
        return {"group": batch.column("group"), "shard": shard[np.searchsorted(starts, (np.searchsorted(sizes, size) << 38) + rank, "right") - 1]}

    placed = map_batches(numbered(groups, "group_size", ["group"], "rank"), place, "group long, shard int")
    found = rows.join(placed, "group").select("doc_id", "__part", "size", "text_crc32", "shard")
    return numbered(found, "shard", ["doc_id", "__part"], "slot")
