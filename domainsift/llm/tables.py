"""Small helpers on DataFrames that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from domainsift.llm.textarrays import SLICE_BYTES

#: Columns that identify a row of a document table. ``__part`` tells texts apart that share an id.
ROW_KEY = ("doc_id", "__part")


def with_part(docs: DataFrame) -> DataFrame:
    """Add ``__part``, so that (doc_id, __part) identifies a text even if ids repeat or are null."""
    return docs.withColumn("__part", F.xxhash64("text"))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["__part"] == b["__part"])


def attach(docs: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """Join facts held once per (doc_id, __part) to the documents."""
    return docs.join(facts, same_row(docs, facts), how).drop(facts["doc_id"], facts["__part"])


def map_batches(df: DataFrame, function: Callable, schema: T.StructType | str, streams: bool = False) -> DataFrame:
    """``mapInArrow`` for a function that returns columns by name.

    ``function`` gets one batch and returns a dict or several; with ``streams`` it gets the
    iterator over all batches of its task. Spark keeps the Python process for later tasks, so memory that
    Arrow holds in reserve goes back to the system when a task ends.
    """
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for found in [function(batches)] if streams else map(function, batches):
                for columns in [found] if isinstance(found, dict) else found:
                    yield pa.RecordBatch.from_arrays([_typed(columns[f.name], f.type) for f in types], types.names)
        finally:
            found = columns = None
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _typed(values, kind: pa.DataType) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values if values.type == kind or pa.types.is_timestamp(kind) else values.cast(kind)


def numbered(df: DataFrame, group: str, order: Sequence[str], name: str, salts: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without a gap, however large a group is.

    Rows are dealt to ``salts`` parts of their group by a hash of ``order``; part sizes give each
    part its first number, and only parts are sorted. Values of ``order`` should identify a row:
    equal ones get different numbers in no set order.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    sizes = salted.groupBy(group, "__salt").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(group, "__salt", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    within = Window.partitionBy(group, "__salt").orderBy(*order)
    ranked = salted.withColumn("__rank", F.row_number().over(within) - 1)
    return ranked.join(firsts, [group, "__salt"]).withColumn(name, F.col("__first") + F.col("__rank")).drop(
        "__salt", "__first", "__rank"
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``size`` bytes that split no key."""
    held: list[pa.RecordBatch] = []
    bytes_held = 0
    for batch in batches:
        step = max(1, len(batch) * size // max(1, batch.nbytes))
        for at in range(0, len(batch), step):
            piece = batch.slice(at, step)
            if bytes_held >= size:
                other = piece.column(key).to_numpy() != held[-1].column(key)[-1].as_py()
                if other[-1]:
                    cut = int(np.argmax(other))
                    yield pa.Table.from_batches([*held, piece.slice(0, cut)])
                    piece, held, bytes_held = piece.slice(cut), [], 0
            held.append(piece)
            bytes_held += len(piece) * size // step
    if held:
        yield pa.Table.from_batches(held)
