"""Token totals by source, language and tokenizer version, maintained by signed changes.

A batch of changes is a few summed rows, not a recount: documents that came add their tokens, documents that went
subtract them, and revised ones do both. Totals are the sum of all committed batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.llm.tables import map_batches
from domainsift.llm.textarrays import text_slices
from domainsift.llm.tokenizing import ENCODED_BYTES, WordEncoder

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of each document; null texts have no tokens."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = WordEncoder(tokenizer_path)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), ENCODED_BYTES):
                tokens = np.diff(encoder.encode(data, offsets)[1])
                kept = {c: batch.column(c).slice(row, len(tokens)) for c in ("doc_id", "source", "lang")}
                yield kept | {"tokenizer": pa.repeat(version, len(tokens)), "tokens": tokens}

    schema = f"doc_id {id_type}, source string, lang string, tokenizer string, tokens long"
    return map_batches(docs.select("doc_id", "source", "lang", "text"), count, schema, streams=True)


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Summed changes between two states of the same documents, each as :func:`count_tokens` gives it.

    New documents are only in ``after``, deleted ones only in ``before``, revised ones in both. Null
    sources and languages are groups of their own; repeated rows count each time.
    """
    signed = [
        state.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens"))
        for state, sign in ((before, -1), (after, 1)) if state is not None
    ]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return _summed(rows)


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


class TokenTotals:
    """Totals kept in a shared folder, one subfolder per committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        return path, path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes once; false if a batch of this name was committed before.

        Changes are written aside and appear by one rename, so a failed or repeated
        commit neither loses nor doubles them. Commit from one place at a time.
        """
        target, files = self._path(f"batches/{batch}")
        if files.exists(target):
            return False
        aside, _ = self._path(f"pending/{uuid4().hex}")
        changes.coalesce(1).write.parquet(aside.toString())
        files.mkdirs(target.getParent())
        if not files.rename(aside, target):
            raise OSError(f"batch {batch} could not be committed in {self._folder}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer that has any."""
        batches, files = self._path("batches")
        if not files.exists(batches):
            return self._spark.createDataFrame([], SCHEMA)
        stored = self._spark.read.schema(SCHEMA).parquet(f"{batches.toString()}/*")
        return _summed(stored).filter("documents != 0 or tokens != 0")
