"""Removing long word passages that occur more than once in a corpus.

The corpus is read as a De Bruijn graph. Each window of ``window`` consecutive words is an
edge from its first words to its last words. Neighbouring edges that share an anchor form a
path, stored as one row (see :mod:`domainsift.llm.repeats`). Joins on the anchor keep the paths
that are walked again. If everything that passes an anchor walks the same path, the path does not branch
and its number of walks settles all its edges at once. Only where paths branch are single edges
compared, once per distinct path, read back from the source text by their coordinates.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.llm.repeats import corpus_runs, covered, repeated_anchors, run_contents, single_windows, words
from domainsift.llm.tables import attach, map_batches, with_part
from domainsift.session import materialize

WINDOW_WORDS = 35

# Words in a gram whose hash can be an anchor: long enough to be rare by chance, short enough
# that a window offers 28 of them, which keeps paths long.
GRAM_WORDS = 8


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word ranges whose windows occur again, per text: (doc_id, __part, spans array<struct<start, end>>).

    ``docs`` needs ``doc_id``, ``__part`` (see :func:`domainsift.llm.tables.with_part`) and ``text``.
    """
    repeated = materialize(repeated_anchors(corpus_runs(docs, words, window, min(GRAM_WORDS, window))), "passage_paths")
    contents = materialize(run_contents(repeated), "passage_contents")
    settled = repeated.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"])
    branches = contents.filter("contexts > 1").select("first.*", "copies")
    edges = materialize(single_windows(docs, branches, words, window), "passage_edges")
    walked = edges.groupBy("a", "b").agg(F.sum("copies").alias("n")).filter("n > 1").select("a", "b")
    single = edges.filter("copies = 1").join(walked, ["a", "b"])
    spans = settled.select("doc_id", "__part", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))
    spans = spans.unionByName(single.select("doc_id", "__part", "start", (F.col("start") + window).alias("end")))
    return spans.groupBy("doc_id", "__part").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that lies in a repeated window of ``window`` words.

    Words are separated by ASCII white space. A window counts as repeated if the same word
    sequence starts anywhere else in the input, in the same text too; no copy stays. Returns the
    input's columns with ``text`` reduced to the words kept, joined by single spaces, and
    ``n_words`` and ``n_removed`` (replacing columns of these names). A null text stays null and
    has no words. Rows that repeat an id and its text are copies of each other, so their passages
    go as well.
    """
    docs = with_part(docs.drop("n_words", "n_removed"))
    marked = attach(docs, repeated_passages(docs, window).withColumnRenamed("spans", "__spans")).drop("__part")
    kept = [f for f in marked.schema.fields if f.name != "__spans"]
    schema = T.StructType(list(kept)).add("n_words", "long").add("n_removed", "long")

    def cut(batch: pa.RecordBatch) -> dict:
        texts, n_words, n_removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("__spans"), strict=True):
            text = text.as_buffer() if text.is_valid else None
            found = bytes(text).split() if text is not None else []
            n_words.append(len(found))
            if spans.is_valid:
                start, end = (f.to_numpy(zero_copy_only=False) for f in spans.values.flatten())
                gone = covered(len(found), start, end)
                found = [w for w, g in zip(found, gone.tolist(), strict=True) if not g]
            n_removed.append(n_words[-1] - len(found))
            texts.append(None if text is None else b" ".join(found))
        columns = {f.name: batch.column(f.name) for f in kept}
        return columns | {
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
        }

    return map_batches(marked, cut, schema)
