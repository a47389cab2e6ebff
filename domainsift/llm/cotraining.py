"""A document quality classifier trained on two views that teach each other.

A document is good if it is labelled so and not toxic. One model sees only the text's characters and the
words that tell good from bad documents, such as insults, the other only page metadata: source, language, length
and layout. Labelled documents are few, so in each round both models judge all unlabelled documents, and either learns
from those of each class that the other is surest of. In the end both views are calibrated together on labelled
documents that neither was fitted on, and score the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsift.llm.tables import map_batches
from domainsift.llm.textarrays import BYTE_CODES, IS_SPACE, RollingHash, signed, text_slices, word_codes, word_spans
from domainsift.session import materialize

#: Labelled documents used for fitting, at most about this many.
LABELLED_ROWS = 8_000
ROUNDS = 3

#: Documents that either view names for the other in a round, the surest of the whole corpus, and how sure it must be of them.
NAMED_ROWS, SURE = 800, 0.95

CONTENT_BUCKETS, NAME_BUCKETS = 512, 32
GRAM_BYTES = 3

# Words that the content view looks for one by one, and the labelled documents that must hold each.
TELLING_WORDS, MIN_DOCUMENTS = 256, 5

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_PUNCTUATION = np.array([33 <= i < 127 and not chr(i).isalnum() for i in range(256)])


def _names(column: pa.Array) -> np.ndarray:
    """A bucket for each name; null has one too."""
    values = column.cast(pa.string()).fill_null("").to_pylist()
    known = {v: sum(b * 31**i for i, b in enumerate(v.encode())) % NAME_BUCKETS for v in set(values)}
    return np.array([known[v] for v in values], np.int64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and its text."""
    starts, ends, first = word_spans(data, offsets)
    return signed(word_codes(data, starts, ends)), np.repeat(np.arange(len(first) - 1), np.diff(first))


def telling_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the words whose documents differ most in ``label`` (1 good, 0 bad) from all others."""

    def read(batch: pa.RecordBatch):
        labels = batch.column("label").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            words, text = _words(data, offsets)
            order = np.lexsort((words, text))
            words, text = words[order], text[order]
            new = np.append(True, (np.diff(words) != 0) | (np.diff(text) != 0))[: len(words)]
            yield {"word": words[new], "label": labels[text[new] + row]}

    found = map_batches(docs.select("text", "label"), read, "word long, label double")
    counts = found.groupBy("word").agg(F.count("label").alias("n"), F.avg("label").alias("good"))
    usual = docs.agg(F.avg("label")).first()[0]
    counts = counts.filter(F.col("n") >= MIN_DOCUMENTS).orderBy(F.desc(F.col("n") * (F.col("good") - F.lit(usual)) ** 2), "word")
    return np.sort(np.array([r["word"] for r in counts.limit(TELLING_WORDS).collect()], np.int64))


def _views(batch: pa.RecordBatch, telling: np.ndarray):
    """Feature rows of both views for each slice of a batch: (first row, content, metadata)."""
    source, lang = _names(batch.column("source")), _names(batch.column("lang"))
    for row, data, offsets in text_slices(batch.column("text")):
        n, size = len(offsets) - 1, np.diff(offsets)
        grams = (RollingHash(BYTE_CODES[data]).grams(GRAM_BYTES) % np.uint64(CONTENT_BUCKETS)).astype(np.int64)
        text = np.repeat(np.arange(n), size)[: len(grams)]
        inside = np.flatnonzero(np.arange(GRAM_BYTES, GRAM_BYTES + len(grams)) <= offsets[text + 1])
        content = np.bincount(text[inside] * CONTENT_BUCKETS + grams[inside], minlength=n * CONTENT_BUCKETS)
        content = np.sqrt(content.reshape(n, -1) / np.maximum(1, size - GRAM_BYTES + 1)[:, None])
        words, text = _words(data, offsets)
        held = np.zeros((n, len(telling)))
        if len(telling):
            at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
            known = telling[at] == words
            held[text[known], at[known]] = 1
        content = np.hstack([content, held])

        def share(flags: np.ndarray, offsets=offsets, size=size) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flags))[offsets]) / np.maximum(1, size)

        layout = [np.log1p(size) / 10, share(data == 10) * 100, share(IS_SPACE[data]), share(_UPPER[data]), share(_PUNCTUATION[data])]
        metadata = np.zeros((n, 2 * NAME_BUCKETS + len(layout)))
        metadata[np.arange(n), source[row : row + n]] = 1
        metadata[np.arange(n), NAME_BUCKETS + lang[row : row + n]] = 1
        metadata[:, 2 * NAME_BUCKETS :] = np.stack(layout, axis=1)
        yield row, content, metadata


def _pool(docs: DataFrame, telling: np.ndarray) -> DataFrame:
    """Both views as vectors, for the bounded set of documents that models are fitted on."""

    def read(batch: pa.RecordBatch):
        for row, content, metadata in _views(batch, telling):
            n = len(content)
            yield {
                "label": batch.column("label").slice(row, n), "fold": batch.column("fold").slice(row, n),
                "content": _lists(content), "metadata": _lists(metadata),
            }

    found = map_batches(docs, read, "label double, fold int, content array<double>, metadata array<double>")
    return found.select("label", "fold", *[array_to_vector(v).alias(v) for v in ("content", "metadata")])


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


@dataclass
class QualityModel:
    """Linear weights (with the constant last) of both views, and of their combination; and the telling words."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray
    telling: np.ndarray


def _linear(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _named(docs: DataFrame, weights: dict[str, np.ndarray], telling: np.ndarray, quotas: dict[float, int]) -> DataFrame:
    """Both views of the documents that either is surest of; ``fold`` is the place of that view in ``weights``.

    All documents are judged. Equal ones count once, so a text that was copied often can't crowd out others.
    """
    docs = docs.withColumn("key", F.xxhash64("text", "source", "lang"))

    def judge(batch: pa.RecordBatch):
        for row, *views in _views(batch, telling):
            found = {name: _chance(_linear(view, w)) for (name, w), view in zip(weights.items(), views, strict=True)}
            yield {"key": batch.column("key").slice(row, len(views[0]))} | found

    judged = map_batches(docs, judge, "key long, " + ", ".join(f"{name} double" for name in weights))
    judged = materialize(judged.groupBy("key").agg(*[F.max(name).alias(name) for name in weights]), "quality_chances")
    chosen = None
    for fold, name in enumerate(weights):
        for label, quota in quotas.items():
            sure = F.col(name) if label else 1 - F.col(name)
            top = judged.filter(sure >= SURE).orderBy(sure.desc(), "key").limit(quota)
            top = top.select("key", F.lit(label).alias("label"), F.lit(fold).alias("fold"))
            chosen = top if chosen is None else chosen.unionByName(top)
    chosen = materialize(chosen, "quality_named")
    texts = docs.join(F.broadcast(chosen.select("key").distinct()), "key").dropDuplicates(["key"])
    return materialize(_pool(texts.join(F.broadcast(chosen), "key"), telling), "quality_taught")


def _fit(rows: DataFrame, view: str, label: str = "label"):
    return LogisticRegression(featuresCol=view, labelCol=label, regParam=0.001, maxIter=30, probabilityCol="chance").fit(rows)


def _weights(model) -> np.ndarray:
    return np.append(model.coefficients.toArray(), model.intercept)


def _sampled(rows: int, size: int) -> Column:
    """True for about ``rows`` of ``size`` documents, always the same ones."""
    share = int(min(1.0, rows / max(1, size)) * (1 << 20))
    return F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id").cast("string")), F.lit(1 << 20)) < share


def train_quality_model(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit both views on a bounded sample of labels and on what they teach each other; None if the labels don't hold both classes.

    ``labels`` has doc_id, ``quality`` (1 good, 0 bad) and ``toxic`` (1 toxic, 0 not). Toxic documents are bad
    ones, whatever their quality. Documents labelled both ways are left out.
    """
    labels = labels.withColumn("good", F.expr("quality = 1 and toxic = 0")).filter("doc_id is not null and good is not null")
    labels = labels.groupBy("doc_id").agg(F.min("good").alias("low"), F.max("good").alias("high"))
    labels = labels.filter("low = high").select("doc_id", F.col("low").cast("double").alias("label"))
    known = labels.filter(_sampled(LABELLED_ROWS, labels.count()))
    docs = docs.select("doc_id", "source", "lang", "text")
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.col("doc_id").cast("string")), F.lit(4)).cast("int")
    chosen = docs.join(F.broadcast(known), "doc_id").select("source", "lang", "text", "label", fold.alias("fold"))
    chosen = materialize(chosen, "quality_sample")
    unlabelled = docs.join(F.broadcast(known), "doc_id", "left_anti").select("source", "lang", "text")
    telling = telling_words(chosen.filter("fold > 0"))
    pool = materialize(_pool(chosen, telling), "quality_pool")
    fitted, held = pool.filter("fold > 0"), pool.filter("fold = 0")
    sizes = [dict(map(tuple, rows.groupBy("label").count().collect())) for rows in (fitted, held)]
    if min(map(len, sizes)) < 2:
        return None
    # Each class is named as often as it is labelled, so that its share stays as it is.
    quotas = {label: round(NAMED_ROWS * n / sum(sizes[0].values())) for label, n in sizes[0].items()}
    views = ("content", "metadata")
    fitted = fitted.select("label", *views)
    models = {view: _fit(fitted, view) for view in views}
    for _ in range(rounds):
        named = _named(unlabelled, {view: _weights(models[view]) for view in views}, telling, quotas)
        taught = [named.filter(F.col("fold") == fold).select("label", *views) for fold in range(2)]
        models = {view: _fit(fitted.unionByName(other), view) for view, other in zip(views, taught[::-1], strict=True)}
    margins = held
    for view in views:
        margins = models[view].setRawPredictionCol(f"{view}_raw").setPredictionCol(f"{view}_class").setProbabilityCol(
            f"{view}_chance"
        ).transform(margins)
    both = F.array(*[F.element_at(vector_to_array(f"{view}_raw"), 2) for view in views])
    combined = _fit(margins.select("label", array_to_vector(both).alias("margins")), "margins")
    return QualityModel(*(_weights(models[v]) for v in views), _weights(combined), telling)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, content_score, metadata_score, quality_score, kept) for every document, from 0 (bad) to 1.

    ``kept`` means a score of at least 0.5. Null texts count as empty. Without a model every score is 0.5.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batch: pa.RecordBatch):
        for row, content, metadata in _views(batch, np.zeros(0, np.int64) if model is None else model.telling):
            if model is None:
                margins = [np.zeros(len(content))] * 3
            else:
                margins = [_linear(content, model.content), _linear(metadata, model.metadata)]
                margins.append(_linear(np.stack(margins, axis=1), model.combined))
            found = [_chance(m) for m in margins]
            yield {
                "doc_id": batch.column("doc_id").slice(row, len(content)), "content_score": found[0],
                "metadata_score": found[1], "quality_score": found[2], "kept": found[2] >= 0.5,
            }

    return map_batches(
        docs.select("doc_id", "source", "lang", "text"), score,
        f"doc_id {id_type}, content_score double, metadata_score double, quality_score double, kept boolean",
    )
