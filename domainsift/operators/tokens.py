"""Corpus tokenisation as table jobs: units, vocabularies, fixed-length encodings, length statistics.

Units are Unicode code points (``char``) or overlapping code-point n-grams
(``ngram``); text is never case-folded or trimmed. Vocabulary ids are
``<pad>`` 0, ``<unk>`` 1, then every distinct unit in code-point order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainsift.operators.ranking import add_rank
from domainsift.session import materialize

PAD, UNK = "<pad>", "<unk>"
RESERVED = {PAD: 0, UNK: 1}
STRATEGIES = ("char", "ngram")
# Largest vocabulary sent to every worker when encoding: about 100 MB as a Python dictionary.
MAX_LOOKUP_UNITS = 1_000_000


def code_points(text: Column) -> Column:
    """The text's code points as an array of one-character strings (null text gives null)."""
    return F.regexp_extract_all(text, F.lit(r"(?s)."), 0)


def ngrams(text: Column, n: int) -> Column:
    """Overlapping substrings of ``n`` code points; text shorter than ``n`` gives none."""
    size = F.length(text)
    return F.when(
        size >= n, F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.substring(text, i, n))
    ).otherwise(F.when(text.isNotNull(), F.array().cast("array<string>")))


def tokenize(text: Column, strategy: str = "char", n: int = 3) -> Column:
    if strategy == "char":
        return code_points(text)
    if strategy == "ngram":
        return ngrams(text, n)
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


def build_vocab(train: DataFrame, text: str, strategy: str = "char", n: int = 3) -> DataFrame:
    """``token, token_id``: reserved ids, then distinct training units in code-point order from 2.

    Units are numbered with a bucketed rank (bucket = first two code points,
    which preserves the order), so no single task sees the whole vocabulary.
    """
    units = (
        train.select(F.explode(tokenize(F.col(text), strategy, n)).alias("token"))
        .distinct()
        .filter(~F.col("token").isin(list(RESERVED)))
    )
    ranked = add_rank(units, F.col("token"), [], "__r", bucket=F.substring(F.col("token"), 1, 2))
    numbered = ranked.select("token", (F.col("__r") + 1).cast("int").alias("token_id"))
    spark = train.sparkSession
    reserved = spark.createDataFrame(list(RESERVED.items()), "token string, token_id int")
    return reserved.unionByName(numbered)


def encode(
    df: DataFrame,
    vocab: DataFrame,
    text: str,
    key: str,
    max_length: int,
    strategy: str = "char",
    n: int = 3,
    keep: Sequence[str] = (),
    max_lookup: int = MAX_LOOKUP_UNITS,
) -> DataFrame:
    """Fixed-length ``input_ids`` and ``attention_mask`` for every row.

    Units are looked up in ``vocab`` (unknown units get 1), cut to the first
    ``max_length`` and right-padded with 0; the mask is 1 where the id is not
    0. A vocabulary of at most ``max_lookup`` units goes to every worker, which
    encodes rows where they are; a larger one is joined on the unit. Both give the same ids.
    """
    carried = [key, *keep]
    known = vocab.select("token", "token_id").limit(max_lookup + 1).collect()
    if len(known) <= max_lookup:
        encoded = _ids_by_lookup(df, dict(known), text, carried, max_length, strategy, n)
    else:
        encoded = _ids_by_join(df, vocab, text, carried, max_length, strategy, n)
    ids = F.col("__ids")
    padded = F.concat(ids, F.array_repeat(F.lit(RESERVED[PAD]), F.lit(max_length) - F.size(ids)))
    return encoded.select(*carried, padded.alias("input_ids")).withColumn(
        "attention_mask", F.transform("input_ids", lambda i: F.when(i != 0, 1).otherwise(0))
    )


def _ids_by_lookup(
    df: DataFrame, ids: dict[str, int], text: str, carried: list[str], max_length: int, strategy: str, n: int
) -> DataFrame:
    width = {"char": 1, "ngram": n}[strategy]
    shared = df.sparkSession.sparkContext.broadcast(ids)

    @F.arrow_udf("array<int>")
    def lookup(texts: pa.Array) -> pa.Array:
        find, unknown = shared.value.get, RESERVED[UNK]

        def encoded(t: str | None) -> list[int]:
            count = min(max_length, len(t) - width + 1) if t else 0
            return [find(t[i : i + width], unknown) for i in range(count)]

        return pa.array([encoded(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return df.select(*carried, lookup(F.col(text)).alias("__ids"))


def _ids_by_join(
    df: DataFrame, vocab: DataFrame, text: str, carried: list[str], max_length: int, strategy: str, n: int
) -> DataFrame:
    units = df.select(*carried, F.slice(tokenize(F.col(text), strategy, n), 1, max_length).alias("__u"))
    exploded = units.select(*carried, F.posexplode_outer("__u").alias("__pos", "token"))
    joined = exploded.join(vocab, "token", "left")
    known_or_unk = F.struct("__pos", F.coalesce("token_id", F.lit(RESERVED[UNK])).cast("int").alias("id"))
    pairs = F.array_sort(F.collect_list(F.when(F.col("token").isNotNull(), known_or_unk)))
    return joined.groupBy(*carried).agg(F.transform(pairs, lambda p: p["id"]).alias("__ids"))


# Marks of the record text format, each a token of its own; and what a word is: one punctuation character or ASCII
# symbol, or a run of anything else but white space.
_MARKS = r"\[(CLS|SEP)\]"
_PUNCTUATION = r"\p{P}$+<=>^`|~"
_WORDS = rf"(?U)[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+"
# Special tokens of a subword vocabulary, by id.
SUBWORD_SPECIALS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")


def record_words(text: Column) -> Column:
    """Lower-cased words of a serialised record, marks left out."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, _MARKS, " ")), F.lit(_WORDS), 0)


def record_tokens(text: Column) -> Column:
    """Lower-cased words of a serialised record in order, with its marks as they stand."""
    found = F.regexp_extract_all(text, F.lit(rf"{_MARKS}|{_WORDS}"), 0)
    return F.transform(found, lambda w: F.when(w.isin("[CLS]", "[SEP]"), w).otherwise(F.lower(w)))


def subword_vocabulary(texts: DataFrame, text: str, size: int = 30_522) -> DataFrame:
    """``token, token_id`` of a WordPiece vocabulary: special tokens, characters, then words by frequency.

    Every character is a piece, alone and after ``##`` as it occurs, so any word of ``texts`` can be cut into
    pieces. Words fill the rest of ``size``. It is only exceeded if the characters and the words that make up
    0.1% or more of all occurrences need it.
    """
    words = materialize(
        texts.select(F.explode(record_words(F.col(text))).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n")),
        "record_words",
    )
    later = F.array_distinct(code_points(F.expr("substring(token, 2)")))
    begins = F.array(F.substring("token", 1, 1))
    characters = words.select(F.explode(F.concat(begins, F.transform(later, lambda c: F.concat(F.lit("##"), c)))).alias("token"))
    characters = materialize(characters.distinct(), "record_characters")
    total = words.agg(F.sum("n")).first()[0] or 0
    longer = words.filter(F.length("token") > 1)
    needed = longer.filter(F.col("n") * 1000 >= total).count()
    room = max(size - len(SUBWORD_SPECIALS) - characters.count(), needed)
    chosen = longer.orderBy(F.col("n").desc(), "token").limit(room)
    pieces = characters.select("token", F.lit(None).cast("long").alias("n")).unionByName(chosen)
    # One window over the finished vocabulary, whose size does not grow with the texts.
    place = F.row_number().over(Window.orderBy(F.col("n").desc_nulls_first(), "token"))
    numbered = pieces.select("token", (place + len(SUBWORD_SPECIALS) - 1).cast("int").alias("token_id"))
    specials = [(token, i) for i, token in enumerate(SUBWORD_SPECIALS)]
    return texts.sparkSession.createDataFrame(specials, "token string, token_id int").unionByName(numbered)


def length_histogram(df: DataFrame, by: Sequence[str], text: str) -> DataFrame:
    """``by..., length, count``: code-point lengths of non-null text (map-side combined)."""
    return (
        df.filter(F.col(text).isNotNull())
        .groupBy(*by, F.length(F.col(text)).alias("length"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


PERCENTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99, "p100": 1.0}


def token_length_stats(hist: DataFrame, by: Sequence[str], decimals: int | None = 2) -> DataFrame:
    """Rows, mean and exact percentiles (linear interpolation) from a length histogram, rounded if asked."""

    def rounded(c: Column) -> Column:
        return c if decimals is None else F.round(c, decimals)

    qs = F.array(*[F.lit(q) for q in PERCENTILES.values()])
    agg = hist.groupBy(*by).agg(
        F.sum("count").alias("rows"),
        (F.sum(F.col("length") * F.col("count")) / F.sum("count")).alias("mean"),
        F.percentile(F.col("length"), qs, F.col("count")).alias("__p"),
    )
    return agg.select(
        *by,
        F.col("rows").cast("bigint").alias("rows"),
        rounded(F.col("mean")).alias("mean"),
        *[rounded(F.col("__p")[i]).alias(name) for i, name in enumerate(PERCENTILES)],
    )


def token_length_density(hist: DataFrame, by: Sequence[str], adjust: float = 0.8, points: int = 200) -> DataFrame:
    """Gaussian kernel density of lengths on an evenly spaced grid, per group.

    Bandwidth ``adjust * s * n^(-1/5)`` (sample standard deviation); grid from
    ``min - 3 bw`` to ``max + 3 bw``. Groups with fewer than 2 rows or zero
    variance give no rows. Each histogram row emits its contribution to every
    grid point, so the work is (distinct lengths x points) per group.
    """
    groups = list(by)
    n, total, sq = F.sum("count"), F.sum(F.col("length") * F.col("count")), F.sum(F.col("length") ** 2 * F.col("count"))
    stats = hist.groupBy(*groups).agg(
        n.alias("__n"), total.alias("__sum"), sq.alias("__sq"), F.min("length").alias("__lo"), F.max("length").alias("__hi")
    )
    var = (F.col("__sq") - F.col("__sum") ** 2 / F.col("__n")) / (F.col("__n") - 1)
    stats = stats.filter(F.col("__n") >= 2).withColumn("__var", var).filter(F.col("__var") > 0)
    stats = stats.withColumn("__bw", adjust * F.sqrt("__var") * F.pow(F.col("__n"), -0.2))
    start = F.col("__lo") - 3 * F.col("__bw")
    step = (F.col("__hi") - F.col("__lo") + 6 * F.col("__bw")) / (points - 1)
    # One row per group: a small dimension joined on the group key.
    with_stats = hist.join(stats, groups, "inner")
    grid = F.sequence(F.lit(0), F.lit(points - 1))

    def contribution(i: Column) -> Column:
        x = start + step * i
        z = (x - F.col("length")) / F.col("__bw")
        return F.struct(i.alias("point"), x.alias("x"), (F.col("count") * F.exp(-0.5 * z * z)).alias("w"))

    exploded = with_stats.select(*groups, "__n", "__bw", F.explode(F.transform(grid, contribution)).alias("c"))
    norm = F.col("__n") * F.col("__bw") * math.sqrt(2 * math.pi)
    dens = exploded.groupBy(*groups, F.col("c.point").alias("point")).agg(
        F.first(F.col("c.x")).alias("x"), (F.sum(F.col("c.w")) / F.first(norm)).alias("density")
    )
    return dens.select(*groups, F.col("point").cast("int").alias("point"), "x", "density")


def truncation_report(hist: DataFrame, by: Sequence[str], max_length: int, ngram: int = 3) -> DataFrame:
    """Share of texts longer than the limit in characters and in overlapping n-grams."""
    over_char = F.sum(F.when(F.col("length") > max_length, F.col("count")).otherwise(0))
    over_ngram = F.sum(F.when(F.col("length") > max_length + ngram - 1, F.col("count")).otherwise(0))
    agg = hist.groupBy(*by).agg(
        F.sum("count").alias("rows"), over_char.alias("over_char"), over_ngram.alias("over_trigram")
    )
    return agg.select(
        *by,
        F.lit(max_length).cast("int").alias("max_length"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("over_char").cast("bigint").alias("over_char"),
        F.col("over_trigram").cast("bigint").alias("over_trigram"),
        (F.col("over_char") / F.col("rows")).alias("share_char"),
        (F.col("over_trigram") / F.col("rows")).alias("share_trigram"),
    )
