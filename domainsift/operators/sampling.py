"""Seeded samples, shuffles and splits with exact sizes.

All choices come from ``md5("<seed>:<salt>:<key>")`` (see ``ranking``), so
they depend only on the seed and the data: reruns and repartitioned inputs
pick the same rows. ``DataFrame.sample`` and ``randomSplit`` are not used
because their sizes are inexact and their choices depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsift.operators.ranking import DEFAULT_SEED, add_rank, seeded_hash


def _ranked(df: DataFrame, key: str, seed: int, salt: str, partition_by: Sequence[str] = ()) -> DataFrame:
    return add_rank(df, seeded_hash(key, seed, salt), [key], "__rank", partition_by)


def sample_exact(df: DataFrame, n: int, key: str, seed: int = DEFAULT_SEED, if_short: str = "all") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement.

    ``if_short="fail"`` raises when the input has fewer than ``n`` rows
    (the table-sampling behaviour); ``"all"`` keeps every row.
    """
    if if_short == "fail":
        rows = df.count()
        if rows < n:
            raise ValueError(f"cannot sample {n} rows from {rows}")
    return _ranked(df, key, seed, "sample").filter(F.col("__rank") <= n).drop("__rank")


def sample_per_group(
    df: DataFrame, quotas: dict, group_col: str, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``min(quota, size)`` rows of each group in ``quotas``; other groups are dropped."""
    quota_col = F.create_map(*[x for g, q in quotas.items() for x in (F.lit(g), F.lit(int(q)))])[F.col(group_col)]
    chosen = df.filter(F.col(group_col).isin(list(quotas)))
    ranked = _ranked(chosen, key, seed, "sample", [group_col])
    return ranked.filter(F.col("__rank") <= quota_col).drop("__rank")


def balance_classes(
    df: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED, classes: Sequence = (0, 1)
) -> DataFrame:
    """Downsample every class to the size of the smallest one.

    A class of ``classes`` with no rows counts as size 0, so nothing is kept.
    """
    sizes = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    smallest = min([sizes.get(c, 0) for c in classes] + list(sizes.values()) or [0])
    ranked = _ranked(df, key, seed, "balance", [label])
    return ranked.filter(F.col("__rank") <= F.lit(int(smallest))).drop("__rank")


def shuffle(df: DataFrame, key: str, seed: int = DEFAULT_SEED, position: str = "position") -> DataFrame:
    """A seeded permutation: adds a 0-based ``position`` column."""
    ranked = _ranked(df, key, seed, "shuffle")
    return ranked.withColumn(position, (F.col("__rank") - 1).cast("bigint")).drop("__rank")


def split_random(
    df: DataFrame, key: str, fraction: float = 0.2, seed: int = DEFAULT_SEED, split: str = "split"
) -> DataFrame:
    """``ceil(fraction * rows)`` rows get ``split = 'val'``, the rest ``'train'``."""
    rows = df.count()
    val_rows = math.ceil(fraction * rows)
    ranked = _ranked(df, key, seed, "split")
    return ranked.withColumn(
        split, F.when(F.col("__rank") <= val_rows, F.lit("val")).otherwise(F.lit("train"))
    ).drop("__rank")


def stratified_quotas(class_sizes: dict, fraction: float) -> dict:
    """Validation quota per class: floor shares of ``ceil(fraction * N)``, leftovers by largest remainder.

    Equal remainders go to the smaller label first.
    """
    total = sum(class_sizes.values())
    val_total = math.ceil(fraction * total)
    if total == 0:
        return {c: 0 for c in class_sizes}
    quotas = {c: (val_total * n) // total for c, n in class_sizes.items()}
    leftover = val_total - sum(quotas.values())
    # Remainders compared exactly as fractions over the common denominator.
    order = sorted(class_sizes, key=lambda c: (-((val_total * class_sizes[c]) % total), c))
    for c in order[:leftover]:
        quotas[c] += 1
    return quotas


def split_stratified(
    df: DataFrame,
    label: str,
    key: str,
    fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    split: str = "split",
    by: Sequence[str] = (),
) -> DataFrame:
    """Split with the class mix preserved by exact per-class validation quotas.

    ``by`` columns (e.g. a task) split each group independently. Only the
    class sizes (one row per group and class) reach the driver.
    """
    groups = list(by)
    sizes = df.groupBy(*groups, label).count().collect()
    per_group: dict = {}
    for r in sizes:
        per_group.setdefault(tuple(r[g] for g in groups), {})[r[label]] = r["count"]
    quota_rows = []
    for gkey, classes in per_group.items():
        for cls, q in stratified_quotas(classes, fraction).items():
            quota_rows.append((*gkey, cls, q))
    spark = df.sparkSession
    schema = df.select(*groups, label).schema.add("__quota", "long")
    quotas = spark.createDataFrame(quota_rows, schema)
    ranked = _ranked(df, key, seed, "split", [*groups, label])
    # One row per (group, class): tiny.
    joined = ranked.join(F.broadcast(quotas), [*groups, label], "inner")
    return joined.withColumn(
        split, F.when(F.col("__rank") <= F.col("__quota"), F.lit("val")).otherwise(F.lit("train"))
    ).drop("__rank", "__quota")


def assign_batches(
    df: DataFrame,
    key: str,
    epochs: int,
    shards: int,
    batch_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Per-epoch seeded permutation, shard = position mod shards, batch within the shard.

    Rows are not repeated to even out shards, so shard sizes differ by at
    most one and only the last batch of a shard may be short.
    """
    per_epoch = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))).withColumn(
        "epoch", F.col("epoch").cast("int")
    )
    h = seeded_hash(F.concat_ws(":", F.lit("epoch"), F.col("epoch").cast("string"), F.col(key).cast("string")), seed)
    ranked = add_rank(per_epoch, h, [key], "__rank", ["epoch"])
    position = F.col("__rank") - 1
    return ranked.select(
        "*",
        position.cast("bigint").alias("position"),
        F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.floor(position / shards) / batch_size).cast("int").alias("batch"),
    ).drop("__rank")


def apply_split(df: DataFrame, manifest: DataFrame, key: str, split: str | None = None) -> DataFrame:
    """Rows of ``df`` whose manifest entry has the given split (all entries when ``None``).

    A semi join, so manifest keys without a row are ignored and rows are never
    duplicated. With ``split=None`` the split name is joined on as a column.
    """
    if split is not None:
        wanted = manifest.filter(F.col("split") == split).select(key)
        return df.join(wanted, key, "left_semi")
    return df.join(manifest.select(key, "split").dropDuplicates([key]), key, "inner")
