"""Exact, seeded, partition-independent ranking without a single-task window.

Every sample, split and shuffle in the library orders rows by
``md5("<seed>:<salt>:<key>")``. The digest depends only on the seed and the
row's key, so results never depend on partitioning or input order, and any
engine with ``md5`` reproduces them.

A global ``row_number()`` over such an order would send every row to one
task. Instead rows are bucketed by a hex prefix of the digest (uniform, since
md5 is), bucket sizes are counted (a small table: at most 16**k rows per
group), their prefix sums are broadcast back, and rows are numbered only
inside their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Hex characters of the digest used as bucket: 16**4 = 65,536 buckets, so at 10**11 rows
# a bucket holds about 1.5 million rows and the offset table stays near 1 MB.
DEFAULT_PREFIX_CHARS = 4


def seeded_hash(key: Column | str, seed: int = DEFAULT_SEED, salt: str | None = None) -> Column:
    """Hex md5 of ``"<seed>:<key>"`` or ``"<seed>:<salt>:<key>"``."""
    key_col = F.col(key) if isinstance(key, str) else key
    parts = [F.lit(str(seed))]
    if salt is not None:
        parts.append(F.lit(str(salt)))
    parts.append(key_col.cast("string"))
    return F.md5(F.concat_ws(":", *parts))


def add_rank(
    df: DataFrame,
    order: Column,
    tiebreak: Sequence[str],
    rank_col: str = "rank",
    partition_by: Sequence[str] = (),
    prefix_chars: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row within ``partition_by``.

    By default ``order`` must be a hex digest column (see :func:`seeded_hash`)
    and rows are bucketed by its prefix. Any other order needs an explicit
    ``bucket`` column that preserves it (``bucket(a) < bucket(b)`` implies
    ``a < b``), such as a string prefix for string order. ``tiebreak`` columns
    make the order total. ``partition_by`` columns must have few distinct
    values (labels, epochs, tasks): the offset table holds one row per
    (group, bucket).
    """
    part = list(partition_by)
    h_col, b_col, off_col = "__h", "__bucket", "__offset"
    hashed = df.withColumn(h_col, order)
    if bucket is None:
        chars = DEFAULT_PREFIX_CHARS if prefix_chars is None else prefix_chars
        bucket = F.conv(F.substring(F.col(h_col), 1, chars), 16, 10).cast("int")
    hashed = hashed.withColumn(b_col, bucket)
    counts = hashed.groupBy(*part, b_col).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*part).orderBy(b_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *part, b_col, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(off_col)
    )
    # The offset table has one row per (group, bucket): at most 16**prefix_chars per group
    # for digest buckets, and the number of distinct two-code-point prefixes for string buckets.
    joined = hashed.join(F.broadcast(offsets), [*part, b_col], "inner")
    within = Window.partitionBy(*part, b_col).orderBy(F.col(h_col), *[F.col(c) for c in tiebreak])
    return joined.withColumn(rank_col, (F.col(off_col) + F.row_number().over(within)).cast("bigint")).drop(
        h_col, b_col, off_col
    )
