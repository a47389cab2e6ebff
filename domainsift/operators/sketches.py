"""Small, mergeable sketches for counts over very large tables.

Each sketch is built per partition and merged, so state per group stays
bounded however many rows the group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketch size (log2 of nominal entries): exact below 2**14 distinct values,
# relative standard error about 0.8% above.
THETA_LG_ENTRIES = 14
# KLL sketch size: normalised rank error about 0.2%.
KLL_K = 1600


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """``by..., lines, distinct_estimate``: exact line count and a theta-sketch distinct estimate.

    Null values are not counted as distinct values; an empty string, which sketches skip, is.
    """
    empty = F.coalesce(F.max((F.col(value).cast("string") == "").cast("int")), F.lit(0))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        (F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_entries)) + empty).cast("double").alias("distinct_estimate"),
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, quantiles: dict[str, float], k: int = KLL_K
) -> DataFrame:
    """``by..., rows, <name>...``: exact row count and KLL-sketch quantiles of an integer column."""
    qs = F.array(*[F.lit(q) for q in quantiles.values()])
    agg = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), k).alias("__s")
    )
    picked = F.kll_sketch_get_quantile_bigint(F.col("__s"), qs)
    return agg.select(
        *by,
        F.col("rows").cast("bigint").alias("rows"),
        *[picked[i].cast("double").alias(name) for i, name in enumerate(quantiles)],
    )


def heavy_hitters(items: DataFrame, item: str, total: int, min_share: float) -> DataFrame:
    """Items occurring in more than ``min_share`` of ``total`` units, with their counts.

    Counting is a map-side combined aggregation, so each map task ships one
    row per distinct item it saw; the counts are exact.
    """
    counts = items.groupBy(item).agg(F.count(F.lit(1)).cast("double").alias("count_estimate"))
    return counts.filter(F.col("count_estimate") > F.lit(min_share * total))
