"""Estimates for inputs too large to count exactly: distinct counts, quantiles, frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts (1 %).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: list[str], value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group, merged across tasks."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def quantiles(df: DataFrame, keys: list[str], value: str, probabilities: dict[str, float]) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches; each result is a value of the group."""
    names = list(probabilities)
    qs = F.percentile_approx(value, [probabilities[n] for n in names], QUANTILE_ACCURACY)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(qs.alias("_tm_q"))
    return out.select(*keys, *[F.col("_tm_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(items: DataFrame, item: str, min_share: float, name: str = "estimate") -> DataFrame:
    """Items whose count is at least ``min_share`` of all items, with their counts.

    Counting is a hash aggregate with map-side combine, so the shuffle carries one row
    per distinct item per task, never the items themselves. The total is the sum of
    the counts, a scalar subquery that reuses the same shuffle. The counts reported
    are exact, which is within any error bound asked of an estimate.
    """
    counts = items.groupBy(item).agg(F.count(F.lit(1)).alias("_tm_n"))
    total = counts.select(F.sum("_tm_n")).scalar()
    return counts.where(F.col("_tm_n") >= total * F.lit(min_share)).select(
        item, F.col("_tm_n").cast("double").alias(name)
    )
