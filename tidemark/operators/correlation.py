"""Which daily series move most alike, among all pairs of them.

The series are dealt into blocks of about ``BLOCK``. Each pair of blocks is one group of rows, in which every series of one block is
compared with every one of the other, so a task holds two blocks however many series there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

BLOCK = 1000
# Values compared at once in a task: days times pairs of series.
CELLS = 1 << 18


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of each column of ``x`` with each of ``y``.

    Rows are days, and NaN stands where a series has no value. The correlation is NaN where either series is constant over the shared days.
    """
    x, y = x[:, :, None], y[:, None, :]
    both = ~(np.isnan(x) | np.isnan(y))
    days = both.sum(0)
    deviations = []
    with np.errstate(invalid="ignore", divide="ignore"):
        for v in (x, y):
            low, high = np.where(both, v, np.inf).min(0), np.where(both, v, -np.inf).max(0)
            spread = np.where(high > low, high - low, np.nan)
            mean = np.where(both, v, 0).sum(0) / days
            deviations.append(np.where(both, (v - mean) / spread, 0))
        dx, dy = deviations
        return days, (dx * dy).sum(0) / np.sqrt((dx * dx).sum(0) * (dy * dy).sum(0))


def _grid(series: pa.Table) -> np.ndarray:
    """Days by series, NaN where a series has no value."""
    lists = series.column("_tm_series").combine_chunks()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    day, value = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
    days, at = np.unique(day, return_inverse=True)
    grid = np.full((len(days), len(lists)), np.nan)
    grid[at, owner] = value
    return grid


def most_correlated(values: DataFrame, name: str, most: int, min_days: int) -> DataFrame:
    """For every series its ``most`` closest peers: ``name``, ``rank``, ``peer``, ``correlation`` and ``days``.

    ``values`` holds ``name``, ``day`` and a finite ``change``, one row for each series and day. A pair counts if both have a value on
    ``min_days`` days and neither is constant over them. Correlations that agree to 12 decimals are equal, and then the peer's name decides.
    """
    day_and_value = F.struct(F.unix_date("day"), "change")
    series = values.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_tm_name")).agg(F.collect_list(day_and_value).alias("_tm_series"))
    series = materialize(series, "series")
    blocks = max(1, math.ceil(series.count() / BLOCK))

    def compare(pair: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = (b.as_py() for b in pair)
        table = table.sort_by("_tm_name")
        names, block = table.column("_tm_name").combine_chunks(), table.column("_tm_block").to_numpy()
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        grid = _grid(table)
        days = np.zeros((len(one), len(other)), np.int64)
        correlation = np.zeros(days.shape)
        step = max(1, math.isqrt(CELLS // len(grid)))
        for i in range(0, len(one), step):
            for j in range(0, len(other), step):
                tile = slice(i, i + step), slice(j, j + step)
                days[tile], correlation[tile] = correlations(grid[:, one[tile[0]]], grid[:, other[tile[1]]])
        counts = (days >= min_days) & ~np.isnan(correlation) & (one[:, None] != other)
        closeness = np.where(counts, np.round(correlation, 12), -np.inf)
        sides = [(one, other, closeness, correlation, days)]
        if low != high:
            sides.append((other, one, closeness.T.copy(), correlation.T, days.T))
        found = []
        for own, peers, close, exact, shared in sides:
            rows = np.arange(len(own))
            for _ in range(min(most, len(peers))):
                # The first of equal ones has the smallest name.
                best = close.argmax(1)
                some = close[rows, best] > -np.inf
                r, b = rows[some], best[some]
                found.append((own[r], peers[b], close[r, b], exact[r, b], shared[r, b]))
                close[r, b] = -np.inf
        own, peers, *figures = (np.concatenate(c) for c in zip(*found))
        return pa.table([names.take(pa.array(own)), names.take(pa.array(peers)), *figures], ["name", "peer", "closeness", "correlation", "days"])

    block = F.pmod(F.xxhash64("_tm_name"), F.lit(blocks)).alias("_tm_block")
    dealt = series.select("*", block).withColumn("_tm_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.withColumns({"_tm_low": F.least("_tm_block", "_tm_other"), "_tm_high": F.greatest("_tm_block", "_tm_other")})
    # Little data, much work: a partition for each pair of blocks keeps small ones from being merged.
    spread = pairs.repartition(blocks * (blocks + 1) // 2, "_tm_low", "_tm_high").groupBy("_tm_low", "_tm_high")
    found = spread.applyInArrow(compare, "name STRING, peer STRING, closeness DOUBLE, correlation DOUBLE, days BIGINT")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("closeness"), "peer"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select(F.col("name").alias(name), "rank", "peer", "correlation", "days")
