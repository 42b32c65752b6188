"""Joins: exclusion lists, arrival-ordered exclusion, bounded and windowed equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude(rows: DataFrame, exclusions: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` equals no key of ``exclusions`` (exact, NULL matches nothing).

    The exclusion side is reduced to its distinct keys first. Adaptive execution
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffled anti-join when it is not, so a growing list is safe.
    """
    keys = exclusions.select(key).where(F.col(key).isNotNull()).distinct()
    return rows.join(keys, on=key, how="left_anti").select(*rows.columns)


def exclude_ordered(rows: DataFrame, exclusions: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Rows not preceded, in the shared ``order``, by an exclusion of their ``key``.

    An exclusion removes only rows that arrive after it and is never withdrawn, so
    a row survives exactly when it comes before the key's first exclusion.
    """
    first = exclusions.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_tm_first"))
    joined = rows.join(first, on=key, how="left")
    kept = joined.where(F.col("_tm_first").isNull() | (F.col(order) < F.col("_tm_first")))
    return kept.select(*rows.columns)


def with_window_start(df: DataFrame, time_col: str, size: str, name: str = "window_start") -> DataFrame:
    return df.withColumn(name, F.window(time_col, size).start)


def window_equi_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, size: str
) -> DataFrame:
    """Inner join of rows with equal ``key`` whose epoch-aligned tumbling windows are equal.

    Each side gets its window start; the join is then a plain equi-join on
    (key, window_start), hash-partitioned on both.
    """
    lw = with_window_start(left, left_time, size)
    rw = with_window_start(right, right_time, size)
    return lw.join(rw, on=[key, "window_start"], how="inner")
