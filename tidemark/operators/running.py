"""Rolling aggregates per key: one output row per input row, in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import ieee_divide
from tidemark.operators.scan import DEFAULT_BUCKET_WIDTH, Running, ordered_scan


def running_figures(
    df: DataFrame,
    key: str,
    value: str,
    order: str = "seq",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    scan: Callable[..., DataFrame] = ordered_scan,
) -> DataFrame:
    """Running sum, count, mean, minimum and maximum of ``value`` per key, and the earliest rows
    that hold the minimum and maximum (NULL values skipped).

    The structs compare the value first, then the (negated for max) order column. ``scan`` may be one
    that continues from earlier rows.
    """
    v, o = F.col(value), F.col(order)
    scanned = scan(
        df,
        [key],
        order,
        [
            Running("running_sum", "sum", v.cast("bigint")),
            Running("running_count", "count", v),
            Running("_tm_min", "min", F.when(v.isNotNull(), F.struct(v.alias("v"), o.alias("o")))),
            Running("_tm_max", "max", F.when(v.isNotNull(), F.struct(v.alias("v"), (-o).alias("o")))),
        ],
        bucket_width=bucket_width,
    )
    return scanned.select(
        order,
        key,
        "running_sum",
        "running_count",
        F.when(F.col("running_count") > 0, F.col("running_sum").cast("double") / F.col("running_count")).alias("running_mean"),
        F.col("_tm_min.v").alias("running_min"),
        F.col("_tm_min.o").alias("min_by_seq"),
        F.col("_tm_max.v").alias("running_max"),
        (-F.col("_tm_max.o")).alias("max_by_seq"),
    )


def running_extremes(
    df: DataFrame, key: str, value: str, order: str = "seq", bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Running sum, minimum, min-by and max-by of ``value`` per key (NULL values skipped)."""
    figures = running_figures(df, key, value, order, bucket_width)
    return figures.select(order, key, "running_sum", "running_min", "min_by_seq", "max_by_seq")


def running_extremes_of_constant(
    df: DataFrame, key: str, order: str = "seq", bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """The rolling aggregates applied to the constant 1, as the legacy job does.

    The count runs per row; the minimum is always 1, and min-by and max-by both name
    the key's first row, since every row ties and the earliest wins.
    """
    counted = ordered_scan(
        df, [key], order, [Running("running_count", "count", F.lit(1))], bucket_width=bucket_width
    )
    first = df.groupBy(key).agg(F.min(order).alias("_tm_first"))
    joined = counted.join(first, on=key, how="left")
    return joined.select(
        order,
        key,
        "running_count",
        F.lit(1).cast("int").alias("running_min"),
        F.col("_tm_first").alias("min_by_seq"),
        F.col("_tm_first").alias("max_by_seq"),
    )


def running_average(
    df: DataFrame, key: str, value: str, order: str = "seq", bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Running sum, count of non-null values and their mean, per key."""
    v = F.col(value)
    scanned = ordered_scan(
        df,
        [key],
        order,
        [Running("running_sum", "sum", v.cast("bigint")), Running("running_count", "count", v)],
        bucket_width=bucket_width,
    )
    mean = F.when(F.col("running_count") > 0, F.col("running_sum").cast("double") / F.col("running_count"))
    return scanned.select(order, key, "running_sum", "running_count", mean.alias("running_mean"))


def running_ratio_as_written(
    df: DataFrame, key: str, value: str, order: str = "seq", bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """The legacy "average" reducer: ``sum * 0.1 / third`` where third is the newest value + 1.

    ``third`` is 0 on a key's first row, so that row divides by zero (IEEE result).
    """
    kept = df.where(F.col(value).isNotNull())
    scanned = ordered_scan(
        kept,
        [key],
        order,
        [Running("_tm_n", "count", F.lit(1)), Running("running_sum", "sum", F.col(value).cast("bigint"))],
        bucket_width=bucket_width,
    )
    third = F.when(F.col("_tm_n") == 1, F.lit(0).cast("bigint")).otherwise(F.col(value).cast("bigint") + 1)
    return scanned.select(
        order,
        key,
        "running_sum",
        third.alias("third"),
        ieee_divide(F.col("running_sum").cast("double") * F.lit(0.1), third).alias("ratio"),
    )


def running_count_and_sum(
    df: DataFrame,
    key: str | None,
    value: str,
    order: str = "seq",
    count_name: str = "running_count",
    sum_name: str = "running_sum",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Running row count and running sum of non-null ``value`` (0 when none) per key."""
    scanned = ordered_scan(
        df,
        [key] if key else [],
        order,
        [Running(count_name, "count", F.lit(1)), Running(sum_name, "sum", F.col(value).cast("bigint"))],
        bucket_width=bucket_width,
    )
    return scanned.withColumn(sum_name, F.coalesce(F.col(sum_name), F.lit(0).cast("bigint")))


def running_peak(
    df: DataFrame, key: str, value: str, order: str = "seq", bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Highest ``value`` so far per key and the earliest row that reached it."""
    v, o = F.col(value), F.col(order)
    scanned = ordered_scan(
        df,
        [key],
        order,
        [Running("_tm_peak", "max", F.when(v.isNotNull(), F.struct(v.alias("v"), (-o).alias("o"))))],
        bucket_width=bucket_width,
    )
    return scanned.select(
        order, key, F.col("_tm_peak.v").alias("peak_" + value), (-F.col("_tm_peak.o")).alias("peak_" + order)
    )
