"""Count windows per key: fixed batches that reset, and a trigger that never resets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_BUCKET_WIDTH, Running, ordered_scan, row_numbers


def count_batches(
    df: DataFrame,
    key: str,
    value: str,
    order: str = "seq",
    size: int = 10,
    reducer: Callable[[Column], Column] = F.sum,
    members: bool = False,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One row per complete batch of ``size`` non-null values per key, in ``order``.

    Rows 1..size of a key form batch 1, and so on; a key's short tail gives nothing.
    ``total`` folds the batch with ``reducer`` (any aggregate, a sum by default).
    With ``members`` a text column lists the values in order, each after one space.
    """
    kept = df.where(F.col(value).isNotNull()).select(key, value, order)
    numbered = row_numbers(kept, [key], order, "n", bucket_width=bucket_width)
    return complete_batches(started_batches(numbered, key, value, order, size, reducer, members), key, value, size, members)


def started_batches(
    numbered: DataFrame, key: str, value: str, order: str, size: int, reducer: Callable[[Column], Column], rows: bool
) -> DataFrame:
    """Every batch with its ``total`` and count of ``values``, complete or not, from rows numbered ``n`` per key.

    With ``rows`` it also lists them in order, at most ``size`` for each batch.
    """
    batch = F.floor((F.col("n") - 1) / size).cast("bigint") + 1
    aggs = [F.count(F.lit(1)).alias("values"), reducer(F.col(value)).alias("total")]
    if rows:
        aggs.append(F.array_sort(F.collect_list(F.struct(order, value, "n"))).alias("rows"))
    return numbered.groupBy(key, batch.alias("batch")).agg(*aggs)


def complete_batches(started: DataFrame, key: str, value: str, size: int, members: bool) -> DataFrame:
    """The batches that have all ``size`` values."""
    text = F.array_join(F.transform("rows", lambda m: F.concat(F.lit(" "), m[value].cast("string"))), "")
    listed = [text.alias("members")] if members else []
    return started.where(F.col("values") == size).select(key, "batch", *listed, "total")


def count_trigger(
    df: DataFrame,
    key: str,
    value: str,
    order: str = "seq",
    every: int = 5,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    scan: Callable[..., DataFrame] = ordered_scan,
) -> DataFrame:
    """On every ``every``-th non-null value of a key: ``rows`` so far and their ``total``, never reset.

    ``scan`` may be one that continues from earlier rows.
    """
    kept = df.where(F.col(value).isNotNull()).select(key, value, order)
    scanned = scan(
        kept,
        [key],
        order,
        [Running("rows", "count", F.lit(1)), Running("total", "sum", F.col(value).cast("bigint"))],
        bucket_width=bucket_width,
    )
    return scanned.where(F.col("rows") % every == 0).select(key, "rows", "total")
