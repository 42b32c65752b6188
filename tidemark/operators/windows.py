"""Tumbling, sliding and session windows over an event- or arrival-time column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_BUCKET_WIDTH, Running, ordered_scan


def windowed_totals(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: str,
    slide: str | None = None,
    aggs: list[Column] | None = None,
) -> DataFrame:
    """Aggregate per key and window; partial aggregation runs before the shuffle."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = df.groupBy(*keys, w.alias("_tm_w")).agg(*aggs)
    return out.select(
        *keys,
        F.col("_tm_w.start").alias("window_start"),
        F.col("_tm_w.end").alias("window_end"),
        *[c for c in out.columns if c not in keys and c != "_tm_w"],
    )


def sliding_totals(
    df: DataFrame, keys: list[str], time_col: str, size: str, slide: str, totals: dict[str, Column]
) -> DataFrame:
    """Counts and sums per key and sliding window; ``size`` is a multiple of ``slide``.

    Rows are totalled once per slide, and only these totals are copied into the windows that they lie in, so the work on
    rows doesn't grow with the number of windows.
    """
    slides = windowed_totals(df, keys, time_col, slide, aggs=[total.alias(name) for name, total in totals.items()])
    return windowed_totals(slides, keys, "window_start", size, slide, [F.sum(n).cast("bigint").alias(n) for n in totals])


def session_ids(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    gap_micros: int,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``session_start`` (a timestamp) naming each row's session.

    A session is a maximal run of a key's rows, in time order, where each row is at
    most ``gap_micros`` after the previous one. Rows are first collapsed into cells
    of one gap length: rows in one cell are always in one session, so the ordered
    work runs over cells, not rows, and a busy key costs no more than its time span.
    The ordered steps use the bucketed scan, so even a long key span stays parallel.
    """
    t = F.unix_micros(F.col(time_col))
    staged = df.withColumn("_tm_t", t).withColumn("_tm_cell", F.floor(F.col("_tm_t") / F.lit(gap_micros)).cast("bigint"))
    cells = staged.groupBy(*keys, "_tm_cell").agg(F.min("_tm_t").alias("_tm_lo"), F.max("_tm_t").alias("_tm_hi"))
    # Cells are in time order, so the largest end among earlier cells is the previous cell's end.
    cells = ordered_scan(
        cells, keys, "_tm_cell", [Running("_tm_prev_hi", "max", F.col("_tm_hi"))], inclusive=False, bucket_width=bucket_width
    )
    starts = F.when(
        F.col("_tm_prev_hi").isNull() | (F.col("_tm_lo") - F.col("_tm_prev_hi") > gap_micros), F.col("_tm_lo")
    )
    cells = ordered_scan(
        cells.withColumn("_tm_start_here", starts),
        keys,
        "_tm_cell",
        [Running("_tm_session", "max", F.col("_tm_start_here"))],
        bucket_width=bucket_width,
    ).select(*keys, "_tm_cell", "_tm_session")
    joined = _join_on_keys(staged, cells, keys, "_tm_cell")
    return joined.withColumn("session_start", F.timestamp_micros(F.col("_tm_session"))).drop(
        "_tm_t", "_tm_cell", "_tm_session"
    )


def sessions(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    gap_micros: int,
    aggs: list[Column],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Aggregate per key and session; ``session_end`` is the last time plus the gap."""
    ided = session_ids(df, keys, time_col, gap_micros, bucket_width)
    out = ided.groupBy(*keys, "session_start").agg(F.max(time_col).alias("_tm_last"), *aggs)
    return out.select(
        *keys,
        "session_start",
        F.timestamp_micros(F.unix_micros(F.col("_tm_last")) + F.lit(gap_micros)).alias("session_end"),
        *[c for c in out.columns if c not in keys and c not in ("session_start", "_tm_last")],
    )


def session_totals(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    gap_micros: int,
    value: str,
    count_name: str,
    total_name: str = "total",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Row count and sum of ``value`` (NULL if no value) per key and session, computed on cells.

    Rows are totalled per cell (one gap long) with map-side combine, sessions are
    found over the cells, and cell totals are added up per session: no shuffle
    carries individual rows, however many a key has.
    """
    t = F.unix_micros(F.col(time_col))
    cell = F.floor(t / F.lit(gap_micros)).cast("bigint")
    cells = df.groupBy(*keys, cell.alias("_tm_cell")).agg(
        F.min(t).alias("_tm_lo"),
        F.max(t).alias("_tm_hi"),
        F.count(F.lit(1)).alias("_tm_rows"),
        F.sum(F.col(value).cast("bigint")).alias("_tm_sum"),
    )
    cells = ordered_scan(
        cells, keys, "_tm_cell", [Running("_tm_prev_hi", "max", F.col("_tm_hi"))], inclusive=False, bucket_width=bucket_width
    )
    starts = F.when(
        F.col("_tm_prev_hi").isNull() | (F.col("_tm_lo") - F.col("_tm_prev_hi") > gap_micros), F.col("_tm_lo")
    )
    cells = ordered_scan(
        cells.withColumn("_tm_start_here", starts),
        keys,
        "_tm_cell",
        [Running("_tm_session", "max", F.col("_tm_start_here"))],
        bucket_width=bucket_width,
    )
    out = cells.groupBy(*keys, "_tm_session").agg(
        F.max("_tm_hi").alias("_tm_last"),
        F.sum("_tm_rows").alias(count_name),
        F.sum("_tm_sum").alias(total_name),
    )
    return out.select(
        *keys,
        F.timestamp_micros(F.col("_tm_session")).alias("session_start"),
        F.timestamp_micros(F.col("_tm_last") + F.lit(gap_micros)).alias("session_end"),
        total_name,
        count_name,
    )


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], extra: str) -> DataFrame:
    """Left equi-join on ``keys`` + ``extra`` where NULL key values match each other."""
    renamed = right
    for k in [*keys, extra]:
        renamed = renamed.withColumnRenamed(k, f"_tm_r_{k}")
    cond = [left[extra] == renamed[f"_tm_r_{extra}"]]
    cond += [left[k].eqNullSafe(renamed[f"_tm_r_{k}"]) for k in keys]
    out = left.join(renamed, on=cond, how="left")
    return out.drop(*[f"_tm_r_{k}" for k in [*keys, extra]])
