"""Trade analytics: per-window statistics, window-over-window change and large-move alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import percent_change, percent_change_ieee
from tidemark.operators.lateness import mark_late, ts_micros
from tidemark.operators.scan import DEFAULT_BUCKET_WIDTH, Running, ordered_scan

MINUTE = 60 * 1_000_000
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE

# Start value of the legacy report's running max price: the smallest normal double.
AS_WRITTEN_PRICE_FLOOR = 2.2250738585072014e-308


def _interval(micros: int) -> str:
    return f"{micros // 1_000_000} seconds"


def drop_late(trades: DataFrame, window_micros: int, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Trades a zero-delay watermark over ``window_micros`` windows keeps, in arrival order."""
    marked = mark_late(trades, ts_micros("ts"), window_micros, bucket_width=bucket_width)
    return marked.where(~F.col("late")).drop("late")


def late_rows(df: DataFrame, event_micros, window_micros: int, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The rows a zero-delay watermark over ``window_micros`` windows drops, columns unchanged."""
    marked = mark_late(df, event_micros, window_micros, bucket_width=bucket_width)
    return marked.where(F.col("late")).drop("late")


def window_stats(trades: DataFrame, window_micros: int) -> DataFrame:
    """Per stock and window: first/last trade time by arrival, max/min price and volume.

    One hash aggregate with map-side partial aggregation; a hot stock is combined
    inside each task before the shuffle.
    """
    w = F.window("ts", _interval(window_micros))
    stats = trades.groupBy("stock", w.alias("_tm_w")).agg(
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
    )
    return stats.select(
        "stock",
        F.col("_tm_w.start").alias("window_start"),
        F.col("_tm_w.end").alias("window_end"),
        "first_ts",
        "last_ts",
        "max_price",
        "min_price",
        "max_volume",
        "min_volume",
    )


def with_changes(stats: DataFrame, ieee: bool = False, order: str = "window_start") -> DataFrame:
    """Add percent change of max price and max volume against the stock's previous window row.

    The first row of a stock gets 0.0. Without ``ieee`` a NULL or zero divisor gives
    NULL; with it the division follows IEEE arithmetic. The window holds one row per
    stock and time window, so its size is bounded by the time span, not the trade count.
    """
    w = Window.partitionBy("stock").orderBy(order)
    first = F.lag(F.lit(1)).over(w).isNull()
    change = percent_change_ieee if ieee else percent_change
    return stats.withColumn(
        "price_change",
        F.when(first, F.lit(0.0)).otherwise(change(F.col("max_price"), F.lag("max_price").over(w))),
    ).withColumn(
        "volume_change",
        F.when(first, F.lit(0.0)).otherwise(change(F.col("max_volume"), F.lag("max_volume").over(w))),
    )


def minute_report(
    trades: DataFrame, window_micros: int = MINUTE, drop_late_rows: bool = True, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """The per-stock window report with window-over-window change, late trades dropped."""
    kept = drop_late(trades, window_micros, bucket_width) if drop_late_rows else trades
    return with_changes(window_stats(kept, window_micros))


def minute_report_as_written(
    trades: DataFrame, window_micros: int = MINUTE, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """The legacy report: trades with NULL price or volume removed first, max price floored
    at the smallest normal double, IEEE division, and no window bounds in the output."""
    complete = trades.where(F.col("price").isNotNull() & F.col("volume").isNotNull())
    stats = window_stats(drop_late(complete, window_micros, bucket_width), window_micros)
    stats = stats.withColumn("max_price", F.greatest(F.col("max_price"), F.lit(AS_WRITTEN_PRICE_FLOOR)))
    out = with_changes(stats, ieee=True)
    return out.select(
        "stock", "first_ts", "last_ts", "max_price", "min_price", "max_volume", "min_volume", "price_change", "volume_change"
    )


def large_moves(
    trades: DataFrame,
    window_micros: int = FIVE_MINUTES,
    threshold: float = 5.0,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One alert per stock and window whose max positive price moved more than ``threshold``
    percent from the latest earlier window that had a positive price.

    ``ts`` is the time of the earliest-arriving trade at the window's max price.
    """
    kept = drop_late(trades, window_micros, bucket_width).where(F.col("price") > 0)
    w = F.window("ts", _interval(window_micros))
    peaks = kept.groupBy("stock", w.alias("_tm_w")).agg(
        F.max(F.struct(F.col("price").alias("p"), (-F.col("seq")).alias("o"), F.col("ts").alias("t"))).alias("_tm_pk")
    )
    return moves_between(
        peaks.select(
            "stock",
            F.col("_tm_w.start").alias("window_start"),
            F.col("_tm_pk.t").alias("ts"),
            F.col("_tm_pk.p").alias("current_max"),
        ),
        threshold,
    )


def moves_between(peaks: DataFrame, threshold: float = 5.0) -> DataFrame:
    """The peaks (stock, window_start, ts, current_max) that differ by more than ``threshold`` percent from their stock's previous one."""
    by_stock = Window.partitionBy("stock").orderBy("window_start")
    peaks = peaks.withColumn("previous_max", F.lag("current_max").over(by_stock))
    change = (F.col("current_max") - F.col("previous_max")) / F.col("previous_max") * 100.0
    return peaks.where(F.col("previous_max").isNotNull() & (F.abs(change) > threshold)).select(
        "stock", "window_start", "ts", change.alias("change"), "previous_max", "current_max"
    )


def large_moves_per_trade(
    trades: DataFrame,
    window_micros: int = FIVE_MINUTES,
    threshold: float = 5.0,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Alerts as the legacy job raises them: after every trade, the window's running max
    price is tested against the max saved from earlier windows, so alerts repeat.

    The saved max is the last positive window max of the stock (0 before any); a
    running max starts at 0 in each window, so a trade before any positive price
    in its window reports a -100 % change with NULL time.
    """
    # All branches below read the same few columns, so Spark runs the late rule's shuffle once.
    kept = drop_late(trades.select("seq", "stock", "ts", "price"), window_micros, bucket_width)
    kept = kept.withColumn("_tm_ws", F.window("ts", _interval(window_micros)).start)
    positive = F.when(F.col("price") > 0, F.col("price"))
    saved = kept.groupBy("stock", "_tm_ws").agg(F.max(positive).alias("_tm_wmax"))
    earlier = Window.partitionBy("stock").orderBy("_tm_ws").rowsBetween(Window.unboundedPreceding, -1)
    saved = saved.select(
        "stock", "_tm_ws", F.coalesce(F.last("_tm_wmax", ignorenulls=True).over(earlier), F.lit(0.0)).alias("_tm_prev")
    )
    running = ordered_scan(
        kept,
        ["stock", "_tm_ws"],
        "seq",
        [
            Running(
                "_tm_cur",
                "max",
                F.when(F.col("price") > 0, F.struct(F.col("price").alias("p"), (-F.col("seq")).alias("o"), F.col("ts").alias("t"))),
            )
        ],
        bucket_width=bucket_width,
    )
    joined = running.join(saved, on=["stock", "_tm_ws"], how="left")
    cur = F.coalesce(F.col("_tm_cur.p"), F.lit(0.0))
    prev = F.col("_tm_prev")
    change = (cur - prev) / prev * 100.0
    return joined.where((prev != 0) & (F.abs(change) > threshold)).select(
        "seq",
        "stock",
        F.col("_tm_cur.t").alias("ts"),
        change.alias("change"),
        prev.alias("previous_max"),
        cur.alias("current_max"),
    )


def dedupe(trades: DataFrame) -> DataFrame:
    """Keep the first-arriving copy of each distinct (stock, ts, price, volume); NULLs match NULLs.

    A hash aggregate on the trade content with map-side combine; the row kept is the
    struct minimum, i.e. the smallest ``seq``.
    """
    first = trades.groupBy("stock", "ts", "price", "volume").agg(
        F.min(F.struct("seq", "arrival_ts", F.col("price").alias("own_price"))).alias("_tm_first")
    )
    # Grouping makes -0.0 and 0.0 one value, so the price comes from the row itself.
    return first.select(
        F.col("_tm_first.seq").alias("seq"), "stock", "ts", F.col("_tm_first.own_price").alias("price"), "volume", F.col("_tm_first.arrival_ts").alias("arrival_ts")
    )
