"""Trade-analysis jobs over the ``trades`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import joined_double_text, plain_text, timestamp_text
from tidemark.operators import market
from tidemark.operators.approx import quantiles
from tidemark.operators.correlation import most_correlated
from tidemark.operators.lateness import mark_late, ts_micros, watermark_lead, window_end_micros
from tidemark.operators.neighbours import with_neighbours
from tidemark.operators.running import running_count_and_sum, running_peak
from tidemark.operators.windows import session_totals, sliding_totals, windowed_totals
from tidemark.sources.tables import read_table

THIRTY_MINUTES = 30 * 60 * 1_000_000


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def stock_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and minute: trade times, price and volume range, change against the previous minute."""
    return market.minute_report(trades(spark, data_dir))


def stock_minute_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy one-minute report: its start value for max price and IEEE division."""
    return market.minute_report_as_written(trades(spark, data_dir))


def stock_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and hour over all trades, with change against the previous traded hour."""
    return market.minute_report(trades(spark, data_dir), market.HOUR, drop_late_rows=False)


def large_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per stock and five-minute window whose max price moved more than 5 %."""
    return market.large_moves(trades(spark, data_dir))


def large_move_alerts_per_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts tested after every trade against the running window max, as first written."""
    return market.large_moves_per_trade(trades(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades a zero-delay watermark over one-minute windows would drop."""
    return market.late_rows(trades(spark, data_dir), ts_micros("ts"), market.MINUTE)


def report_lines(report: DataFrame) -> DataFrame:
    """Tab-separated text of each report row."""
    line = F.concat(
        timestamp_text(F.col("first_ts")),
        F.lit("-"),
        timestamp_text(F.col("last_ts")),
        F.lit("\t"),
        joined_double_text([F.col("max_price"), F.col("min_price")], "\t"),
        F.lit("\t"),
        plain_text(F.col("max_volume")),
        F.lit("\t"),
        plain_text(F.col("min_volume")),
        F.lit("\t"),
        joined_double_text([F.col("price_change"), F.col("volume_change")], "\t"),
    )
    return report.select("stock", "window_start", line.alias("line"))


def stock_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each one-minute report row rendered as the report text line."""
    return report_lines(stock_minute_report(spark, data_dir))


def alert_text(alerts: DataFrame) -> DataFrame:
    """The alert sentence of each large-move alert."""
    line = F.concat(
        F.lit("Large Change Detected of "),
        joined_double_text([F.col("change")], ""),
        F.lit(" ("),
        joined_double_text([F.col("previous_max"), F.col("current_max")], " - "),
        F.lit(") at "),
        timestamp_text(F.col("ts")),
    )
    return alerts.select("stock", "window_start", line.alias("line"))


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each large-move alert rendered as its sentence."""
    return alert_text(large_move_alerts(spark, data_dir))


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arriving copy of every distinct trade."""
    return market.dedupe(trades(spark, data_dir))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and day: open, high, low, close, volume and volume-weighted price of distinct priced trades.

    Late trades count. ``close_change`` is the percent change against the stock's previous day with a trade.
    """
    priced = dedupe_trades(spark, data_dir).where("price > 0")
    order = F.struct("ts", "seq")
    value = F.sum(F.col("price") * F.col("volume"))
    bars = priced.groupBy("stock", F.to_date("ts").alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.try_divide(value, F.sum("volume")).alias("vwap"),
    )
    before = F.lag("close").over(Window.partitionBy("stock").orderBy("day"))
    change = (F.col("close") - before) / before * 100
    return bars.withColumn("close_change", F.coalesce(change, F.lit(0.0)))


def price_spikes(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Lone bad prices: trades more than ``threshold`` percent above or below both neighbouring trades of their stock.

    Re-sent trades count once, late ones too, and trades without a finite price above 0 not at all.
    """
    priced = dedupe_trades(spark, data_dir).where("price > 0 AND price < double('infinity')").select("seq", "stock", "ts", "price")
    beside = with_neighbours(priced, "stock", "price", previous="previous_price", following="next_price")
    price, before, after = (F.col(c) for c in ("price", "previous_price", "next_price"))
    far = [F.abs(price - other) / other * 100 > threshold for other in (before, after)]
    return beside.where(((price > before) == (price > after)) & far[0] & far[1])


def similar_stocks(spark: SparkSession, data_dir: str, peers: int = 5, min_days: int = 10) -> DataFrame:
    """For every stock the ``peers`` others whose daily price changes correlate most with its own.

    A pair needs ``min_days`` days on which both changed against an earlier day. All pairs are compared, block by block, so the work grows
    with days times the square of the stocks, and the memory of a task doesn't.
    """
    bars = daily_price_bars(spark, data_dir).select("stock", "day", F.col("close_change").alias("change"))
    later = bars.withColumn("first", F.min("day").over(Window.partitionBy("stock"))).where("day > first AND abs(change) < double('infinity')")
    return most_correlated(later.select("stock", "day", "change"), "stock", peers, min_days)


def watermark_delay_report(
    spark: SparkSession, data_dir: str, delays: tuple[int, ...] = (0, 60, 300, 600, 900)
) -> DataFrame:
    """Per watermark delay (seconds) and day: trades the minute report would lose, and the stock-minutes damaged or lost by it.

    How far the watermark is ahead of each trade is found once and compared with all delays.
    """
    delays = tuple(dict.fromkeys(delays))
    ahead = watermark_lead(trades(spark, data_dir).select("seq", "stock", "ts"), ts_micros("ts"), market.MINUTE)
    minute = window_end_micros(ts_micros("ts"), market.MINUTE).alias("minute")
    late = [F.count_if(F.col("lead") >= delay * 1_000_000).alias(f"late_{delay}") for delay in delays]
    minutes = ahead.groupBy("stock", minute, F.to_date("ts").alias("day")).agg(F.count("*").alias("trades"), *late)
    each = [F.struct(F.lit(d).cast("int").alias("delay_seconds"), F.col(f"late_{d}").alias("late")) for d in delays]
    return minutes.select("day", "trades", F.inline(F.array(*each))).groupBy("delay_seconds", "day").agg(
        F.sum("trades").alias("trades"),
        F.sum("late").alias("late_trades"),
        F.count_if(F.col("late") > 0).alias("damaged_windows"),
        F.count_if(F.col("late") == F.col("trades")).alias("lost_windows"),
    )


def late_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock-minutes whose price or volume range changes once late trades count, with old and new figures."""
    marked = mark_late(trades(spark, data_dir).select("seq", "stock", "ts", "price", "volume"), ts_micros("ts"), market.MINUTE)
    start = F.timestamp_micros(window_end_micros(ts_micros("ts"), market.MINUTE) - market.MINUTE)
    figures = [(f"{name}_{of}", pick, of) for of in ("price", "volume") for name, pick in (("max", F.max), ("min", F.min))]
    reported = [pick(F.when(~F.col("late"), F.col(of))).alias(f"reported_{name}") for name, pick, of in figures]
    corrected = [pick(of).alias(f"corrected_{name}") for name, pick, of in figures]
    ranges = marked.groupBy("stock", start.alias("window_start")).agg(
        F.count_if("late").alias("late_trades"), *reported, *corrected
    )
    same = F.lit(True)
    for name, _, _ in figures:
        same &= F.col(f"reported_{name}").eqNullSafe(F.col(f"corrected_{name}"))
    return ranges.where((F.col("late_trades") > 0) & ~same)


def stock_running_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trade count and traded volume per stock after every trade."""
    t = trades(spark, data_dir).select("seq", "stock", "volume")
    out = running_count_and_sum(t, "stock", "volume", count_name="running_trades", sum_name="running_volume")
    return out.select("seq", "stock", "running_trades", "running_volume")


def stock_running_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest price so far per stock after every trade and the earliest trade at it."""
    t = trades(spark, data_dir).select("seq", "stock", "price")
    return running_peak(t, "stock", "price").select("seq", "stock", "peak_price", "peak_seq")


def _volume_aggs():
    return [F.count(F.lit(1)).alias("trades"), F.sum("volume").cast("bigint").alias("volume")]


def trade_volume_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and volume per stock in one-hour windows."""
    return windowed_totals(trades(spark, data_dir), ["stock"], "ts", "1 hour", aggs=_volume_aggs())


def trade_volume_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and volume per stock in two-hour windows sliding by one hour."""
    totals = {"trades": F.count(F.lit(1)), "volume": F.sum("volume")}
    return sliding_totals(trades(spark, data_dir), ["stock"], "ts", "2 hours", "1 hour", totals)


def market_volume_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and volume of all stocks together in one-hour windows."""
    return windowed_totals(trades(spark, data_dir), [], "ts", "1 hour", aggs=_volume_aggs())


def trade_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock, bursts of trading closed by 30 minutes without a trade."""
    t = trades(spark, data_dir).select("stock", "ts", "volume")
    out = session_totals(t, ["stock"], "ts", THIRTY_MINUTES, "volume", "trades", "volume")
    return out.select("stock", "session_start", "session_end", "trades", "volume")


def trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of price per stock and UTC day."""
    t = trades(spark, data_dir).select("stock", F.to_date("ts").alias("day"), "price")
    return quantiles(t, ["stock", "day"], "price", {"p50": 0.5, "p95": 0.95})


# Plain SQL (DuckDB dialect) stating what the trade jobs return, written the
# plain way: one unpartitioned ordered window for the late rule, no bucketing.
# Views carry the table names. Used by the tests to check the jobs above.

_KEPT_TRADES = """
WITH marked AS (
  SELECT *, epoch_us(ts) AS t_us,
         max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM {source}
), kept AS (
  SELECT * FROM marked
  WHERE prior_max IS NULL OR t_us - (t_us % {w}) + {w} > prior_max
)
"""

REPORT_BODY = """
, grouped AS (
  SELECT stock, t_us - (t_us % {w}) AS ws,
         arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts,
         max(price) AS max_price, min(price) AS min_price,
         max(volume) AS max_volume, min(volume) AS min_volume
  FROM kept GROUP BY ALL
), lagged AS (
  SELECT *, lag(max_price) OVER s AS pp, lag(max_volume) OVER s AS pv, row_number() OVER s AS rn
  FROM grouped WINDOW s AS (PARTITION BY stock ORDER BY ws)
)
SELECT stock,
       make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + {w}) AT TIME ZONE 'UTC' AS window_end,
       first_ts, last_ts, max_price, min_price, max_volume, min_volume,
       CASE WHEN rn = 1 THEN 0.0 WHEN pp IS NULL OR max_price IS NULL OR pp = 0 THEN NULL
            ELSE (max_price - pp) / pp * 100 END AS price_change,
       CASE WHEN rn = 1 THEN 0.0 WHEN pv IS NULL OR max_volume IS NULL OR pv = 0 THEN NULL
            ELSE (max_volume::DOUBLE - pv) / pv * 100 END AS volume_change
FROM lagged
"""

STOCK_MINUTE_REPORT_SQL = _KEPT_TRADES.format(source="trades", w=60_000_000) + REPORT_BODY.format(w=60_000_000)

STOCK_HOURLY_STATS_SQL = (
    "WITH kept AS (SELECT *, epoch_us(ts) AS t_us FROM trades)" + REPORT_BODY.format(w=3_600_000_000)
)

LATE_TRADES_SQL = """
WITH marked AS (
  SELECT *, epoch_us(ts) AS t_us,
         max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM trades
)
SELECT seq, stock, ts, price, volume, arrival_ts FROM marked
WHERE prior_max IS NOT NULL AND t_us - (t_us % 60000000) + 60000000 <= prior_max
"""

LARGE_MOVE_ALERTS_SQL = _KEPT_TRADES.format(source="trades", w=300_000_000) + """
, peaks AS (
  SELECT stock, t_us - (t_us % 300000000) AS ws, max(price) AS current_max
  FROM kept WHERE price > 0 GROUP BY ALL
), firsts AS (
  SELECT p.stock, p.ws, p.current_max, min(k.seq) AS first_seq
  FROM peaks p JOIN kept k ON k.stock = p.stock AND k.t_us - (k.t_us % 300000000) = p.ws AND k.price = p.current_max
  GROUP BY ALL
), lagged AS (
  SELECT f.*, lag(current_max) OVER (PARTITION BY stock ORDER BY ws) AS previous_max FROM firsts f
)
SELECT l.stock, make_timestamp(l.ws) AT TIME ZONE 'UTC' AS window_start, k.ts,
       (l.current_max - l.previous_max) / l.previous_max * 100 AS change, l.previous_max, l.current_max
FROM lagged l JOIN kept k ON k.seq = l.first_seq
WHERE l.previous_max IS NOT NULL AND abs((l.current_max - l.previous_max) / l.previous_max * 100) > 5
"""

LARGE_MOVE_ALERTS_PER_TRADE_SQL = _KEPT_TRADES.format(source="trades", w=300_000_000) + """
, win AS (
  SELECT *, t_us - (t_us % 300000000) AS ws FROM kept
), wmax AS (
  SELECT stock, ws, max(price) FILTER (WHERE price > 0) AS m FROM win GROUP BY ALL
), prev AS (
  SELECT stock, ws, coalesce(last(m IGNORE NULLS) OVER (PARTITION BY stock ORDER BY ws
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev FROM wmax
), run AS (
  SELECT w.*, p.prev,
         max(CASE WHEN price > 0 THEN price END) OVER r AS cur_raw
  FROM win w JOIN prev p USING (stock, ws)
  WINDOW r AS (PARTITION BY w.stock, w.ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), withts AS (
  SELECT r.*, coalesce(cur_raw, 0) AS cur,
         (SELECT min(x.seq) FROM win x WHERE x.stock = r.stock AND x.ws = r.ws AND x.seq <= r.seq AND x.price = r.cur_raw) AS cur_seq
  FROM run r
)
SELECT w.seq, w.stock, (SELECT ts FROM win z WHERE z.seq = w.cur_seq) AS ts,
       (w.cur - w.prev) / w.prev * 100 AS change, w.prev AS previous_max, w.cur AS current_max
FROM withts w
WHERE w.prev <> 0 AND abs((w.cur - w.prev) / w.prev * 100) > 5
"""

DEDUPE_TRADES_SQL = """
SELECT seq, stock, ts, price, volume, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY stock, ts, price, volume ORDER BY seq) AS rn FROM trades
) WHERE rn = 1
"""

DAILY_PRICE_BARS_SQL = f"""
WITH kept AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({DEDUPE_TRADES_SQL}) WHERE price > 0),
bars AS (
  SELECT stock, day, first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(price * volume) / nullif(sum(volume), 0) AS vwap
  FROM kept GROUP BY ALL
)
SELECT *, coalesce((close - lag(close) OVER w) / lag(close) OVER w * 100, 0.0) AS close_change
FROM bars WINDOW w AS (PARTITION BY stock ORDER BY day)
"""

PRICE_SPIKES_SQL = f"""
WITH beside AS (
  SELECT seq, stock, ts, price, lag(price) OVER w AS previous_price, lead(price) OVER w AS next_price
  FROM ({DEDUPE_TRADES_SQL}) WHERE price > 0 AND isfinite(price) WINDOW w AS (PARTITION BY stock ORDER BY ts, seq)
)
SELECT * FROM beside
WHERE (price > greatest(previous_price, next_price) OR price < least(previous_price, next_price))
  AND previous_price IS NOT NULL AND next_price IS NOT NULL
  AND abs(price - previous_price) / previous_price * 100 > 5 AND abs(price - next_price) / next_price * 100 > 5
"""

SIMILAR_STOCKS_SQL = f"""
WITH changes AS (
  SELECT stock, day, close_change AS change
  FROM (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY day) AS n FROM ({DAILY_PRICE_BARS_SQL}))
  WHERE n > 1 AND isfinite(close_change)
), pairs AS (
  SELECT a.stock, b.stock AS peer, corr(a.change, b.change) AS correlation, count(*) AS days
  FROM changes a JOIN changes b ON a.day = b.day AND a.stock != b.stock GROUP BY ALL
  HAVING count(*) >= 10 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT stock, row_number() OVER (PARTITION BY stock ORDER BY round(correlation, 12) DESC, peer) AS rank, peer, correlation, days
FROM pairs QUALIFY rank <= 5
"""

WATERMARK_DELAY_REPORT_SQL = """
WITH judged AS (
  SELECT stock, epoch_us(ts) // 60000000 AS minute, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM trades
), minutes AS (
  SELECT delay, day, stock, minute, count(*) AS trades,
         count(*) FILTER ((minute + 1) * 60000000 <= newest - delay * 1000000) AS late
  FROM judged, (SELECT unnest([0, 60, 300, 600, 900]) AS delay) GROUP BY ALL
)
SELECT delay AS delay_seconds, day, sum(trades) AS trades, sum(late) AS late_trades,
       count(*) FILTER (late > 0) AS damaged_windows, count(*) FILTER (late = trades) AS lost_windows
FROM minutes GROUP BY ALL
"""

LATE_TRADE_CORRECTIONS_SQL = f"""
WITH late AS (SELECT DISTINCT seq FROM ({LATE_TRADES_SQL})),
marked AS (
  SELECT stock, price, volume, epoch_us(ts) - epoch_us(ts) % 60000000 AS ws, seq IN (SELECT seq FROM late) AS late FROM trades
), ranges AS (
  SELECT stock, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, count(*) FILTER (late) AS late_trades,
         max(price) FILTER (NOT late) AS reported_max_price, min(price) FILTER (NOT late) AS reported_min_price,
         max(volume) FILTER (NOT late) AS reported_max_volume, min(volume) FILTER (NOT late) AS reported_min_volume,
         max(price) AS corrected_max_price, min(price) AS corrected_min_price, max(volume) AS corrected_max_volume, min(volume) AS corrected_min_volume
  FROM marked GROUP BY ALL
)
SELECT * FROM ranges WHERE late_trades > 0 AND (
  reported_max_price IS DISTINCT FROM corrected_max_price OR reported_min_price IS DISTINCT FROM corrected_min_price
  OR reported_max_volume IS DISTINCT FROM corrected_max_volume OR reported_min_volume IS DISTINCT FROM corrected_min_volume
)
"""

STOCK_RUNNING_VOLUME_SQL = """
SELECT seq, stock,
       count(*) OVER r AS running_trades,
       coalesce(sum(volume) OVER r, 0) AS running_volume
FROM trades
WINDOW r AS (PARTITION BY stock ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STOCK_RUNNING_PEAK_SQL = """
WITH r AS (
  SELECT seq, stock, price,
         max(price) OVER (PARTITION BY stock ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_price
  FROM trades
)
SELECT r.seq, r.stock, r.peak_price,
       (SELECT min(t.seq) FROM trades t WHERE t.stock = r.stock AND t.seq <= r.seq AND t.price = r.peak_price) AS peak_seq
FROM r
"""

_VOLUME_WINDOWS = """
SELECT {keys} make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + {size}) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS trades, sum(volume) AS volume
FROM (
  SELECT *, epoch_us(ts) - (epoch_us(ts) % {slide}) - o * {slide} AS ws
  FROM trades, range(0, {n}) AS r(o)
)
GROUP BY ALL
"""

TRADE_VOLUME_TUMBLING_SQL = _VOLUME_WINDOWS.format(keys="stock,", size=3_600_000_000, slide=3_600_000_000, n=1)
TRADE_VOLUME_SLIDING_SQL = _VOLUME_WINDOWS.format(keys="stock,", size=7_200_000_000, slide=3_600_000_000, n=2)
MARKET_VOLUME_TUMBLING_SQL = _VOLUME_WINDOWS.format(keys="", size=3_600_000_000, slide=3_600_000_000, n=1)

TRADE_SESSIONS_SQL = """
WITH o AS (
  SELECT seq, stock, ts, volume,
         CASE WHEN lag(ts) OVER (PARTITION BY stock ORDER BY ts, seq) IS NULL
                OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY stock ORDER BY ts, seq)) > 1800000000
              THEN 1 ELSE 0 END AS starts
  FROM trades
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY stock ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o
)
SELECT stock, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS trades, sum(volume) AS volume
FROM s GROUP BY stock, sid
"""

STOCK_MINUTE_REPORT_AS_WRITTEN_SQL = _KEPT_TRADES.format(
    source="(SELECT * FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL)", w=60_000_000
) + """
, grouped AS (
  SELECT stock, t_us - (t_us % 60000000) AS ws,
         arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts,
         greatest(max(price), 2.2250738585072014e-308) AS max_price, min(price) AS min_price,
         max(volume) AS max_volume, min(volume) AS min_volume
  FROM kept GROUP BY ALL
), lagged AS (
  SELECT *, lag(max_price) OVER s AS pp, lag(max_volume) OVER s AS pv, row_number() OVER s AS rn
  FROM grouped WINDOW s AS (PARTITION BY stock ORDER BY ws)
)
SELECT stock, first_ts, last_ts, max_price, min_price, max_volume, min_volume,
       CASE WHEN rn = 1 THEN 0.0
            WHEN pp = 0 THEN CASE WHEN max_price - pp > 0 THEN 'Infinity'::DOUBLE
                                  WHEN max_price - pp < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
            ELSE (max_price - pp) / pp * 100 END AS price_change,
       CASE WHEN rn = 1 THEN 0.0
            WHEN pv = 0 THEN CASE WHEN max_volume - pv > 0 THEN 'Infinity'::DOUBLE
                                  WHEN max_volume - pv < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
            ELSE (max_volume::DOUBLE - pv) / pv * 100 END AS volume_change
FROM lagged
"""
