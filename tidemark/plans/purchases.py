"""Purchase jobs: rolling aggregates per month, windows on arrival time, grouped SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import relational
from tidemark.operators.approx import distinct_estimate
from tidemark.operators.counts import count_trigger
from tidemark.operators.running import (
    running_average,
    running_extremes,
    running_extremes_of_constant,
    running_ratio_as_written,
)
from tidemark.operators.windows import session_totals, sliding_totals, windowed_totals
from tidemark.sources.tables import read_table

SECOND = 1_000_000
PURCHASES_VIEW = "purchases"


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def month_running_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every purchase: running sum, min, min-by and max-by of amount for its month."""
    p = purchases(spark, data_dir).select("seq", "month", "amount")
    return running_extremes(p, "month", "amount")


def month_running_aggregates_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy rolling aggregates, computed over the constant 1."""
    p = purchases(spark, data_dir).select("seq", "month")
    return running_extremes_of_constant(p, "month")


def month_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every purchase: running sum, count and mean of amount for its month."""
    p = purchases(spark, data_dir).select("seq", "month", "amount")
    return running_average(p, "month", "amount")


def month_running_average_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy running "average profit" ratio, kept for comparison."""
    p = purchases(spark, data_dir).select("seq", "month", "amount")
    return running_ratio_as_written(p, "month", "amount")


def monthly_profit_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per month for Category5 as SQL text over a registered view, ascending."""
    purchases(spark, data_dir).createOrReplaceTempView(PURCHASES_VIEW)
    return relational.monthly_profit_sql(spark, PURCHASES_VIEW)


def monthly_profit_fluent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same query in the DataFrame API, total column named ``sum``."""
    return relational.monthly_profit_fluent(purchases(spark, data_dir))


def category_month_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit and purchase count per category and month."""
    return relational.group_totals(purchases(spark, data_dir), ["category", "month"], "amount")


def purchase_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit and purchase count per purchase date."""
    return relational.group_totals(purchases(spark, data_dir), ["date"], "amount")


def _totals():
    return [
        F.sum("amount").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("purchases"),
        (F.sum("amount") / F.count(F.lit(1))).cast("double").alias("mean"),
    ]


def _with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases(spark, data_dir).where(F.col("amount").isNotNull()).select("seq", "month", "amount", "arrival_ts")


def month_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: sum, count and mean of amount in two-second arrival windows."""
    return windowed_totals(_with_amount(spark, data_dir), ["month"], "arrival_ts", "2 seconds", aggs=_totals())


def month_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: sum, count and mean in two-second arrival windows sliding by one second."""
    totals = {"total": F.sum("amount"), "purchases": F.count(F.lit(1))}
    out = sliding_totals(_with_amount(spark, data_dir), ["month"], "arrival_ts", "2 seconds", "1 second", totals)
    return out.withColumn("mean", F.col("total") / F.col("purchases"))


def month_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: sum, count and mean in arrival sessions closed by a one-second gap."""
    out = session_totals(_with_amount(spark, data_dir), ["month"], "arrival_ts", SECOND, "amount", "purchases")
    return out.withColumn("mean", F.col("total") / F.col("purchases"))


def month_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, on every fifth purchase: the total since the start and its mean."""
    fired = count_trigger(_with_amount(spark, data_dir), "month", "amount", every=5)
    return fired.withColumn("mean", F.col("total").cast("double") / F.col("rows"))


def month_tumbling_triples_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy keyed window output: per month and two-second window, sum and the reducer's third field."""
    third = F.when(F.count(F.lit(1)) == 1, F.lit(0).cast("bigint")).otherwise(
        F.max_by("amount", "seq").cast("bigint") + 1
    )
    return windowed_totals(
        _with_amount(spark, data_dir),
        ["month"],
        "arrival_ts",
        "2 seconds",
        aggs=[F.sum("amount").cast("bigint").alias("total"), third.alias("third")],
    )


def monthly_best_sellers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products of each calendar month by total profit; products tied at the last place all appear."""
    month = F.trunc("date", "month").alias("month_start")
    totals = purchases(spark, data_dir).groupBy(month, "product").agg(F.sum("amount").alias("total"), F.count("*").alias("purchases"))
    ranked = totals.where("total IS NOT NULL").withColumn(
        "rank", F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("total")))
    )
    return ranked.where(F.col("rank") <= top).select("month_start", "rank", "product", "total", "purchases")


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per month."""
    return distinct_estimate(purchases(spark, data_dir), ["month"], "product", "products_estimate")


# Plain SQL (DuckDB dialect) stating what the purchase jobs return, written the
# plain way with ordered windows per month. Used by the tests.

MONTH_RUNNING_AGGREGATES_SQL = """
WITH r AS (
  SELECT seq, month, amount,
         sum(amount) OVER w AS running_sum, min(amount) OVER w AS running_min, max(amount) OVER w AS running_max
  FROM purchases
  WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.seq, r.month, r.running_sum, r.running_min,
       (SELECT min(p.seq) FROM purchases p WHERE p.month = r.month AND p.seq <= r.seq AND p.amount = r.running_min) AS min_by_seq,
       (SELECT min(p.seq) FROM purchases p WHERE p.month = r.month AND p.seq <= r.seq AND p.amount = r.running_max) AS max_by_seq
FROM r
"""

MONTHLY_BEST_SELLERS_SQL = """
WITH totals AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, product, sum(amount) AS total, count(*) AS purchases
  FROM purchases GROUP BY ALL HAVING count(amount) > 0
)
SELECT month_start, 1 + (SELECT count(*) FROM totals o WHERE o.month_start = t.month_start AND o.total > t.total) AS rank,
       product, total, purchases
FROM totals t WHERE rank <= 10
"""

MONTH_RUNNING_AGGREGATES_AS_WRITTEN_SQL = """
SELECT seq, month,
       count(*) OVER (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count,
       1 AS running_min,
       min(seq) OVER (PARTITION BY month) AS min_by_seq,
       min(seq) OVER (PARTITION BY month) AS max_by_seq
FROM purchases
"""

MONTH_RUNNING_AVERAGE_SQL = """
SELECT seq, month, sum(amount) OVER w AS running_sum, count(amount) OVER w AS running_count,
       sum(amount) OVER w / nullif(count(amount) OVER w, 0) AS running_mean
FROM purchases
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MONTH_RUNNING_AVERAGE_AS_WRITTEN_SQL = """
WITH r AS (
  SELECT seq, month, amount,
         row_number() OVER w AS n, sum(amount) OVER w AS running_sum
  FROM purchases WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, month, running_sum,
       CASE WHEN n = 1 THEN 0 ELSE amount::BIGINT + 1 END AS third,
       CASE WHEN n = 1 THEN CASE WHEN running_sum > 0 THEN 'Infinity'::DOUBLE
                                 WHEN running_sum < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
            WHEN amount::BIGINT + 1 = 0 THEN CASE WHEN running_sum > 0 THEN 'Infinity'::DOUBLE
                                 WHEN running_sum < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
            ELSE running_sum * 0.1::DOUBLE / (amount::BIGINT + 1) END AS ratio
FROM r
"""

MONTHLY_PROFIT_SQL_ORACLE = """
SELECT month, sum(amount) AS sum1 FROM purchases WHERE category = 'Category5' GROUP BY month ORDER BY sum1
"""

MONTHLY_PROFIT_FLUENT_SQL = """
SELECT month, sum(amount) AS sum FROM purchases WHERE category = 'Category5' GROUP BY month ORDER BY sum
"""

CATEGORY_MONTH_PROFIT_SQL = """
SELECT category, month, sum(amount) AS total, count(*) AS purchases FROM purchases GROUP BY ALL
"""

PURCHASE_DAILY_TOTALS_SQL = """
SELECT date, sum(amount) AS total, count(*) AS purchases FROM purchases GROUP BY ALL
"""

_ARRIVAL_WINDOWS = """
SELECT month, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 2000000) AT TIME ZONE 'UTC' AS window_end,
       {aggs}
FROM (
  SELECT *, epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 1000000) - o * 1000000 AS ws
  FROM purchases, range(0, {n}) AS r(o)
  WHERE amount IS NOT NULL
)
WHERE epoch_us(arrival_ts) < ws + 2000000 AND ws % {slide} = 0
GROUP BY ALL
"""

_TOTALS = "sum(amount) AS total, count(*) AS purchases, sum(amount) / count(*) AS mean"

MONTH_TUMBLING_TOTALS_SQL = _ARRIVAL_WINDOWS.format(aggs=_TOTALS, n=2, slide=2000000)
MONTH_SLIDING_TOTALS_SQL = _ARRIVAL_WINDOWS.format(aggs=_TOTALS, n=2, slide=1000000)
MONTH_TUMBLING_TRIPLES_AS_WRITTEN_SQL = _ARRIVAL_WINDOWS.format(
    aggs="sum(amount) AS total, CASE WHEN count(*) = 1 THEN 0 ELSE arg_max(amount, seq)::BIGINT + 1 END AS third",
    n=2,
    slide=2000000,
)

MONTH_SESSION_TOTALS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(arrival_ts) OVER w IS NULL
                   OR epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) > 1000000 THEN 1 ELSE 0 END AS starts
  FROM purchases WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY month ORDER BY arrival_ts, seq)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY month ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT month, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 1 SECOND AS session_end,
       sum(amount) AS total, count(*) AS purchases, sum(amount) / count(*) AS mean
FROM s GROUP BY month, sid
"""

MONTH_COUNT_TRIGGER_SQL = """
SELECT month, n AS rows, total, total / n AS mean FROM (
  SELECT month, row_number() OVER w AS n, sum(amount) OVER w AS total
  FROM purchases WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE n % 5 = 0
"""
