"""Keyed-number jobs: count batches, count triggers, routing, event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.counts import count_batches, count_trigger
from tidemark.operators.lateness import ms_micros
from tidemark.operators.market import late_rows
from tidemark.operators.windows import windowed_totals
from tidemark.sources.tables import read_table

TWO_SECONDS = 2_000_000
BATCH_SIZE = 10
TRIGGER_EVERY = 5


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_pairs")


def count_batch_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the sum of each complete batch of ten values in arrival order."""
    return count_batches(pairs(spark, data_dir), "key", "value", size=BATCH_SIZE)


def count_batch_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, each complete batch of ten values listed in order, with their sum."""
    return count_batches(pairs(spark, data_dir), "key", "value", size=BATCH_SIZE, members=True)


def count_batch_reduce(spark: SparkSession, data_dir: str, reducer=F.sum) -> DataFrame:
    """Per key, each complete batch of ten values folded by ``reducer`` (a sum by default)."""
    return count_batches(pairs(spark, data_dir), "key", "value", size=BATCH_SIZE, reducer=reducer)


def pairs_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, on every fifth value, the sum since the start."""
    return count_trigger(pairs(spark, data_dir), "key", "value", every=TRIGGER_EVERY)


def route_parity(df: DataFrame, value: str = "value") -> DataFrame:
    """Label each non-null value ``even`` or ``odd`` (the sign does not matter)."""
    label = F.when(F.col(value) % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return df.where(F.col(value).isNotNull()).select("seq", value, label.alias("label"))


def parity_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null number routed to the even or the odd output."""
    return route_parity(pairs(spark, data_dir))


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_tm_event_ts", F.timestamp_millis(F.col("event_ms")))


def _pair_aggs():
    return [F.count(F.lit(1)).alias("rows"), F.sum("value").cast("bigint").alias("total")]


def unkeyed_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and value sum over all keys in two-second event-time windows."""
    return windowed_totals(_event_time(pairs(spark, data_dir)), [], "_tm_event_ts", "2 seconds", aggs=_pair_aggs())


def pair_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and value sum per key in two-second event-time windows."""
    return windowed_totals(
        _event_time(pairs(spark, data_dir)), ["key"], "_tm_event_ts", "2 seconds", aggs=_pair_aggs()
    )


def pair_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running total, value count and last seq per key."""
    return pairs(spark, data_dir).groupBy("key").agg(
        F.sum("value").cast("bigint").alias("total"),
        F.count("value").alias("rows"),
        F.max("seq").alias("last_seq"),
    )


def late_number_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a zero-delay watermark over two-second event-time windows would drop."""
    return late_rows(pairs(spark, data_dir), ms_micros("event_ms"), TWO_SECONDS)


# Plain SQL (DuckDB dialect) stating what the keyed-number jobs return. Used by the tests.

_BATCHES = """
WITH n AS (
  SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM number_pairs WHERE value IS NOT NULL
), b AS (
  SELECT key, (rn - 1) // 10 + 1 AS batch, count(*) AS c, sum(value) AS total,
         string_agg(' ' || value::VARCHAR, '' ORDER BY seq) AS members
  FROM n GROUP BY ALL
)
"""

COUNT_BATCH_SUM_SQL = _BATCHES + "SELECT key, batch, total FROM b WHERE c = 10"
COUNT_BATCH_MEMBERS_SQL = _BATCHES + "SELECT key, batch, members, total FROM b WHERE c = 10"

PAIRS_COUNT_TRIGGER_SQL = """
SELECT key, rows, total FROM (
  SELECT key, row_number() OVER w AS rows, sum(value) OVER w AS total
  FROM number_pairs WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE rows % 5 = 0
"""

PARITY_ROUTING_SQL = """
SELECT seq, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS label
FROM number_pairs WHERE value IS NOT NULL
"""

UNKEYED_TUMBLING_SUM_SQL = """
SELECT make_timestamp(ws * 1000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((ws + 2000) * 1000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS rows, sum(value) AS total
FROM (SELECT *, event_ms - ((event_ms % 2000) + 2000) % 2000 AS ws FROM number_pairs)
GROUP BY ALL
"""

PAIR_TUMBLING_TOTALS_SQL = """
SELECT key, make_timestamp(ws * 1000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((ws + 2000) * 1000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS rows, sum(value) AS total
FROM (SELECT *, event_ms - ((event_ms % 2000) + 2000) % 2000 AS ws FROM number_pairs)
GROUP BY ALL
"""

PAIR_RUNNING_TOTALS_SQL = """
SELECT key, sum(value) AS total, count(value) AS rows, max(seq) AS last_seq FROM number_pairs GROUP BY key
"""

LATE_NUMBER_PAIRS_SQL = """
SELECT seq, key, value, event_ms, arrival_ts FROM (
  SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM number_pairs
) WHERE prior_max IS NOT NULL AND event_ms - ((event_ms % 2000) + 2000) % 2000 + 2000 <= prior_max
"""
