"""Neighbours found span by span equal those of one window over the whole key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators.neighbours import with_neighbours


@pytest.mark.parametrize("span_micros", [1, 7_000_000, 10**15])
def test_neighbours_across_spans(spark, span_micros):
    # One key has most rows, many of which share their time.
    rows = spark.range(400).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 9 < 7, 0).otherwise(F.col("id") % 5).alias("key"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(120)) - 60).alias("ts"), F.hash("id").alias("value"),
    )
    order = Window.partitionBy("key").orderBy("ts", "seq")
    want = rows.select("*", F.lag("value").over(order), F.lead("value").over(order))
    got = with_neighbours(rows, "key", "value", previous="before", following="after", span_micros=span_micros)
    assert_same_rows(spark_rows(got), spark_rows(want))
