"""A key holding a third of all rows is spread over many tasks by the ordered scan."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators.scan import Running, ordered_scan


def _skewed(spark, n=60_000):
    # Made-up keyed rows for the test: key 0 holds every third row, the rest spread over 500 keys.
    return spark.range(1, n + 1).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 500 + 1).alias("key"),
        (F.col("id") * 7 % 101 - 50).alias("value"),
    )


def test_hot_key_is_split_and_exact(spark):
    df = _skewed(spark)
    scanned = ordered_scan(
        df,
        ["key"],
        "seq",
        [Running("running_sum", "sum", F.col("value")), Running("rn", "count", F.lit(1))],
        bucket_width=2048,
    )
    tasks = scanned.where("key = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.select("seq", "key", "value", F.sum("value").over(w).alias("running_sum"), F.count(F.lit(1)).over(w).alias("rn"))
    assert_same_rows(spark_rows(scanned), spark_rows(plain))
