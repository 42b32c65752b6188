"""Written copies of derived tables."""

import time

from tidemark.session import DROP_SHUFFLES, materialize


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}


def test_a_copy_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLES)
    sums = spark.range(20_000).selectExpr("id % 5000 AS k", "id").groupBy("k").sum("id")
    copy = materialize(sums, "sums")
    end = time.time() + 20
    while shuffle_files(spark) - before and time.time() < end:  # they go in the background
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert copy.count() == 5000 and sums.count() == 5000
    assert spark.conf.get(DROP_SHUFFLES) == setting
