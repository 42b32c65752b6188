"""Values that are easily changed on the way: line ends, blanks, large numbers, signs of zero."""

import pytest
from pyspark.sql import Row

from tidemark.__main__ import _params
from tidemark.operators.market import dedupe
from tidemark.sources.sinks import insert_into_csv_table, read_update_table, upsert_batch
from tidemark.streaming.jobs import JOBS


def test_csv_table_keeps_blanks_and_replaces_earlier_rows(spark, tmp_path):
    rows = spark.createDataFrame([(" June", 1), ("June", 2), ("June ", 3)], "month STRING, total BIGINT")
    for _ in range(2):
        insert_into_csv_table(spark, rows, "months", "month STRING, total BIGINT", str(tmp_path / "t"))
    assert sorted(map(tuple, spark.table("months").collect())) == [(" June", 1), ("June", 2), ("June ", 3)]


def test_update_table_gives_each_keys_latest_row(spark, tmp_path):
    for batch in range(3):
        upsert_batch(spark.createDataFrame([("a", batch), (f"b{batch}", None)], "word STRING, n INT"), batch, str(tmp_path))
    got = read_update_table(spark, str(tmp_path), ["word"]).collect()
    assert sorted(map(tuple, got), key=str) == [("a", 2), ("b0", None), ("b1", None), ("b2", None)]


def test_streamed_batches_are_exact_beyond_doubles(spark, tmp_path):
    large = 9007199254740993
    rows = [(i, 1, None if i == 1 else large if i == 0 else 0, 0, None) for i in range(4)]
    schema = "seq BIGINT, key BIGINT, value BIGINT, event_ms BIGINT, arrival_ts TIMESTAMP"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in"))
    JOBS["count_batches"](spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"), size=3)
    assert [r["total"] for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [large]


def test_first_copy_keeps_its_own_price(spark):
    rows = [Row(seq=1, stock="A", ts=None, price=-0.0, volume=1, arrival_ts=None)]
    schema = "seq BIGINT, stock STRING, ts TIMESTAMP, price DOUBLE, volume INT, arrival_ts TIMESTAMP"
    assert str(dedupe(spark.createDataFrame(rows, schema)).first()["price"]) == "-0.0"


def test_parameters_have_types_and_unknown_ones_are_refused(spark):
    assert _params(["a=false", "b=7.5", "c=7", "d=2 seconds"]) == {"a": False, "b": 7.5, "c": 7, "d": "2 seconds"}
    with pytest.raises(TypeError):
        JOBS["minute_report"](spark, "in", "out", "checkpoint", threshold=10)
