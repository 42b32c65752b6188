"""The command line runs batch jobs, strict loads and streams by name."""

from tests.conftest import assert_same_rows, data_root, spark_rows
from tidemark.__main__ import main
from tidemark.plans.numbers import count_batch_sum


def test_run_writes_declared_csv_table(spark, tmp_path):
    out = str(tmp_path / "profit")
    assert main(["run", "monthly_profit_fluent", "--data", f"{data_root()}/sf0.001", "--output", out]) == 0
    rows = spark.read.csv(out, schema="month STRING, sum BIGINT").collect()
    assert rows and all(r.month is not None for r in rows)


def test_load_quarantines_bad_lines(spark, tmp_path):
    out, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    args = ["load", "trades", "--data", f"{data_root()}/sf0.001", "--output", out, "--mode", "quarantine", "--quarantine", bad]
    assert main(args) == 0
    good = spark.read.parquet(out)
    assert good.count() > 0 and set(good.columns) == {"seq", "ts", "stock", "price", "volume"}


def test_stream_count_batches(spark, tmp_path):
    source = f"{data_root()}/sf0.001/number_pairs.parque[t]"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    args = ["stream", "count_batches", "--source", source, "--output", out, "--checkpoint", ck, "--param", "size=10"]
    assert main(args) == 0
    got = spark.read.parquet(out).select("key", "batch", "total")
    assert_same_rows(spark_rows(got), spark_rows(count_batch_sum(spark, f"{data_root()}/sf0.001")))
