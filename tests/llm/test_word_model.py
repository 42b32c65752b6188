"""The word model: packed pairs, buckets, and what it keeps on disk."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import word_model
from tidemark.session import checkpoint_root


def texts(spark, n: int, length: int, kinds: int):
    chance = random.Random(5)
    rows = [(i, " ".join(f"w{int(kinds * chance.random() ** 2)}" for _ in range(length))) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)


def test_packed_pairs_come_back_from_their_buckets():
    chance = np.random.default_rng(3)
    words = np.concatenate([chance.integers(0, word_model.COMMON, 4000), chance.integers(-(1 << 63), 0, 900), [word_model.END]])
    before, word, mark = chance.choice(words, 20_000), chance.choice(words, 20_000), np.arange(20_000, dtype=np.uint32)
    found, size, buckets_of = [], 0, {}
    for bucket, *packed in word_model.pack_pairs(before, word, mark, 7):
        size += sum(len(zlib.compress(part)) for part in packed if part)
        one, two, marks = word_model.unpack_pairs(*packed)
        found += zip(marks.tolist(), one.tolist(), two.tolist())
        for rare in two[two < 0].tolist():
            buckets_of.setdefault(rare, set()).add(bucket)
    assert sorted(found) == list(zip(mark.tolist(), before.tolist(), word.tolist()))
    rare = np.array(list(buckets_of))
    assert [{int(b)} for b in word_model.bucket_of(rare, 7)] == list(buckets_of.values())
    assert size < 14 * len(mark)


@pytest.mark.parametrize("common", [word_model.COMMON, 300, 40])
def test_scores_do_not_depend_on_buckets(spark, monkeypatch, common):
    table = texts(spark, 60, 80, 900)
    scored = lambda: {r["doc_id"]: tuple(r) for r in word_model.score_texts(table, F.col("doc_id") < 50, common).collect()}
    in_one = scored()
    monkeypatch.setattr(word_model, "BUCKET_TOKENS", 500)
    in_many = scored()
    assert len(in_many) == 60
    for i, row in in_many.items():
        assert row == pytest.approx(in_one[i], rel=1e-7)


def test_no_table_of_all_pairs_stays_on_disk(spark):
    tokens, kept = 300 * 200, lambda: {p: p.stat().st_size for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet")}
    table, before = texts(spark, 300, 200, 6000), kept()
    assert word_model.score_texts(table, F.lit(True)).count() == 300
    assert sum(size for path, size in kept().items() if path not in before) < 3 * tokens
