"""Estimating jobs against exact brute-force answers computed by DuckDB."""

import math

import pytest

from tests.conftest import data_root, duck
from tidemark.plans import market, purchases, staff, text

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_are_within_rank_bounds(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    got = {(r.stock, r.day): (r.p50, r.p95) for r in market.trade_price_quantiles(spark, data_dir).collect()}
    groups = duck(data_dir).execute(
        "SELECT stock, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, list(price ORDER BY price) "
        "FROM trades WHERE price IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(groups)
    for stock, day, prices in groups:
        n, slack = len(prices), math.ceil(0.01 * len(prices))
        for value, p in zip(got[(stock, day)], (0.5, 0.95)):
            target = math.ceil(p * n)
            allowed = prices[max(target - slack, 1) - 1 : min(target + slack, n)]
            assert value in allowed, (stock, day, p, value)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_products_within_five_percent(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    got = {r.month: r.products_estimate for r in purchases.approx_distinct_products(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute("SELECT month, count(DISTINCT product) FROM purchases GROUP BY month").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_staff_within_five_percent(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    got = {r.department_id: r.staff_estimate for r in staff.approx_department_distinct_headcount(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(staff.DEPARTMENT_DISTINCT_HEADCOUNT_SQL).fetchall())
    assert set(got) == set(exact)
    for dep, n in exact.items():
        assert abs(got[dep] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_words(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    got = {r.word: r.estimate for r in text.approx_word_count(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(text.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    must = {w for w, c in exact.items() if c >= total / 1000}
    assert must <= set(got)
    for w, est in got.items():
        assert exact[w] >= total / 2000
        assert abs(est - exact[w]) <= 0.01 * exact[w]


def test_tokens_positions_match_word_counts(spark):
    data_dir = f"{data_root()}/sf0.01"
    toks = text.tokenize_lines(spark, data_dir)
    counts = {r.word: r["count"] for r in text.word_count(spark, data_dir).collect()}
    from_tokens = {r.word: r["count"] for r in toks.groupBy("word").count().collect()}
    assert from_tokens == counts
    gaps = toks.groupBy("doc_id").agg({"position": "max", "*": "count"}).where("`max(position)` != `count(1)`")
    assert gaps.count() == 0
