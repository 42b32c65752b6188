import datetime as dt

import numpy as np

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators import correlation


def test_all_pairs_count_whatever_the_blocks(spark, monkeypatch):
    # Made-up changes of 40 series over 30 days with gaps. s10 to s19 repeat s00 to s09, s38 never changes and s39 has few days.
    pick = np.random.default_rng(5)
    grid = pick.normal(size=(30, 40)).round(3)
    grid[pick.random(grid.shape) < 0.3] = np.nan
    grid[:, 10:20] = grid[:, :10]
    grid[:, 38], grid[9:, 39] = 0.1, np.nan
    rows = [(f"s{s:02}", dt.date(2026, 3, 1) + dt.timedelta(int(d)), float(grid[d, s])) for d, s in zip(*np.nonzero(~np.isnan(grid)))]
    want = []
    for s in range(40):
        peers = []
        for p in set(range(40)) - {s}:
            x, y = grid[~np.isnan(grid[:, s] + grid[:, p])][:, [s, p]].T
            if len(x) >= 10 and np.ptp(x) and np.ptp(y):
                peers.append((-round(np.corrcoef(x, y)[0, 1], 12), f"s{p:02}", len(x)))
        want += [(f"s{s:02}", n, peer, -close, days) for n, (close, peer, days) in enumerate(sorted(peers)[:5], 1)]
    values = spark.createDataFrame(rows, "stock STRING, day DATE, change DOUBLE")
    for block in (1000, 9):
        monkeypatch.setattr(correlation, "BLOCK", block)
        found = correlation.most_correlated(values, "stock", most=5, min_days=10)
        assert_same_rows(spark_rows(found), want)
