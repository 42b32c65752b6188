"""Random inputs against plain row-by-row models of the order-sensitive operators."""


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.counts import count_batches
from tidemark.operators.joins import exclude_ordered
from tidemark.operators.lateness import mark_late
from tidemark.operators.running import running_extremes

rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),  # gap to the previous seq
        st.sampled_from(["a", "b", None]),  # key, NULL included
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),  # value, ties likely
        st.integers(min_value=0, max_value=600),  # event time in seconds
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, raw):
    seq, rows = 0, []
    for gap, key, value, sec in raw:
        seq += gap
        rows.append((seq, key, value, sec))
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, value INT, sec BIGINT")
    return rows, df


def _model_running(rows):
    state, out = {}, {}
    for seq, key, value, _ in rows:
        s = state.setdefault(key, {"sum": None, "min": None, "max": None})
        if value is not None:
            s["sum"] = value if s["sum"] is None else s["sum"] + value
            if s["min"] is None or value < s["min"][0]:
                s["min"] = (value, seq)
            if s["max"] is None or value > s["max"][0]:
                s["max"] = (value, seq)
        out[seq] = (key, s["sum"], s["min"] and s["min"][0], s["min"] and s["min"][1], s["max"] and s["max"][1])
    return out


def _model_late(rows, window):
    late, top = set(), None
    for seq, _, _, sec in rows:
        end = sec - sec % window + window
        if top is not None and end <= top:
            late.add(seq)
        top = sec if top is None else max(top, sec)
    return late


def _model_batches(rows, size):
    held, done, out = {}, {}, set()
    for seq, key, value, _ in rows:
        if value is None:
            continue
        held.setdefault(key, []).append(value)
        if len(held[key]) == size:
            done[key] = done.get(key, 0) + 1
            out.add((key, done[key], sum(held[key])))
            held[key] = []
    return out


@settings(max_examples=6, deadline=None)
@given(raw=rows_strategy, width=st.integers(min_value=1, max_value=6))
def test_operators_match_row_models(spark, raw, width):
    rows, df = _frame(spark, raw)
    got = {
        r.seq: (r.key, r.running_sum, r.running_min, r.min_by_seq, r.max_by_seq)
        for r in running_extremes(df, "key", "value", bucket_width=width).collect()
    }
    assert got == _model_running(rows)

    marked = mark_late(df, F.col("sec") * 1_000_000, 60_000_000, bucket_width=width)
    assert {r.seq for r in marked.where("late").collect()} == _model_late(rows, 60)

    batches = count_batches(df, "key", "value", size=3, bucket_width=width)
    assert {(r.key, r.batch, r.total) for r in batches.collect()} == _model_batches(rows, 3)


@settings(max_examples=6, deadline=None)
@given(
    staff=st.lists(st.tuples(st.integers(0, 200), st.sampled_from(["x", "y", "z"])), max_size=30, unique_by=lambda t: t[0]),
    resigned=st.lists(st.tuples(st.integers(201, 400), st.sampled_from(["x", "y", "q"])), max_size=5, unique_by=lambda t: t[0]),
    shift=st.integers(0, 400),
)
def test_ordered_exclusion_matches_model(spark, staff, resigned, shift):
    resigned = [((s + shift) % 401 + 1000 if (s + shift) % 2 else (s + shift) % 401, i) for s, i in resigned]
    seen = {s for s, _ in staff}
    resigned = [(s, i) for s, i in resigned if s not in seen]
    a = spark.createDataFrame(staff, "seq BIGINT, id STRING")
    b = spark.createDataFrame(resigned, "seq BIGINT, id STRING")
    first = {}
    for s, i in resigned:
        first[i] = min(first.get(i, s), s)
    want = {s for s, i in staff if i not in first or s < first[i]}
    assert {r.seq for r in exclude_ordered(a, b).collect()} == want
