"""Properties of the bucketed running sum (Hypothesis)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tillflow.operators.running import running_sum

rows = st.lists(
    st.tuples(st.integers(0, 60), st.sampled_from(["a", "b", "Sum", "ü"]), st.integers(-50, 50)),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows, st.one_of(st.integers(1, 25), st.lists(st.integers(0, 60), unique=True).map(sorted)), st.booleans())
def test_bucketed_running_sum_equals_plain_fold(spark, data, buckets, with_copies):
    # Made-up keyed rows; a seq identifies a row, repeated seqs are copies.
    first = {}
    for seq, key, v in data:
        first.setdefault(seq, (key, v))
    table = [(s, k, v) for s, (k, v) in first.items()]
    stored = table + (table[: len(table) // 2] if with_copies else [])
    df = spark.createDataFrame(stored, "seq BIGINT, key STRING, v BIGINT")
    got = {r.seq: (r.total, r.n) for r in running_sum(
        df, "key", "v", ["seq"], buckets=buckets, dedup=["seq"], count="n").collect()}
    totals, counts, exp = {}, {}, {}
    for seq, key, v in sorted(table):
        totals[key] = totals.get(key, 0) + v
        counts[key] = counts.get(key, 0) + 1
        exp[seq] = (totals[key], counts[key])
    assert got == exp
