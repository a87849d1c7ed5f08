"""Top-k per measure and the single-winner pick against Python sorting on
generated tables with nulls, ties, repeated keys and one hot group."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from foodlens.operators.ranking import nulls_high, pick_greatest, top_k_per_measure

values = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))
tables = st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), values, values),
                  min_size=0, max_size=40)


@settings(max_examples=15, deadline=None)
@given(tables, st.integers(min_value=1, max_value=5), st.booleans())
def test_top_k_per_measure_matches_sorting(spark, rows, k, positive_only):
    data = [(i, key, a, b) for i, (key, a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, key string, a int, b int").repartition(3)
    got = sorted(tuple(r) for r in top_k_per_measure(
        df, ids=["id"], measures=["a", "b"], k=k, tie_break=[F.col("id")],
        positive_only=positive_only).select("measure", "rank", "id", "value").collect())
    want = []
    for m, pos in (("a", 2), ("b", 3)):
        ordered = sorted(data, key=lambda r: (r[pos] is None, -(r[pos] or 0), r[0]))
        for rank, r in enumerate(ordered[:k], start=1):
            v = r[pos]
            if v is not None and (not positive_only or v > 0):
                want.append((m, rank, r[0], v))
    assert got == sorted(want)


@settings(max_examples=15, deadline=None)
@given(tables)
def test_pick_greatest_matches_sorting(spark, rows):
    # The hot key "A" is repeated so it spans every partition.
    data = [(i, key, a, b) for i, (key, a, b) in enumerate(rows + [("A", 1, 1)] * 20)]
    df = spark.createDataFrame(data, "id int, key string, a int, b int").repartition(4)
    order = lambda t: (t[0] is None, t[0] or "", t[1])
    got = sorted(((r.key, r.id) for r in pick_greatest(
        df, ["key"], [*nulls_high(F.col("a")), F.col("b"), F.col("id")], ["id"]).collect()),
        key=order)
    best = {}
    for r in data:
        rank = (r[2] is None, r[2] if r[2] is not None else 0,
                r[3] is not None, r[3] if r[3] is not None else 0, r[0])
        if r[1] not in best or rank > best[r[1]][0]:
            best[r[1]] = (rank, r[0])
    assert got == sorted(((k, v[1]) for k, v in best.items()), key=order)
