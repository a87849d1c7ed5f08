"""Vectors, URLs, source mixes and components against plain versions."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foodlens.llm import components, embedding_dedup, source_mix, url_filter
from foodlens.llm.queries import URL_RULES


def test_near_vectors_against_all_cosines(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(30, 64))
    found = [v + 0.25 * random.normal(size=64) * random.random() for v in base[random.integers(0, 30, 300)]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(found)]
    rows += [(400 + i, rows[7][1]) for i in range(5)] + [(7, rows[7][1])]
    odd = [(900, None), (901, [0.0] * 64), (902, [math.nan] * 64), (903, [None] * 64), (904, [1.0, 2.0]), (905, [math.inf] * 64), (906, [])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    root = np.array([i for i, _ in rows])
    while (low := np.where(near, root, 10 ** 6).min(axis=1)).tolist() != root.tolist():
        root = low
    want = [(i, int(n) - 1, int(r)) for (i, _), n, r in zip(rows, near.sum(axis=1), root)] + [(i, 0, i) for i, _ in odd]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, copies int")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_vectors(df).collect()) == sorted(want)


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    home = embedding_dedup.lattice_points(x)
    around = home[:, None] + embedding_dedup.STEPS
    assert len(embedding_dedup.STEPS) == 240
    assert (((x - home) ** 2).sum(axis=1)[:, None] <= ((x[:, None] - around) ** 2).sum(axis=2) + 1e-9).all()


@pytest.mark.parametrize("edges,want", [
    ([(i, i + 1) for i in range(60)], {i: 0 for i in range(61)}), ([(99, i) for i in range(40)], {**{i: 0 for i in range(40)}, 99: 0}),
    ([(1, 1), (None, 2), (5, 3), (3, 5), (-4, 9)], {3: 3, 5: 3, -4: -4, 9: -4}), ([], {})])
def test_components(spark, edges, want):
    df = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.component_id for r in components.components(df).collect()} == want


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [("https://Example.com/en/a?b", None), ("http://www.example.com/en/", None), ("http://x.com", None), ("x.com/en/", None), (None, None),
            ("http://m.site.org/p", link.format("http://site.net/es/p")), ("http://site.org/q", link.format("/r")), ("http://site.org/r", link.format("http://site.net/fr/r")),
            ("http://a.org/1", link.format("http://b.net/es/1")), ("http://b.net/es/1", link.format("http://c.com/1")), ("http://c.com/1", None),
            ("http://site.net/es/p", None), ("http://site.net/fr/r", None)]
    df = spark.createDataFrame([(i, u, h, "") for i, (u, h) in enumerate(rows)], "page_id int, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, URL_RULES).collect()}
    assert got[0] == ("example.com", "/en/a", "example.com/en/", "block") and got[1][2:] == ("www.example.com/en/", "allow")
    assert got[2] == ("x.com", "", None, "allow") and got[3] == got[4] == ("", "", None, "allow")
    assert [got[i][3] for i in (5, 6, 7)] == ["block"] * 3  # by their aliases
    assert [got[i][3] for i in (8, 9, 10)] == ["allow", "block", "allow"]  # an alias of the first is allowed


def test_url_rules_judge_aliases_that_are_no_pages(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [("http://a.org/1", link.format("http://x.net/es/1?a=b")), ("http://a.org/2", None), ("http://a.org/3", link.format("http://x.net/es/3")),
            ("http://x.net/es/3", link.format("http://c.com/3")), ("http://a.org/4", link.format("http://b.org/4"))]
    df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id int, url string, html string")
    moved = spark.createDataFrame([("http://a.org/2", "http://b.org/2"), ("http://b.org/2", "https://y.net/fr/2")], "source string, target string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(df, URL_RULES, moved).collect()}
    assert got == {0: "block", 1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_mix_keeps_each_source_within_a_block_of_its_weight(spark):
    rows = [(i, "big" if i % 3 else ["b", "c", None][i // 3 % 3], "x" * 10) for i in range(3000)] + [(5000, "big", None), (5001, "d", "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {"big": 5, "b": 3, None: 2, "c": 1}
    mix = source_mix.mix_sources(df, spark.createDataFrame(list(weights.items()), "source string, weight long"), block_chars=10)
    found = mix.collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    slots = dict(sorted({(r.slot, r.source) for r in found}))
    assert len(slots) == len({(r.slot, r.source) for r in found})
    ran = defaultdict(int)
    first_end = 300  # all sources still run here; "d" has one slot and leaves after the first cycle
    start = 12
    for t in range(start, first_end):
        ran[slots[t]] += 1
        for source, weight in weights.items():
            assert abs(ran[source] - (t + 1 - start) * weight / 11) < 1, (t, source)
    assert source_mix.mix_sources(df.limit(0), source_mix.tempered_weights(df)).count() == 0
    ordered = source_mix.mixed_order(df, mix)
    assert ordered.columns == df.columns and ordered.count() == len(rows)


def test_a_large_source_keeps_its_share_among_many_small_ones(spark):
    df = spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source"),
                                  F.expr("repeat('x', if(id = 0, 99949, 99))").alias("text"))  # a third of the text
    weights = {r.source: r.weight for r in source_mix.tempered_weights(df).collect()}
    want = 99950 ** 0.5 / (99950 ** 0.5 + 1999 * 10)
    assert abs(weights["0"] / sum(weights.values()) / want - 1) < 0.05
    slots = sorted((r.slot, r.source) for r in source_mix.mix_sources(df, source_mix.tempered_weights(df), block_chars=100).collect())
    assert len(slots) == 2000
