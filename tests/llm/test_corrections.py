"""Many languages, foreign scripts, escaped links, huge vectors and the kept mix; the
texts are made up."""

import random

import numpy as np
import pytest

import corpus_pipeline
from foodlens.llm import embedding_dedup, language_id, queries, source_mix, url_filter


def _word(pick, letters):
    return "".join(pick.choices(letters, k=6))


def test_more_languages_than_a_byte_holds(spark):
    pick = random.Random(2)
    letters = {f"l{i:03}": pick.sample("abcdefghijklmnopqrstuvwxyz", 5) for i in range(200)}
    text = lambda name: " ".join(_word(pick, letters[name]) for _ in range(80))
    docs = spark.createDataFrame([(i, text(name), name) for i, name in enumerate(list(letters) * 3)], "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    found = model.languages_of([text(name) for name in letters])
    assert np.mean([lang == name for (lang, _, _), name in zip(found, letters)]) > 0.97


def test_labels_equal_a_plain_viterbi():
    pick = np.random.default_rng(3)
    model = language_id.LanguageModel(["a", "b", "c"], pick.normal(size=(language_id.FEATURES, 3)).astype(np.float32) * 3,
                                      np.ones((len(language_id._NAMES), 3), bool))
    texts = [" ".join(_word(random.Random(i * 100 + j), "abcdef") for j in range(i)) for i in (1, 2, 7, 40)]
    for text, (labels, _) in zip(texts, model.label(texts, switch=4.0)):
        scores = model.word_scores(text)[0].astype(float)
        best = [(s, [i]) for i, s in enumerate(scores[0])]
        for row in scores[1:]:
            best = [max((s - 4.0 * (path[-1] != i) + row[i], path + [i]) for s, path in best) for i in range(3)]
        assert labels.tolist() == max(best)[1]


def test_foreign_scripts_get_a_learned_language(spark, tmp_path):
    rows = [(i, "der Preis von Weizen und Reis", "de") for i in range(30)] + [(i, "the price of wheat and rice in the markets", "en") for i in range(30, 80)]
    rows += [(100, "小麦的价格", None), (101, None, None), (102, "12 %", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.lang_pred, r.score) for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert found[100] == ("en", 0.0) and found[101] == found[102] == ("und", 0.0) and found[0][0] == "de"


def test_links_are_unescaped(spark):
    rows = [(1, "http://a.org/1", '<link rel="canonical" href="http://b.net/es/?p=1&amp;q=2">'), (2, "http://c.org/2", '<link rel="canonical" href="http://a.org/x?a=1&amp;b=2">'),
            (3, "http://a.org/x?a=1&b=2", '<link rel="canonical" href="http://b.net/es/">')]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.judge_urls(df, queries.URL_RULES).collect()} == {"block"}


def test_vectors_with_huge_components(spark):
    df = spark.createDataFrame([(1, [1e200, 2e200]), (2, [1.01e200, 2e200]), (3, [-1e200, 2e200])], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.component_id for r in embedding_dedup.near_vectors(df).collect()} == {1: 1, 2: 1, 3: 3}


def test_pieces_keep_their_place_in_the_mix(spark, tokenizer_dir, tmp_path):
    docs = spark.createDataFrame([(i, f"rice {i} " * (i % 50), "ab"[i % 3 == 0]) for i in range(800)], "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs, source_mix.tempered_weights(docs))
    corpus_pipeline.mix_by_source(spark, docs, "").repartition(16).write.parquet(f"{tmp_path}/mixed")
    pieces = corpus_pipeline.encode_pieces(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    order = lambda df: [r.doc_id for r in df.orderBy("slot", "place", "doc_id").collect()]
    assert order(pieces) == order(mix)
