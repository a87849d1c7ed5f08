"""Every stage of the corpus pipeline on odd rows, and every operator on empty tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foodlens.llm import (
    embedding_dedup, exact_dedup, language_id, license_scan, line_dedup, near_dedup, source_mix, url_filter)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "component_id string, slot int, line string, id string, kept boolean")


def table(spark, rows):
    """Documents with further columns named like those the operators work with."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "c", None, "l", None, None)
                                  for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: distinct ones, near copies, a repeated row and odd ones."""
    pick = random.Random(4)
    syllables = {"aa": ["thr", "ing", "and", "wh"], "bb": ["eux", "tion", "que", "ou"]}
    text = lambda lang: " ".join("".join(pick.choices(syllables[lang], k=4)) for _ in range(60))
    out = [(i, text(lang), lang, source) for i, (lang, source) in enumerate([("aa", "web"), ("bb", None)] * 20)]
    near = out[0][1].split(" ")
    out += [(50, " ".join(near[:30] + ["changed"] + near[31:]), None, "web"), out[3]]
    return out + [(60, None, "aa", "web"), (61, "", None, None), (62, "123 ... \n", "aa", "web"), (63, text("aa") * 200, "aa", "books")]


def test_stages_keep_clean_documents_and_their_columns(spark, rows):
    docs = table(spark, rows)
    left = {"language ID": {60, 61, 62}, "MinHash near-dedup": {50}}
    ids = {r[0] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, ""))
        ids -= left.get(name, set())
        assert docs.schema.simpleString() == table(spark, []).schema.simpleString()
        assert {r.doc_id for r in docs.select("doc_id").collect()} == ids, name
    assert docs.count() == len(ids)  # the repeated row went with the copies
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(i, t) for i, t, _, _ in rows if i in ids}


def test_different_documents_that_share_an_id_stay(spark, rows):
    one, two, three = (rows[i][1] for i in (0, 2, 4))
    docs = table(spark, [(i, t, "aa", "web") for i, t in [(1, one), (7, two), (7, three), (7, three), (7, one), (8, two)]])
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in found.collect() if r.text != two) == sorted([(1, one), (7, three)])
    assert found.where(F.col("text") == two).count() == 1


def test_texts_with_an_id_of_their_own_are_not_written_again(spark, rows, monkeypatch):
    keep, texts = corpus_pipeline.staged, []

    def staged(df):
        out = keep(df)
        texts.extend(out.where("text is not null").collect() if "text" in out.columns else [])
        return out

    monkeypatch.setattr(corpus_pipeline, "staged", staged)
    once = table(spark, rows).dropDuplicates(["doc_id"])
    assert corpus_pipeline.keep_one_of_near_copies(spark, once, "").count() == once.count() - 1
    assert not texts


def test_last_stage_encodes_every_row(spark, rows, tokenizer_dir):
    _, encode = corpus_pipeline.STAGES[-1]
    found = encode(spark, table(spark, rows), "").collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert {r.doc_id for r in found if not r.piece_ids} == {60, 61}


def test_the_pipeline_takes_an_empty_table(spark, tmp_path, tokenizer_dir):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_operators_take_empty_tables(spark):
    docs = table(spark, [])
    model = language_id.learn(docs)
    assert model.languages_of(["some text", None]) == [("und", 1.0, [("und", 2)]), ("und", 0.0, [])]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = docs.withColumn("path", F.lit("a"))
    for found in (exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), line_dedup.repeated_lines(docs),
                  line_dedup.without_repeated_lines(docs), embedding_dedup.near_vectors(vectors),
                  url_filter.judge_urls(pages, [("allow", "com", "/")]), license_scan.license_of_files(files),
                  source_mix.mix_sources(docs, source_mix.tempered_weights(docs)),
                  docs.select(language_id.language(docs, model, F.col("text")))):
        assert found.count() == 0
