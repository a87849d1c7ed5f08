"""Corpus jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.llm import (
    embedding_dedup, exact_dedup, hard_negatives, language_id, line_dedup, near_dedup, packing, phrases,
    sentence_pieces, source_mix, token_counts, url_filter)
from foodlens.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sampled_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, and whether
    decoding it gives the text back."""
    model = _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    docs = _read(spark, tables_dir, "documents")
    ids = docs.select("doc_id", "text", sentence_pieces.encode(spark, model, F.col("doc_id"), F.col("text")).alias("piece_ids"))
    return ids.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
                      sentence_pieces.decode(spark, model, F.col("piece_ids")).eqNullSafe(F.col("text")).alias("restored"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    count = token_counts.token_count(spark, _tokenizer("word_bpe_49k.json", tokenizer_dir), F.col("text"))
    return (_read(spark, tables_dir, "documents")
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of every document stays, comparing texts without white space."""
    return exact_dedup.exact_duplicates(_read(spark, tables_dir, "documents"))


#: Verdict, host and path of each rule.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules and its aliases."""
    return url_filter.judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document stands in a mix that tempers the large sources."""
    docs = _read(spark, tables_dir, "documents")
    return source_mix.mix_sources(docs, source_mix.tempered_weights(docs))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    A text whose letters belong to no learned script gets the language learned from
    the most text, with score 0."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language_id.language(docs, model, F.col("text")).alias("found"))
    foreign = (F.col("found.lang") == language_id.UNKNOWN) & (F.size("found.spans") > 0)
    return found.select("doc_id", "held_out", F.when(foreign, model.main).otherwise(F.col("found.lang")).alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.spans").alias("spans"))


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document, and the earlier line that it repeats."""
    return line_dedup.repeated_lines(_read(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are near copies (cosine of 0.9 or more) and which stay."""
    return embedding_dedup.near_vectors(_read(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies (85 % of their three-word shingles) and which stay."""
    return near_dedup.near_duplicates(_read(spark, tables_dir, "documents"), words=3, percent=85)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end: int = 2) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a digest
    of its token ids."""
    packed = packing.pack_documents(_read(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir), end)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has the next label,
    so that nearby rows differ in it."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_read(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0, label=label)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two or three words that belong together most in each language."""
    return phrases.collocations(_read(spark, tables_dir, "documents"))
