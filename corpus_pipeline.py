"""From crawled documents to training pieces, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes
each result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.llm import language_id, line_dedup, near_dedup, sentence_pieces, source_mix
from foodlens.llm.key_filter import split_rows
from foodlens.llm.staging import staged
from foodlens.sources.tables import table_path

#: Least share of a document's letters that its main language must have.
LEAST_SHARE = 0.3
#: Least characters of a line that is cut for a repeat with one edit.
LEAST_LINE = 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    model = language_id.learn(docs)
    found = docs.withColumn("_found", language_id.language(docs, model, F.col("text")))
    clear = (F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_SHARE)
    return found.where(clear).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document has, but for an edit; drop what is left empty."""
    return line_dedup.without_repeated_lines(docs, min_chars=LEAST_LINE).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of it.

    Of different texts that share an id, one keeps the id here and the others get
    numbers of their own, so each is judged by its text."""
    own = F.xxhash64("text")
    repeated = staged(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.count("*").alias("_rows"), F.min(own).alias("_first")).where("_rows > 1"))
    number = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    # Texts are neither written again nor shuffled, but for those with a repeated id or a copy.
    again, single = split_rows(docs, "doc_id", repeated, "_id")
    again = staged(again.join(repeated, F.col("doc_id") == F.col("_id"), "left").select(
        *docs.columns, "_rows", F.when(own != F.col("_first"), number).otherwise(F.col("doc_id")).alias("_number")))
    rows = single.select(*docs.columns, F.lit(None).cast("long").alias("_rows"), F.col("doc_id").cast("long").alias("_number")).union(again)
    copies = staged(near_dedup.near_duplicates(rows, "_number").where("not kept").select(F.col("doc_id").alias("_number")).distinct())
    some, others = split_rows(rows, "_number", copies, "_number")
    kept = others.unionByName(some.join(copies, "_number", "left_anti"))
    once = kept.where("_rows is not null").dropDuplicates(["_number"])
    return kept.where("_rows is null").unionByName(once).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that mixes the sources evenly."""
    return source_mix.mixed_order(docs, source_mix.mix_sources(docs, source_mix.tempered_weights(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as piece ids, each with its slot and place in the mix.

    Files don't keep the order of their rows, so the mix is worked out from its rows
    once more; sorting by ``slot``, then ``place`` restores it.  Texts are encoded behind
    the join with their places, as piece ids take more room in a shuffle."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    mix = source_mix.mix_sources(docs, source_mix.tempered_weights(docs))
    placed = source_mix.with_places(docs.select("doc_id", "source", "text"), mix)
    pieces = sentence_pieces.encode(spark, model, F.col("doc_id"), F.col("text"))
    return placed.select("doc_id", "source", pieces.alias("piece_ids"), "slot", "place")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("source mix", mix_by_source),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir))
    return docs
