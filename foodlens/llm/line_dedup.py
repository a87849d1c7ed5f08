"""Lines that repeat an earlier line of the corpus, but for at most one edit.

Every line emits itself and all its variants with one character deleted, as hashes.
Two lines are one edit apart exactly when one equals a variant of the other, or when
both have the same variant with the same place deleted.  So equal variants meet in a
shuffle, each line takes the earliest line it meets there, and the true edit distance
of these two decides.  A group never grows into pairs, however many lines share a
variant.

To keep the shuffle small, a line emits variants only if it can have a partner: one
edit leaves the first or the second half of a line untouched, so lines whose halves
nobody shares are settled by four hashes.  Exact repeats are collapsed first, so a
line found a million times emits once.

Lines are ordered by document id, then line number, null ids first.  A line is kept
if no earlier line equals it or is one edit away from it.  With ``min_chars``, lines
with fewer characters match equal lines only, as one edit can make another word of a
short one.
Blank lines are always kept and match nothing.
Rows with the same id count as the same document.  Null texts have no lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.llm.key_filter import rows_among, split_rows
from foodlens.llm.staging import staged

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    """_BASE ** 0 .. _BASE ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def deletion_hashes(line: str) -> np.ndarray:
    """Hashes of a line and of its variants without the first, second, ... character."""
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    codes *= codes | np.uint64(0x5851F42D4C957F00)
    powers = _powers(len(codes) + 1)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1], dtype=np.uint64)])
    after = before[-1] - before  # what stands at or behind each place
    whole = before[-1:] * _BASE
    # Characters behind the deleted one move one place forward: all others gain a power.
    return np.concatenate([whole, before[:-1] * _BASE + after[1:]])


def _variants(lines: pa.Array) -> pa.Array:
    hashes = [deletion_hashes(x).view(np.int64) for x in lines.to_pylist()]
    offsets = np.cumsum([0, *map(len, hashes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(hashes) if hashes else np.zeros(0, np.int64)))


def _halves(line: Column, n: Column) -> Column:
    """Hashes of the halves that a line shares with any line one edit away."""
    out = []
    for size in (n, n - 1):  # the halves of the shorter of the two lines
        first = F.floor(size / 2).cast("int")
        out += [F.xxhash64(F.lit(0), first, F.substring(line, F.lit(1), first)),
                F.xxhash64(F.lit(1), size - first, F.right(line, size - first))]
    return F.array_distinct(F.array(*out))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 0) -> DataFrame:
    """One row per line: doc_id, line_no (from 0), n_chars, kept, and the earliest
    line that it repeats or else itself (first_doc_id, first_line_no)."""
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    n = F.length("line")
    filled = F.col("line").rlike(r"[^\s\p{Z}]")
    lines = staged(docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        "doc_id", "line_no", n.alias("n_chars"),
        F.when(filled, F.xxhash64("line")).alias("h1"), F.when(filled, F.xxhash64(F.lit(1), "line")).alias("h2"),
        F.when(filled & (n >= min_chars), _halves(F.col("line"), n)).alias("halves")))
    distinct = staged(lines.where("h1 is not null").groupBy("h1", "h2", "halves").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")))
    near = _one_edit_away(docs, distinct)
    moved = staged(distinct.select("h1", "h2", "first", "n").join(near, ["h1", "h2"], "left")
                   .where("n > 1 or near is not null")
                   .select("h1", "h2", F.coalesce(F.least("near", "first"), "first").alias("first")))
    own = F.struct("doc_id", "line_no")
    first = F.coalesce("first", own)
    return lines.join(moved, ["h1", "h2"], "left").select(
        "doc_id", "line_no", "n_chars", first.eqNullSafe(own).alias("kept"),
        first["doc_id"].alias("first_doc_id"), first["line_no"].alias("first_line_no"))


def _one_edit_away(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``(h1, h2, near)``: the earliest place of a line that is one edit away from
    each distinct line and stands before it."""
    halves = distinct.select("h1", "h2", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    suspects = halves.join(shared, "half").select("h1", "h2", "first").distinct()
    # Fetch the suspects' texts: one row a document, so each text is split once.  The
    # list is written first, as it picks these documents; all other texts stay in place.
    wanted = staged(suspects.groupBy(F.col("first.doc_id").alias("id")).agg(
        F.collect_list(F.struct("first.line_no", "h1", "h2")).alias("wanted")))
    texts = rows_among(docs, "doc_id", wanted, "id").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")))
    found = staged(texts.select("doc_id", F.split("text", "\n").alias("all"), F.explode("wanted").alias("w")).select(
        "w.h1", "w.h2", F.struct("doc_id", "w.line_no").alias("first"), F.get("all", F.col("w.line_no")).alias("line"))
        .where(F.xxhash64("line") == F.col("h1")).distinct())
    variants = found.select(F.struct("first", "h1", "h2").alias("own"), F.posexplode(
        F.arrow_udf(_variants, "array<long>")("line")).alias("place", "variant"))
    # Place 0 is the line itself: it meets all variants, and a variant meets it and
    # the variants that lack the same place.
    whole, by_variant = F.col("place") == 0, Window.partitionBy("variant")
    met = F.when(whole, F.min(F.when(~whole, F.col("own"))).over(by_variant)).otherwise(F.least(
        F.min(F.when(whole, F.col("own"))).over(by_variant), F.min("own").over(Window.partitionBy("variant", "place"))))
    pairs = (variants.select("own", met.alias("met")).where("met.first < own.first")
             .select("own.h1", "own.h2", F.col("met.h1").alias("met1"), F.col("met.h2").alias("met2"),
                     F.col("met.first").alias("near")).distinct())
    line = found.select("h1", "h2", "line")
    met_line = found.select(F.col("h1").alias("met1"), F.col("h2").alias("met2"), F.col("line").alias("met_line"))
    return (pairs.join(line, ["h1", "h2"]).join(met_line, ["met1", "met2"])
            .where(F.levenshtein("line", "met_line", 1) >= 0).groupBy("h1", "h2").agg(F.min("near").alias("near")))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_chars: int = 0) -> DataFrame:
    """``docs`` with repeated lines cut from their texts.  Rows of which nothing but
    blanks is left go; all other rows and columns stay."""
    dropped = staged(repeated_lines(docs, key, text, min_chars).where("not kept")
                     .groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_set("line_no").alias("_cut_lines")))
    # Only texts with a line to cut are shuffled.
    some, others = split_rows(docs.withColumn("_cut_key", F.col(key).cast("long")), "_cut_key", dropped, "_cut_id")
    joined = some.join(dropped, F.col("_cut_key").eqNullSafe(F.col("_cut_id")), "left")
    rest = F.array_join(F.filter(F.split(docs[text], "\n"), lambda line, i: ~F.array_contains("_cut_lines", i)), "\n")
    cut = F.col("_cut_lines").isNotNull()
    columns = [F.when(cut, rest).otherwise(docs[c]).alias(c) if c == text else docs[c] for c in docs.columns]
    return others.drop("_cut_key").union(joined.where(~cut | (F.trim(rest) != "")).select(*columns))
