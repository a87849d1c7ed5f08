"""Phrases whose words belong together, mined from all texts by language.

A phrase that occurs ``support`` times has parts that occur at least as often.  So every
phrase is first counted in one of many buckets by its hash; a bucket's total is never
below the count of a phrase in it, and a phrase stays a candidate only while its own
bucket and those of its parts reach the support.  The candidates in a slice of the texts
form a double-array trie, where numpy moves the states of all positions of the slice on
together, word by word, and counts the states in which a candidate ends.  The sums over
all slices are exact, whatever shared a bucket.

So the texts are read three times (for words, buckets and phrases), however large the
input.  Buckets are bounded; where they fill up, more candidates are counted and summed.

Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, and pieces
into words at spaces and tabs; no phrase crosses a piece.  Null texts are empty, a null
language is ``und``, and repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.llm.staging import staged
from foodlens.llm.word_trie import SYMBOLS, DoubleArray

UNKNOWN = "und"
SLICE_BYTES = 1 << 23  # text handled at a time
MOST_BUCKETS = 1 << 30  # a bit each is sent to the tasks
ROUND_WORDS = 1 << 24  # words of a slice whose phrases are looked up in one round, on average
TRIE_PHRASES = 1 << 20  # phrases of a trie
_BLOCK = 1 << 16  # buckets summed together

_KIND = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 between pieces
_KIND[[*b" \t"]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2


def _wide(text: str) -> pa.Scalar:
    return pa.scalar(text, pa.large_string())


@dataclass
class Words:
    """The words of some texts in order."""

    distinct: pa.Array
    code: np.ndarray  # number of each word in ``distinct``
    goes_on: np.ndarray  # whether the next word belongs to the same piece
    languages: pa.Array
    language: np.ndarray  # number of each word's language in ``languages``


def split_words(texts: pa.Array, languages: pa.Array) -> Words:
    lower = pc.ascii_lower(texts).cast(pa.large_string())
    ended = pc.binary_join_element_wise(lower, _wide(""), _wide("\n"))
    bounds = np.frombuffer(ended.buffers()[1], np.int64, len(ended) + 1)
    kind = _KIND[np.frombuffer(ended.buffers()[2] or b"", np.uint8, bounds[-1])]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
    starts = edges[::2]
    # Words and the gaps between them are neighbours in the same buffer.
    gaps_too = pa.Array.from_buffers(pa.large_string(), max(0, len(edges) - 1), [None, pa.py_buffer(edges.astype(np.int64)), ended.buffers()[2]])
    coded = gaps_too.take(pa.array(np.arange(0, len(gaps_too), 2))).dictionary_encode()
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    named = languages.dictionary_encode()
    held = np.diff(np.searchsorted(starts, bounds))
    return Words(coded.dictionary, coded.indices.to_numpy(), np.diff(piece, append=-1) == 0,
                 named.dictionary, np.repeat(named.indices.to_numpy(), held))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Words of the texts of ``(text, language)`` batches, a bounded amount at a time
    (or one text, if it is longer)."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(), dtype=np.int64)
        cuts = np.unique([0, *np.searchsorted(size, np.arange(SLICE_BYTES, size[-1] if len(size) else 0, SLICE_BYTES)), len(size)])
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            words = split_words(batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low))
            if len(words.code):
                yield words


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def _phrase_hashes(words: Words, longest: int, rounds: int = 1, number: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 2, 3, ... words: a hash for each position, and whether a phrase of
    this round starts there."""
    hashed = lambda names: pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)
    word = hashed(words.distinct)[words.code]
    value = _mixed(hashed(words.languages)[words.language], word)
    starts = np.ones(len(word), bool)
    for size in range(2, longest + 1):
        value = _mixed(value[:-1], word[size - 1:])
        starts = starts[:-1] & words.goes_on[size - 2:-1]
        if size == 2 and rounds > 1:
            starts &= value % np.uint64(rounds) == number
        yield value, starts


def word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, n)`` of every word; a null word has the language's total."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            both, n = np.unique(words.language.astype(np.int64) * len(words.distinct) + words.code, return_counts=True)
            total = np.bincount(words.language, minlength=len(words.languages))
            language, word = np.divmod(both, len(words.distinct))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([words.languages.take(pa.array(language)), words.languages]),
                pa.concat_arrays([words.distinct.take(pa.array(word)).cast(pa.string()), pa.nulls(len(total), pa.string())]),
                pa.array(np.concatenate([n, total]))], ["lang", "word", "n"])

    return texts.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _full_buckets(texts: DataFrame, buckets: int, support: int, longest: int) -> np.ndarray:
    """A bit for each bucket: whether its phrases together reach the support."""
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            met = np.sort(np.concatenate([(value[starts] >> shift).astype(np.uint32) for value, starts in _phrase_hashes(words, longest)]))
            first = np.flatnonzero(np.diff(met, prepend=-1))
            bucket, n = met[first], np.minimum(np.diff(first, append=len(met)), support).astype(np.uint8)
            cuts = np.searchsorted(bucket, np.arange(0, buckets + 1, _BLOCK)).astype(np.int32)
            packed = lambda values: pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * values.itemsize), pa.py_buffer(values)])
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(cuts) - 1, dtype=np.int32)), packed((bucket % _BLOCK).astype(np.uint16)), packed(n)],
                                              ["block", "bucket", "n"])
            yield rows.filter(pa.array(np.diff(cuts) > 0))

    def summed(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(_BLOCK, np.int64)
        for bucket, n in zip(table["bucket"].to_pylist(), table["n"].to_pylist()):
            total[np.frombuffer(bucket, np.uint16)] += np.frombuffer(n, np.uint8)
        return pa.table([[key[0].as_py()], [np.packbits(total >= support).tobytes()]], pa.schema([("block", pa.int32()), ("bits", pa.binary())]))

    found = np.zeros((max(1, buckets // _BLOCK), _BLOCK // 8), np.uint8)
    counts = texts.mapInArrow(counted, "block int, bucket binary, n binary")
    for row in counts.groupBy("block").applyInArrow(summed, "block int, bits binary").toLocalIterator():
        found[row.block] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _candidates(words: Words, bits: np.ndarray, shift: np.uint64, longest: int, rounds: int, number: int) -> np.ndarray:
    """The phrases of this round whose bucket, and those of their parts, are full.  A row
    holds the numbers of the language and the words, -1 behind a shorter phrase."""
    prefix, before, found = words.language.astype(np.int64) * len(words.distinct) + words.code, None, []
    for size, (value, starts) in enumerate(_phrase_hashes(words, longest, rounds, number), 2):
        at = np.flatnonzero(starts if before is None else starts & before[:-1] & (before[1:] | (rounds > 1)))
        bucket = value[at] >> shift
        at = at[(bits[bucket >> np.uint64(3)] >> (7 - (bucket & np.uint64(7))).astype(np.uint8)) & 1 == 1]
        before = np.zeros(len(value), bool)
        before[at] = True
        _, first, same = np.unique(prefix[at] * len(words.distinct) + words.code[at + size - 1], return_index=True, return_inverse=True)
        prefix = np.zeros(len(value), np.int64)
        prefix[at] = same
        rows = np.full((len(first), 1 + longest), -1, np.int32)
        rows[:, 0] = words.language[at[first]]
        rows[:, 1:1 + size] = words.code[at[first][:, None] + np.arange(size)]
        found.append(rows)
    return np.concatenate(found)


class PhraseTrie:
    """Counts the occurrences of some phrases, given as rows of numbers, in a slice."""

    def __init__(self, phrases: np.ndarray, words: Words):
        self.words, self.longest = words, phrases.shape[1] - 1
        self.digits = max(1, -(-max(len(words.distinct), len(words.languages)).bit_length() // 7))
        self.trie = DoubleArray(len(phrases), (column for numbers in phrases.T for column in self.symbols(numbers)))

    def symbols(self, numbers: np.ndarray) -> Iterator[np.ndarray]:
        """The digits of word numbers, high ones first; -1 for no word."""
        for shift in range(7 * (self.digits - 1), -1, -7):
            yield np.where(numbers < 0, -1, numbers >> shift & (SYMBOLS - 1))

    def ends(self) -> Iterator[np.ndarray]:
        """The states reached after 2, 3, ... words, from every position that gets so far."""
        states, at = np.full(len(self.words.code), self.trie.root), np.arange(len(self.words.code))
        for size in range(self.longest + 1):  # the language comes first
            numbers = self.words.code if size else self.words.language
            for shift in range(7 * (self.digits - 1), -1, -7):
                states = self.trie.step(states, numbers[at] >> shift & (SYMBOLS - 1))
                states, at = states[states >= 0], at[states >= 0]
            if size > 1:
                yield states
            if size:
                on = self.words.goes_on[at]
                states, at = states[on], at[on] + 1

    def counts(self) -> np.ndarray:
        """How often each phrase occurs."""
        return np.bincount(np.concatenate(list(self.ends())), minlength=self.trie.mask + 1)[self.trie.accepting]


def phrase_counts(texts: DataFrame, total_words: int, support: int, longest: int) -> DataFrame:
    """``(lang, phrase, a)`` of every phrase of 2 to ``longest`` words that occurs at
    least ``support`` times."""
    buckets = min(MOST_BUCKETS, max(_BLOCK, 1 << total_words.bit_length()))
    shift = np.uint64(64 - buckets.bit_length() + 1)
    sent = texts.sparkSession.sparkContext.broadcast(_full_buckets(texts, buckets, support, longest))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            rounds = len(words.code) // ROUND_WORDS + 1
            for number in range(rounds):
                candidates = _candidates(words, sent.value, shift, longest, rounds, number)
                for low in range(0, len(candidates), TRIE_PHRASES):
                    phrases = candidates[low:low + TRIE_PHRASES]
                    # A null word joins nothing, so shorter phrases end where they should.
                    parts = [words.distinct.take(pa.array(column, mask=column < 0)) for column in phrases.T[1:]]
                    yield pa.RecordBatch.from_arrays([
                        words.languages.take(pa.array(phrases[:, 0])),
                        pc.binary_join_element_wise(*parts, _wide(" "), null_handling="skip").cast(pa.string()),
                        pa.array(PhraseTrie(phrases, words).counts())], ["lang", "phrase", "a"])

    return staged(texts.mapInArrow(counted, "lang string, phrase string, a long")
                  .groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= support))


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` without rounding on the way."""
    exact = lambda value: value.cast("decimal(19,0)")
    return F.call_function("div", exact(a) * 1000000 * exact(a), exact(left) * exact(right))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = 10, longest: int = 3,
                 absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is how often a phrase occurs and ``n`` how many words the language has.  A
    phrase is cut in two where that scores lowest; ``l`` and ``r`` count both parts.  A
    phrase is left out if a longer one around it occurs at least ``absorbed`` per cent
    as often.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"))
    words = staged(word_counts(texts).where((F.col("n") >= support) | F.col("word").isNull()))
    totals = words.where("word is null").select("lang", F.col("n"))
    phrases = phrase_counts(texts, totals.agg(F.sum("n")).first()[0] or 0, support, longest)

    parts = phrases.unionByName(words.where("word is not null").select("lang", F.col("word").alias("phrase"), F.col("n").alias("a")))
    split = phrases.withColumn("_words", F.split("phrase", " "))
    size = F.size("_words")
    joined = lambda first, count: F.concat_ws(" ", F.slice("_words", first, count))
    cut = split.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("_left"), joined(F.col("k") + 1, size - F.col("k")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    scored = cut.groupBy("lang", "phrase").agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "a", "l", "r")).alias("_cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: joined(i, n))))
    around = (split.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("_around")))
    kept = (scored.select("lang", "phrase", "_cut.*").join(around, ["lang", "phrase"], "left")
            .where(F.col("_around").isNull() | (100 * F.col("_around") < absorbed * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
