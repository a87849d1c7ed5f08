"""Languages of texts and of the spans of mixed texts.

A word's letters say which scripts and so which languages it can be in; letter
trigrams then score it in each of those.  The Viterbi algorithm labels the words
of a text with the best sequence of languages, where each change of language costs
``SWITCH``, so a text in two languages falls into spans instead of being averaged.
The text's language is the one with the most letters in its spans, and its score is
their share of all letters.  Words in a script that no learned language uses are
``und``: they count towards all letters but towards no language.

A model is learned from at most ``most_docs`` labelled texts (those with the
smallest hash of their key), which bounds the learning, not what is labelled; it is
a table of fixed size.  Texts without a word in any learned script are ``und`` with
score 0; null texts and texts without letters also have no spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

UNKNOWN = "und"
SWITCH = 12.0  # log-likelihood that a change of language costs
SAMPLE_DOCS = 20_000
FEATURES = 1 << 16  # hashed trigrams
SLICE_CHARS = 1_000_000
#: First code point of each script; letters before the first and in gaps count with the script before them.
SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
           (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"),
           (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"),
           (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x3040, "Kana"),
           (0x3100, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFF66, "Kana"), (0x20000, "Han")]
_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = sorted({n for _, n in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(n) for _, n in SCRIPTS])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram at each letter, where each word starts among the letters,
    and the words' scripts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    around = np.zeros(len(codes) + 2, np.uint32)
    around[1:-1] = np.where(letter, codes, 0)
    gram = (around[:-2] * np.uint32(0x9E3779B1)) ^ (around[1:-1] * np.uint32(0x85EBCA77)) ^ (around[2:] * np.uint32(0xC2B2AE3D))
    gram = ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    starts = letter & (around[:-2] == 0)
    first = np.flatnonzero(starts[letter])
    return gram[letter], first, _SCRIPT[np.searchsorted(_STARTS, codes[starts], "right") - 1]


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram and the scripts in use, by language."""

    languages: list[str]
    trigrams: np.ndarray  # features x languages
    scripts: np.ndarray  # scripts x languages, bool
    main: str = UNKNOWN  # the language with the most text to learn from

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word in each language, and the words' letters."""
        grams, first, script = _words(text)
        if not len(first):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(0, np.int64)
        scores = np.add.reduceat(self.trigrams[grams], first, axis=0)
        used = self.scripts[script]
        known = used.any(axis=1, keepdims=True)
        return (np.where(used, scores, -1e4) * known).astype(np.float32), np.diff(first, append=len(grams))

    def label(self, texts: list[str], switch: float = SWITCH) -> list[tuple[np.ndarray, np.ndarray]]:
        """The language index of every word of each text (-1 without a learned script),
        and the words' letters."""
        found = [self.word_scores(t) for t in texts]
        counts = np.array([len(n) for _, n in found])
        order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[order]
        counts = counts[order]
        scores = np.concatenate([s for s, _ in found]) if found else np.zeros((0, len(self.languages)))
        stays, best = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
        longest = int(counts[0]) if len(counts) else 0
        active = np.searchsorted(-counts, -np.arange(longest), "left")  # texts with more than t words
        total = np.zeros((len(texts), len(self.languages)), np.float32)
        for t in range(longest):
            n = active[t]
            at = first[:n] + t
            now = total[:n]
            if t:
                top = now.argmax(axis=1)
                change = now[np.arange(n), top][:, None] - switch
                best[at], stays[at] = top, now >= change
                now = np.maximum(now, change)
            now = now + scores[at]
            total[:n] = now - now.max(axis=1, keepdims=True)
        labels = np.zeros(len(scores), np.int16)
        state = total.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            n = active[t]
            at = first[:n] + t
            labels[at] = state[:n]
            state[:n] = np.where(stays[at, state[:n]], state[:n], best[at])
        labels[~scores.any(axis=1)] = -1
        begins = np.empty(len(texts), np.int64)
        begins[order] = first
        return [(labels[b:b + len(n)], n) for b, (_, n) in zip(begins, found)]

    def languages_of(self, texts: list[str | None]) -> list[tuple[str, float, list[tuple[str, int]]]]:
        """Language, score and spans (language, words) of each text."""
        out, at = [], 0
        names = [*self.languages, UNKNOWN]  # -1 is the last
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and size < SLICE_CHARS * 8:
                size += len(texts[end] or "")
                end += 1
            for labels, letters in self.label([t or "" for t in texts[at:end]]):
                if not len(labels):
                    out.append((UNKNOWN, 0.0, []))
                    continue
                known = labels >= 0
                share = np.bincount(labels[known], letters[known], len(self.languages)) / letters.sum()
                cuts = np.flatnonzero(np.diff(labels, prepend=-2))
                spans = [(names[labels[c]], int(n)) for c, n in zip(cuts, np.diff(cuts, append=len(labels)))]
                out.append((names[int(share.argmax()) if known.any() else -1], float(share.max()), spans))
            at = end
        return out


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          most_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model from the labelled rows of ``docs``; rows without a label don't count."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    # The last hash that is still chosen; filtering by it moves no text.
    order = F.xxhash64(F.col(key))
    last = labelled.select(order.alias("order")).distinct().orderBy("order").limit(most_docs).agg(F.max("order")).first()[0]
    sample = labelled.where(order <= F.lit(last)).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))

    def counted(batches):
        trigrams, scripts = {}, {}
        for batch in batches:
            for name, value in zip(*(c.to_pylist() for c in batch.columns)):
                grams, first, script = _words(value)
                trigrams[name] = trigrams.get(name, 0) + np.bincount(grams, minlength=FEATURES)
                scripts[name] = scripts.get(name, 0) + np.bincount(script, minlength=len(_NAMES))
        for name in trigrams:
            for kind, counts in (("trigram", trigrams[name]), ("script", scripts[name])):
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(some), pa.string()), pa.array([kind] * len(some), pa.string()),
                     pa.array(some, pa.int64()), pa.array(counts[some], pa.int64())], ["lang", "kind", "feature", "n"])

    counts = (sample.mapInArrow(counted, "lang string, kind string, feature long, n long")
              .groupBy("lang", "kind", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique()) or [UNKNOWN]
    grams, scripts = np.full((FEATURES, len(languages)), 0.1), np.zeros((len(_NAMES), len(languages)))
    for kind, table in (("trigram", grams), ("script", scripts)):
        own = counts[counts["kind"] == kind]
        table[own["feature"].to_numpy(int), np.searchsorted(languages, own["lang"].to_numpy(str))] += own["n"].to_numpy(int)
    # Without labelled texts the only language is the unknown one, in any script.
    used = (scripts > 0.01 * scripts.sum(axis=0)) | (scripts.sum(axis=0) == 0)
    main = str(languages[int(grams.sum(axis=0).argmax())])
    return LanguageModel(list(languages), np.log(grams / grams.sum(axis=0)).astype(np.float32), used, main)


def language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Struct of each text's lang, score and spans (lang, words)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def identified(texts: pa.Array) -> pa.Array:
        return pa.array([{"lang": lang, "score": score, "spans": [{"lang": a, "words": n} for a, n in spans]}
                         for lang, score, spans in sent.value.languages_of(texts.to_pylist())],
                        pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
                            pa.struct([("lang", pa.string()), ("words", pa.int32())])))]))

    return F.arrow_udf(identified, "struct<lang: string, score: double, spans: array<struct<lang: string, words: int>>>"
                       ).asNondeterministic()(text)
