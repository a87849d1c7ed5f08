"""Token counts of whole texts without running the tokenizer over them.

Most words of a text are one token.  Which strings are is settled once, before
any text is read: every vocabulary entry that can end a word is encoded, and
those that come back as their own single token form the whole-token set.  A text
is then cut at plain white space, which no token crosses, and the tokenizer's
own normaliser and splitter turn each distinct word into pre-tokens.  Pre-tokens
in the set count as one; only the rest go through the merges.  Counts of words
and pre-tokens already met are kept per worker, so each costs one lookup.

The counts equal those of the ``tokenizers`` library without added begin and end
tokens; special strings inside a text count as the library treats them by
default.  Null and empty texts have 0 tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F

REMEMBERED = 1_000_000  # words whose counts a worker keeps; it starts anew beyond
LONG = 64  # characters from which a word is not worth keeping


class Merged(dict):
    """Token counts by pre-token: 1 for the whole tokens, else from the merges."""

    def __init__(self, tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenize, self.whole = tokenizer.model.tokenize, whole

    def __missing__(self, part: str) -> int:
        count = len(self.tokenize(part))
        if len(part) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[part] = count
        return count


class WordCounts(dict):
    """Token counts by word; words not yet met are counted when asked for."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.merged = Merged(self.tokenizer, self.whole_tokens(spec["model"].get("end_of_word_suffix") or ""))

    def whole_tokens(self, suffix: str) -> frozenset[str]:
        """Pre-tokens that the merges turn into exactly one token."""
        words = [t[:len(t) - len(suffix)] for t in self.tokenizer.get_vocab(with_added_tokens=False)
                 if t.endswith(suffix) and len(t) > len(suffix)]
        return frozenset(w for w in words if len(self.tokenizer.model.tokenize(w)) == 1)

    def __missing__(self, word: str) -> int:
        if any(s in word for s in self.specials):
            count = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            normalizer = self.tokenizer.normalizer
            normal = normalizer.normalize_str(word) if normalizer else word
            if normal.isascii() and normal.isalpha():  # a single pre-token, spelled as it is
                count = self.merged[normal]
            else:
                count = sum(self.merged[p] for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        if len(word) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        for blank in "\t\n\r":
            text = text.replace(blank, " ")
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def _counts(tokenizer_json: str) -> WordCounts:
    return WordCounts(tokenizer_json)


def token_count(spark: SparkSession, tokenizer_path: str, text: Column) -> Column:
    """Number of tokens of each text (long).

    For tokenizers that split at white space and drop it.  The file (a few MB)
    is read here and sent to the tasks.
    """
    spec = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counts = _counts(spec.value)
        return pa.array([counts.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return counted(text)
