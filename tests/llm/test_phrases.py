"""Phrase mining against plain counting; the texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from foodlens.llm import phrases, word_trie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, support, top):
    count, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    count[lang or "und"][tuple(words[i:i + size])] += 1
    for lang, n in count.items():
        known, around = {p: a for p, a in n.items() if len(p) > 1 and a >= support}, Counter()
        for p, a in known.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                around[part] = max(around[part], a)
        scored = []
        for p, a in known.items():
            if not around[p] or 100 * around[p] < 50 * a:
                score, k = min((10 ** 6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def _rows():
    pick = random.Random(4)
    words = ["Food", "food", "price", "index", "l'été", "é", "小麦", "of", "the", " x", "rare" + "y" * 300]
    ends = [" ", "  ", "\t", ", ", ".", "\r\n", "\x0b", " ", " ", " "]
    texts = ["".join(pick.choices(words, range(11, 0, -1))[0] + pick.choice(ends) for _ in range(pick.choice([1, 30, 200]))) for _ in range(80)]
    return [(t, pick.choice(["en", "fr", None])) for t in texts + [None, "", " ., ", "food price index " * 3000]] + [(texts[0], "en")] * 15


@pytest.mark.parametrize("words_a_round,trie", [(1 << 28, 1 << 21), (3000, 20)])
def test_against_plain_counts(spark, monkeypatch, words_a_round, trie):
    monkeypatch.setattr(phrases, "ROUND_WORDS", words_a_round)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 5000)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "") for r in rows], "text string, lang string, a int, phrase string")
    assert sorted(map(tuple, phrases.collocations(docs, top=60).collect())) == _plain(rows, 10, 60)


def test_texts_are_read_equally_often_however_many_phrases(spark, monkeypatch):
    docs = spark.createDataFrame([(" ".join(f"w{i} w{i * j % 97}" for i in range(90)), "en") for j in range(12)] * 10, "text string, lang string")
    reads, split = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *a, **k: reads.append(1) or split(*a, **k))
    for words_a_round, trie in ((1 << 24, 1 << 20), (50, 30)):
        monkeypatch.setattr(phrases, "ROUND_WORDS", words_a_round)
        monkeypatch.setattr(phrases, "TRIE_PHRASES", trie)
        phrases.collocations(docs)
    assert len(reads) == 6


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_knows_its_keys_only():
    draw = np.random.default_rng(6)
    keys = np.unique(draw.integers(0, 128, (5000, 3)) // [[1, 2, 40]], axis=0)
    known, held = keys[::2], {tuple(k) for k in keys[::2].tolist()}
    trie = word_trie.DoubleArray(len(known), known.T)
    for key in keys:
        state = np.array([trie.root])
        for symbol in key:
            state = trie.step(state, symbol) if state[0] >= 0 else state
        assert (state[0] >= 0) == (tuple(key.tolist()) in held)
    assert len(set(trie.accepting.tolist())) == len(known)
