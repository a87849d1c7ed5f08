"""Packed sequences against the tokenizer's own ids; the texts are made up."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from foodlens.llm import packing

END = 2


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def _texts():
    words = ["Rice", "wheat", "l'été", "I'm", "3,5%", "<|endoftext|>", "x.", "naïve", "İstanbul", "小麦", "a\tb\r\nc", ""]
    pick = random.Random(3)
    return [None, "", " ", "\n\t", *(" ".join(pick.choices(words, k=n)) for n in [1, 2, 5, 40, 300, 9000] * 12), "y" * 20_000]


def test_every_id_lies_in_one_piece_and_windows_are_full(spark, tokenizer):
    texts = _texts()
    rows = [(i, t, "", 0) for i, t in enumerate(texts)] + [(5, texts[5], "", 0), (None, "rice", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, _group int")
    library = Tokenizer.from_file(tokenizer)
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [END] for i, t, *_ in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer, END).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        assert ids == want[r.doc_id][r.start:r.start + r.length]
        pieces[r.doc_id] += range(r.start, r.start + r.length)
        sequences[r.sequence_id].append((r.offset, r.length, r.context, r.step))
    copies = {i: 1 + (i == 5) for i in want}
    assert {i: sorted(p) for i, p in pieces.items()} == {i: sorted([*range(len(w))] * copies[i]) for i, w in want.items()}
    padding = 0
    for held in sequences.values():
        held.sort()
        assert [o for o, *_ in held] == np.cumsum([0] + [n for _, n, *_ in held])[:-1].tolist()
        assert len({(c, s) for *_, c, s in held}) == 1
        padding += held[0][2] - sum(n for _, n, *_ in held)
    assert 0 <= padding < 4096 + 4 * len(sequences)


def test_shorter_documents_fill_the_gaps_of_longer_ones():
    packed = packing.pack([(i, 0, n) for i, n in enumerate([3000, 1000, 96, 700, 324, 512])])
    assert packed == [(4096, [(0, 0, 3000), (1, 0, 1000), (2, 0, 96)]), (1024, [(3, 0, 700), (4, 0, 324)]), (512, [(5, 0, 512)])]


def test_steps_hold_as_much_attention_each():
    pick = random.Random(1)
    packed = packing.pack([(i, 0, pick.choice([30, 200, 900, 4000])) for i in range(4000)])
    cost = defaultdict(lambda: defaultdict(int))
    for (context, window), step in zip(packed, packing._steps(packed, 1 << 16)):
        cost[context][step] += sum(n * n for *_, n in window)
    full = sorted(cost[4096].values())
    assert full[-1] < 1.3 * full[0]


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer, END).count() == 0
