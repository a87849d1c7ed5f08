"""Each text operator against a plain Python version, on small made-up rows."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from foodlens.llm import (
    exact_dedup, language_id, license_scan, line_dedup, near_dedup, sentence_pieces, token_counts)

ODD_TEXTS = [None, "", " ", "a", "  two  blanks ", "line\nbreak\r\n\ttab", "it's I'LL 're", "ΑΣ İstanbul é é ﬁ", "日本語 テスト 4५", "▁ \x00 \x1c\x85",
             "<|endoftext|> x<|startoftext|>", "🎉!!! ...", "x" * 5000, "word " * 3000]


def docs(spark, rows):
    """Rows (doc_id, text) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, key string, component_id long")


def test_pieces_decode_to_the_text_and_depend_on_the_key_only(spark, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = docs(spark, list(enumerate(ODD_TEXTS)) + [(1, "sampled segmentations vary"), (1, "sampled segmentations vary")])
    out = rows.withColumn("ids", sentence_pieces.encode(spark, model, F.col("doc_id"), F.col("text"), sharpness=0.1))
    found = out.withColumn("back", sentence_pieces.decode(spark, model, F.col("ids"))).collect()
    assert [r.back for r in found] == [r.text for r in found]
    again = sorted((r.doc_id, r.text or "", r.ids or []) for r in out.repartition(5).collect())
    assert again == sorted((r.doc_id, r.text or "", r.ids or []) for r in found)


def test_pieces_are_drawn_by_their_weight(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        model = sentence_pieces.PieceModel(f.read(), 0.3)
    seen = defaultdict(int)
    for ids in model.encode_all(["ab"] * 4000, range(4000), 1):
        seen[tuple(model.texts[i] for i in ids)] += 1
    weight = {t: w for t, w in zip((model.texts[i] for i in model.ids), model.weights)}
    ways = [(b" ab",), (b" a", b"b"), (b" ", b"ab"), (b" ", b"a", b"b")]
    mass = [float(__import__("math").prod(weight.get(p, 0) for p in way)) for way in ways]
    for way, m in zip(ways, mass):
        assert abs(seen[way] / 4000 - m / sum(mass)) < 0.04


def test_long_words_are_drawn_like_short_ones(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        model = sentence_pieces.PieceModel(f.read(), 0.3)
    pick = random.Random(4)
    texts = ["".join(pick.choice(["nation", "al", "x", "日本", "é", "🎉" * 20]) for _ in range(n)) for n in (1, 2, 5, 40, 150)] + ["a b"]
    want = [ids.tolist() for ids in model.encode_all(texts * 3, range(18), 1)]
    monkeypatch.setattr(sentence_pieces, "LONG", 0)
    assert [ids.tolist() for ids in model.encode_all(texts * 3, range(18), 1)] == want
    assert [model.decode(ids) for ids in want] == texts * 3


def test_pieces_come_while_texts_are_read(tokenizer_dir, monkeypatch):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        model = sentence_pieces.PieceModel(f.read(), 0.3)
    monkeypatch.setattr(sentence_pieces, "SLICE_CHARS", 100)
    read = []
    texts = (read.append(i) or f"text number {i}" for i in range(1000))
    found = model.encode_all(texts, range(1000), 0)
    assert model.decode(next(found).tolist()) == "text number 0" and len(read) < 20
    assert [model.decode(ids.tolist()) for ids in found] == [f"text number {i}" for i in range(1, 1000)]


def test_token_counts_equal_the_tokenizer(spark, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = docs(spark, enumerate(ODD_TEXTS)).select("text", token_counts.token_count(spark, path, F.col("text")).alias("n")).collect()
    assert [r.n for r in got] == [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in got]


@pytest.mark.parametrize("huge", [exact_dedup.HUGE, 8])
def test_exact_duplicates_against_plain_grouping(spark, monkeypatch, huge):
    monkeypatch.setattr(exact_dedup, "HUGE", huge)
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(50, "a b"), (51, "a  b"), (52, "ab"), (52, "ab"), (53, "x" * 70_000), (55, "x" * 70_000 + " "), (56, " " * 20), (54, "x" * 69_999 + "y")]
    groups = defaultdict(list)
    squeezed = lambda t: "".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")
    for i, t in rows:
        groups[squeezed(t)].append((-len(t or ""), i))
    want = sorted((i, min(groups[squeezed(t)])[1], len(groups[squeezed(t)]), hashlib.sha256(squeezed(t).encode()).hexdigest()) for i, t in rows)
    got = exact_dedup.exact_duplicates(docs(spark, rows))
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got.collect()) == want
    assert exact_dedup.exact_duplicates(docs(spark, rows).limit(0)).count() == 0


def test_fingerprints_combine_and_notice_order():
    prime, base = exact_dedup.PRIMES[0]
    data = bytes(range(256)) * 40
    left, right = data[:5000], data[5000:]
    parts = [exact_dedup.chunk_hash(p, prime, base) for p in (left, right)]
    assert exact_dedup.combined(*parts, len(right), prime, base) == exact_dedup.chunk_hash(data, prime, base)
    assert exact_dedup.fingerprint(b"ab") != exact_dedup.fingerprint(b"ba")


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return a == b
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


@pytest.mark.parametrize("min_chars", [0, 20])
def test_repeated_lines_against_all_pairs(spark, min_chars):
    pick = random.Random(3)
    rows = [(None, None), (None, "alpha beta gamma delta x"), (101, "")]
    for i in range(60):
        lines = []
        for _ in range(pick.randrange(5)):
            line = pick.choice(["alpha beta gamma delta x", "one two three four five", "short", "aab", "é", "", " \t"])
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(line) + 1)
                line = line[:at] + pick.choice(["", "a", "z"]) + line[at + pick.randrange(2):]
            lines.append(line)
        rows.append((i, "\n".join(lines)))
    rows.append(rows[5])
    lines = [((i is not None, i or 0), n, x) for i, t in rows if t is not None for n, x in enumerate(t.split("\n"))]
    same = lambda x, y: x.strip() and y.strip() and (x == y or min(len(x), len(y)) >= min_chars and within_one_edit(x, y))
    want = sorted((i, n, min([(i, n)] + [(j, m) for j, m, y in lines if (j, m) < (i, n) and same(x, y)])) for i, n, x in lines)
    place = lambda i, n: ((i is not None, i or 0), n)
    got = line_dedup.repeated_lines(docs(spark, rows), min_chars=min_chars).collect()
    assert sorted((*place(r.doc_id, r.line_no), place(r.first_doc_id, r.first_line_no)) for r in got) == want
    kept = line_dedup.without_repeated_lines(docs(spark, [(1, "a first line of some length"), (2, "a first line of some length"), (3, None), (4, "")]))
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(1, "a first line of some length")]
    assert kept.count() == 3 and kept.columns == ["doc_id", "text", "key", "component_id"]


def test_short_repeated_lines_leave_no_stub(spark):
    copy = "Menu\n\na line of more than twenty characters\nShare"
    kept = line_dedup.without_repeated_lines(docs(spark, [(1, copy), (2, copy), (3, "Menu\nMend")]), min_chars=20)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, copy), (3, "Mend")]


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_against_all_pairs(spark, words, percent):
    pick = random.Random(words)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[pick.choice(vocabulary) for _ in range(pick.choice([6, 60, 200]))] for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for i in range(20, 200):
        text = list(pick.choice(bases))
        for _ in range(pick.randrange(5)):
            text[pick.randrange(len(text))] = pick.choice(vocabulary).upper()
        rows.append((i, " ".join(text)))
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in rows:
        w = [x for x in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in (t or "").translate(upper)).split(" ") if x]
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = near_dedup.near_duplicates(docs(spark, rows), words=words, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == sorted((i, len(sets[i]), root[i], root[i] == i) for i in sets)
    assert near_dedup.near_duplicates(docs(spark, []), words=words, percent=percent).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    pick = random.Random(1)
    syllables = {"aa": ["thr", "ing", "and", "wh"], "bb": ["eux", "tion", "que", "ou"], "cc": ["жи", "ста", "ро"]}
    text = lambda lang, n=40: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)] + [(999, None, "aa"), (998, "x", None)]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [lang for lang, _, _ in model.languages_of([text(x) for x in ("aa", "bb", "cc")] * 20)] == ["aa", "bb", "cc"] * 20
    lang, score, spans = model.languages_of([text("aa", 30) + " " + text("bb", 20)])[0]
    assert lang == "aa" and 0.4 < score < 0.8 and [s[0] for s in spans] == ["aa", "bb"]
    found = docs(spark, enumerate(ODD_TEXTS)).select("text", language_id.language(docs(spark, []), model, F.col("text")).alias("f")).collect()
    learned = lambda c: c.isalpha() and c not in "日本語テスト"  # Latin or Cyrillic, or next to it
    assert all((r.f.lang == "und") == (not any(learned(c) for c in r.text or "")) for r in found)


def test_scripts_that_no_language_uses_lower_the_score(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the thing and other", "aa"), ("une question ou deux", "bb")] * 5)]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages_of(["这是 一个 测试", "это проверка"]) == [("und", 0.0, [("und", 3)]), ("und", 0.0, [("und", 2)])]
    assert model.languages_of(["the thing проверка"]) == [("aa", 0.5, [("aa", 2), ("und", 1)])]


def test_licenses_come_from_the_text_or_the_nearest_directory(spark):
    notice = {name: text for name, text in license_scan.NOTICES}
    rows = [("a/LICENSE", notice["MIT"]), ("a/b/COPYING.txt", notice["GPL-3.0"]), ("a/x.py", "code"), ("a/b/c/y.py", None),
            ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("top.py", "the license of this is unclear"), (None, notice["CC-BY-NC-4.0"])]
    df = spark.createDataFrame([(i, p, t, "") for i, (p, t) in enumerate(rows)], "doc_id int, path string, text string, license string")
    got = sorted((r.doc_id, r.license, r.stated_in) for r in license_scan.license_of_files(df).collect())
    assert got == [(0, "MIT", "a/LICENSE"), (1, "GPL-3.0", "a/b/COPYING.txt"), (2, "MIT", "a/LICENSE"), (3, "GPL-3.0", "a/b/COPYING.txt"),
                   (4, "Apache-2.0", "a/b/z.py"), (5, None, None), (6, "CC-BY-NC-4.0", None)]
