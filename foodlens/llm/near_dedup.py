"""Near-duplicate texts by MinHash signatures and a multi-index Hamming join.

A text is the set of its word shingles.  Its signature holds, for each of many hash
functions, 16 bits of the smallest hash of the set; two sets agree in each symbol
with a probability equal to their similarity.  The first ``CHUNKS * WIDTH`` symbols
are split into chunks.  If two signatures differ there in fewer than ``2 * CHUNKS``
places, then by the pigeonhole principle some chunk differs in one place at most, so
every chunk is filed once for each place that may be wrong, without it.  All pairs
under that distance thus share a key, and most pairs beyond it do too.

Links are confirmed on the full sets.  Texts with equal sets are collapsed first.
Then each text is checked against the first text of each of its keys, which joins a
group of copies with one check a copy; only texts that share a key and are still in
different components are compared with each other, by blocks: signatures first, then
the full sets of texts with a close partner.  Only links leave a block, so large
groups are never expanded into pairs.

Words are what stands between ASCII white space, with A-Z lower-cased.  Texts with
fewer words than a shingle have one shingle, all their words; texts without words
have none and link with nothing.  Rows with equal ids count as one text's copies if
their texts are equal, and a null id gets no links.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from foodlens.llm.blocks import compare_blocks
from foodlens.llm.components import components
from foodlens.llm.key_filter import rows_among
from foodlens.llm.staging import staged

SYMBOLS = 128
CHUNKS, WIDTH = 7, 6
ROW = 250  # shingles that take as much room or time as a row by itself
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of bytes (A-Z as a-z), multipliers by place in a word, and of the hash functions."""
    random = np.random.default_rng(20)
    values = random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    return (values, np.cumprod(np.full(256, 0x5851F42D4C957F2D, np.uint64), dtype=np.uint64),
            random.integers(1, 1 << 63, SYMBOLS, np.uint64) | np.uint64(1))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The set of a text's shingles as sorted 64-bit hashes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    inside = ~_BLANK[data]
    if not inside.any():
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
    values, powers, _ = _tables()
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data))) if starts[0] == 0 else \
        np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    letters = np.where(inside, values[data], np.uint64(0))[starts[0]:]
    long = place >> 8  # words over 256 bytes: another multiplier for each stretch
    letters *= powers[place & 255]
    if long.any():
        letters *= _mixed(long.astype(np.uint64) + _MIX) | np.uint64(1)
    word = _mixed(np.add.reduceat(letters, starts - starts[0]))
    n = min(words, len(word))
    out = np.full(len(word) - n + 1, n, np.uint64)
    for i in range(n):
        out = _mixed(out * _MIX + word[i:len(word) - n + 1 + i])
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of the set under each hash function."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096]
        np.minimum(least, (part[None] * _tables()[2][:, None]).min(axis=1), out=least)
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk without each of its places in turn."""
    own = signatures[:, :CHUNKS * WIDTH].astype(np.uint64).reshape(-1, CHUNKS, WIDTH)
    own = _mixed(own + _MIX * np.arange(1, CHUNKS * WIDTH + 1, dtype=np.uint64).reshape(CHUNKS, WIDTH))
    rest = own.sum(axis=2, keepdims=True) - own
    return _mixed(rest + np.arange(CHUNKS * WIDTH, dtype=np.uint64).reshape(CHUNKS, WIDTH)).view(np.int64).reshape(-1, CHUNKS * WIDTH)


def first_shared(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Number of the first key that each two signatures share, else -1."""
    n = CHUNKS * WIDTH
    off = (p[:, :n] != q[:, :n]).reshape(-1, CHUNKS, WIDTH)
    close = off.sum(axis=2) <= 1
    chunk = close.argmax(axis=1)
    place = off[np.arange(len(p)), chunk].argmax(axis=1)
    return np.where(close.any(axis=1), chunk * WIDTH + place, -1)


def _sketched(words: int):
    def sketch(texts: pa.Array) -> pa.Array:
        n, total, signatures = [], [], []
        for text in texts.to_pylist():
            own = shingles(text, words)
            n.append(len(own))
            total.append((int(_mixed(own).sum()) & 0x7FFFFFFFFFFFFFFF, int(_mixed(own + _MIX).sum()) & 0x7FFFFFFFFFFFFFFF))
            signatures.append(signature(own).tobytes() if len(own) else None)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array([a for a, _ in total], pa.int64()), pa.array([b for _, b in total], pa.int64()),
             pa.array(signatures, pa.binary())], ["n_shingles", "set1", "set2", "signature"])
    return F.arrow_udf(sketch, "struct<n_shingles: long, set1: long, set2: long, signature: binary>").asNondeterministic()


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _keys(column: pa.Array) -> pa.Array:
    return pa.array(list(index_keys(_signatures(column))), pa.list_(pa.int64())) if len(column) else pa.array([], pa.list_(pa.int64()))


def _distance(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array((_signatures(left) != _signatures(right)).sum(axis=1) if len(left) else [], pa.int32())


def _close_pairs(table: pa.Table, most: int, percent: int):
    """For two groups of rows that share a key: the row numbers of pairs with close
    signatures that are in different components and have no earlier key in common."""
    ids, sizes, parts, number = (table[c].to_numpy() for c in ("id", "n_shingles", "component_id", "key_no"))
    signatures = _signatures(table["signature"])

    def pairs(left: np.ndarray, right: np.ndarray):
        for start in range(0, len(left), 64):
            a = left[start:start + 64]
            fits = parts[a][:, None] != parts[right]
            small, large = np.minimum(sizes[a][:, None], sizes[right]), np.maximum(sizes[a][:, None], sizes[right])
            fits &= 100 * small >= percent * large
            if left is right:
                fits &= ids[a][:, None] < ids[right]
            i, j = np.nonzero(fits)
            i, j = a[i], right[j]
            for at in range(0, len(i), 50_000):
                p, q = i[at:at + 50_000], j[at:at + 50_000]
                close = (signatures[p] != signatures[q]).sum(axis=1) <= most
                p, q = p[close], q[close]
                first = first_shared(signatures[p], signatures[q]) == number[p]
                if first.any():
                    yield p[first], q[first]

    return pairs


def _with_partner(most: int, percent: int):
    """Kernel: the texts that have a close partner at a key, once for each key."""

    def kernel(table: pa.Table):
        pairs = _close_pairs(table, most, percent)
        ids, keys = table["id"].to_numpy(), table["key"].to_numpy()

        def compare(left: np.ndarray, right: np.ndarray):
            for p, q in pairs(left, right):
                rows = np.unique(np.concatenate([p, q]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(keys[rows])], ["id", "key"])

        return compare

    return kernel


def _linked(most: int, percent: int):
    """Kernel: close pairs whose full sets are similar enough."""

    def kernel(table: pa.Table):
        pairs = _close_pairs(table, most, percent)
        ids, column = table["id"].to_numpy(), table["set"].combine_chunks()
        values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        sizes = np.diff(offsets)

        def compare(left: np.ndarray, right: np.ndarray):
            for p, q in pairs(left, right):
                order = np.argsort(p, kind="stable")
                p, q = p[order], q[order]
                for group in np.split(np.arange(len(p)), np.flatnonzero(np.diff(p)) + 1):
                    one, others = p[group[0]], q[group]
                    own = values[offsets[one]:offsets[one + 1]]
                    rest = np.concatenate([values[offsets[o]:offsets[o + 1]] for o in others])
                    found = own[np.minimum(np.searchsorted(own, rest), len(own) - 1)] == rest
                    both = np.add.reduceat(found, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                    good = others[100 * both >= percent * (len(own) + sizes[others] - both)]
                    if len(good):
                        one = np.full(len(good), ids[one])
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, ids[good])), pa.array(np.maximum(one, ids[good]))], ["a", "b"])

        return compare

    return kernel


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest id
    reachable over links) and kept.  Texts link if they share at least ``percent``
    percent of the shingles of both."""
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = staged(docs.select("doc_id", _sketched(words)("text").alias("s")).select("doc_id", "s.*"))
    same = ["n_shingles", "set1", "set2"]
    texts = staged(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.any_value("signature").alias("signature")))
    # Of the symbols, a share of 1 - similarity differs, give or take four deviations.
    apart = 1 - percent / 100
    most = int(SYMBOLS * apart + 4 * (SYMBOLS * apart * (1 - apart)) ** 0.5) + 1

    filed = texts.select("id", F.posexplode(F.arrow_udf(_keys, "array<long>")("signature")).alias("key_no", "key"))
    shared = staged(filed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    filed = staged(rows_among(filed, "key", shared, "key").join(shared, "key"))

    def sets_of(ids: DataFrame) -> DataFrame:
        """The full sets of the texts named in ``id``, sorted."""
        ids = staged(ids.join(texts, "id").select("id", "n_shingles"))
        hashed = F.arrow_udf(lambda t: pa.array([np.sort(shingles(x, words).view(np.int64)) for x in t.to_pylist()],
                                                pa.list_(pa.int64())), "array<long>").asNondeterministic()
        found = rows_among(docs, "doc_id", ids, "id").join(ids, F.col("doc_id") == F.col("id")).select("id", "n_shingles", hashed("text").alias("set"))
        return staged(found.where(F.size("set") == F.col("n_shingles")).dropDuplicates(["id"]).select("id", "set"))

    pairs = signed = staged(filed.where("first != id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    for side in ("a", "b"):
        own = texts.select(F.col("id").alias(side), F.col("signature").alias(f"{side}_signature"))
        signed = signed.join(rows_among(own, side, pairs, side), side)
    pairs = staged(signed.where(F.arrow_udf(_distance, "int")("a_signature", "b_signature") <= most).select("a", "b"))
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    checked = pairs
    for side in ("a", "b"):
        checked = checked.join(sets.select(F.col("id").alias(side), F.col("set").alias(f"{side}_set")), side)
    both = F.size(F.array_intersect("a_set", "b_set"))
    links = staged(checked.where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))

    groups = components(links).withColumnRenamed("node", "id")
    open_texts = filed.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    open_keys = open_texts.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low != high")
    rest = staged(open_texts.join(open_keys.select("key"), "key").select("id", "key", "key_no", "component_id")
                  .join(texts.select("id", "n_shingles", "signature"), "id"))
    close = staged(compare_blocks(rest, "key", "id", _with_partner(most, percent), "id long, key long").distinct())
    rest = staged(rest.join(close, ["id", "key"]).join(sets_of(close.select("id").distinct()), "id"))
    links = links.unionByName(staged(compare_blocks(
        rest, "key", "id", _linked(most, percent), "a long, b long", f"n_shingles + {ROW}", most=200 * 2 * ROW, bin_size=2000 * 2 * ROW)))

    groups = texts.select(*same, "id").join(components(links).withColumnRenamed("node", "id"), "id", "left").select(
        *same, F.coalesce("component_id", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
