"""Exact duplicates by composable fingerprints and a chunkwise comparison.

A text's fingerprint is a polynomial in its bytes, modulo a prime.  Chunks are
hashed on their own and combined by shifting the left hash by the length of the
right one, ``h(ab) = h(a) * r ** len(b) + h(b)``.  The chunks of huge documents are
hashed side by side in many tasks, each distinct one once.  Texts with equal fingerprints and lengths are then compared
byte for byte: every chunk position of a group must have the same smallest and
largest chunk.  Both are found where the chunks are read, so of thousands of
copies only one or two chunks a task are shuffled.  A group that differs
somewhere (a collision) is told apart by the SHA-256 of its texts.

Texts count as equal when they are the same without ASCII white space; null
counts as empty.  Of equal texts the one with the most characters stays, then
the smallest id.  Repeated ids are rows of their own with equal decisions, and a
null id comes last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from foodlens.llm.key_filter import rows_among
from foodlens.llm.staging import staged

BLANKS = " \t\n\x0b\x0c\r"
CHUNK = 1 << 16  # bytes hashed or compared at a time
HUGE = 1 << 24  # bytes from which a text's chunks are shared out between tasks
PRIMES = ((2147483647, 48271), (2147483629, 69621))  # modulus and base of either half
HASHED = "struct<fingerprint: bigint, n_bytes: bigint, sha: binary>"
_FOLD = 1 << 12
_WITHOUT = {ord(c): None for c in BLANKS}


@lru_cache(maxsize=None)
def _powers(prime: int, base: int) -> np.ndarray:
    """base ** (n - 1), ..., base ** 0 modulo prime for a whole fold."""
    out = np.ones(_FOLD, np.int64)
    for i in range(1, _FOLD):
        out[i] = out[i - 1] * base % prime
    return out[::-1].copy()


def chunk_hash(chunk: bytes, prime: int, base: int) -> int:
    """Polynomial hash of a chunk; bytes count from 1, so zeros matter."""
    values = np.frombuffer(chunk, np.uint8).astype(np.int64) + 1
    powers = _powers(prime, base)
    short = len(values) % _FOLD
    h = int(values[:short] @ powers[_FOLD - short:]) % prime if short else 0
    if len(values) > short:
        step = int(powers[0]) * base % prime
        for part in (values[short:].reshape(-1, _FOLD) @ powers).tolist():
            h = (h * step + part) % prime
    return h


def combined(left: int, right: int, right_length: int, prime: int, base: int) -> int:
    """Hash of two neighbouring parts from the hashes of each."""
    return (left * pow(base, right_length, prime) + right) % prime


def chunk_hashes(chunk: bytes) -> tuple[int, int, int]:
    """Length of a chunk and its hash by either prime."""
    return len(chunk), *(chunk_hash(chunk, prime, base) for prime, base in PRIMES)


def joined(parts: Iterable[tuple[int, int, int]]) -> int:
    """62-bit fingerprint of a text from the ``chunk_hashes`` of its chunks, in order."""
    high = low = 0
    for size, *hashes in parts:
        high, low = (combined(h, own, size, *prime) for h, own, prime in zip((high, low), hashes, PRIMES))
    return high << 31 | low


def fingerprint(data: bytes) -> int:
    """62-bit fingerprint of any number of chunks."""
    return joined(chunk_hashes(data[i:i + CHUNK]) for i in range(0, len(data), CHUNK))


def _hashed(texts: pa.Array) -> pa.Array:
    rows = [(t or "").translate(_WITHOUT).encode() if t and not t.isascii()
            else (t or "").encode().translate(None, BLANKS.encode()) for t in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([fingerprint(r) for r in rows], pa.int64()),
         pa.array(map(len, rows), pa.int64()),
         pa.array([hashlib.sha256(r).digest() for r in rows], pa.binary())],
        ["fingerprint", "n_bytes", "sha"])


def _bytes(text: Column) -> Column:
    """The bytes of a text without white space."""
    return F.encode(F.translate(F.coalesce(text, F.lit("")), BLANKS, ""), "utf-8")


def _chunks(text: Column) -> Column:
    """The bytes of a text without white space, cut into (position, chunk)."""
    data = _bytes(text)
    cuts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.octet_length(data) - 1) / CHUNK)).cast("int"))
    return F.transform(cuts, lambda i: F.struct(
        i.alias("at"), F.substring(data, i * CHUNK + 1, F.lit(CHUNK)).alias("chunk")))


def _huge_hashes(texts: DataFrame) -> DataFrame:
    """Fingerprints of huge texts.  Their chunks are dealt over all tasks; equal texts
    have equal SHA-256, so of copies each chunk is hashed once."""
    data = _bytes(F.col("text"))
    texts = texts.withColumn("sha", F.unhex(F.sha2(data, 256)))
    chunks = texts.select("sha", F.explode(_chunks(F.col("text"))).alias("c")).groupBy("sha", "c.at").agg(
        F.min("c.chunk").alias("chunk"))
    part = F.arrow_udf(lambda column: pa.array([chunk_hashes(c) for c in column.to_pylist()], pa.list_(pa.int64())), "array<long>")
    whole = F.arrow_udf(lambda column: pa.array([joined(p) for p in column.to_pylist()], pa.int64()), "long")
    parts = chunks.select("sha", F.struct("at", part("chunk").alias("hashes")).alias("part")).groupBy("sha").agg(
        F.array_sort(F.collect_list("part")).alias("parts"))
    prints = parts.select("sha", whole("parts.hashes").alias("fingerprint"))
    return texts.select("doc_id", "n_points", F.octet_length(data).cast("long").alias("n_bytes"), "sha").join(prints, "sha")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumn("n_points", F.length(F.coalesce("text", F.lit(""))).cast("long"))
    huge = F.coalesce(F.octet_length("text") > HUGE, F.lit(False))
    hashes = staged(docs.select("doc_id", "n_points", huge.alias("huge"), F.arrow_udf(_hashed, HASHED)(
        F.when(~huge, F.col("text"))).alias("h")).select("doc_id", "n_points", "huge", "h.*"))
    if not hashes.where("huge").isEmpty():
        hashes = hashes.where("not huge").drop("huge").unionByName(staged(_huge_hashes(docs.where(huge))))
    same = ["fingerprint", "n_bytes"]
    shared = hashes.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, as they pick the texts to compare; all other texts stay in place.
    candidates = staged(hashes.join(shared, same).select("doc_id", *same).distinct())
    differing = (rows_among(docs, "doc_id", candidates, "doc_id").join(candidates, "doc_id")
                 .select(*same, F.explode(_chunks(F.col("text"))).alias("c"))
                 .groupBy(*same, "c.at").agg((F.min("c.chunk") != F.max("c.chunk")).alias("differs"))
                 .where("differs").select(*same, "differs").distinct())
    groups = hashes.join(differing, same, "left").withColumn(
        "told", F.when(F.col("differs"), F.col("sha")).otherwise(F.lit(b"")))
    best = F.max(F.struct("n_points", F.col("doc_id").isNotNull(), -F.col("doc_id")))
    winners = groups.groupBy(*same, "told").agg(F.count("*").alias("group_size"), best.alias("best"))
    rest = groups.join(winners, [*same, "told"])
    keep_id = -F.col("best.col3")
    return rest.select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
