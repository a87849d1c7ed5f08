"""Near-duplicate embeddings by hashing to the E8 lattice.

Each table projects a vector at random to eight dimensions and rounds it to the
nearest point of the E8 lattice, the densest packing there, so that a cell is as
round as a cell can be.  A vector is filed under its own point and under the nearest
of the 240 neighbouring points.  Vectors filed together in any table are compared,
and only cosines of at least ``threshold``, taken in double precision, count.

Equal vectors are collapsed first and large cells are split into blocks, so no task
holds a whole group of copies.  A pair that meets in
several cells is counted in the one with the smallest key.

With the defaults, a pair with a cosine of exactly 0.9 in 64 dimensions is missed
once in about 1,000 and closer pairs less often; a finer ``cell`` with more
``tables`` suits larger collections.  Vectors that are null, zero, or hold null or
non-finite numbers link with nothing, as do vectors of different lengths.  Repeated
ids are rows of their own.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from foodlens.llm.blocks import compare_blocks
from foodlens.llm.components import components
from foodlens.llm.staging import staged

#: Steps to the 240 lattice points around a point.
STEPS = np.array([v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
                 + [tuple(x / 2 for x in v) for v in product((-1, 1), repeat=8) if v.count(-1) % 2 == 0])


def _even_points(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates and an even sum (D8)."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def lattice_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: D8, or D8 shifted by a half."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cell_keys(unit: np.ndarray, tables: int, cell: float, probes: int) -> np.ndarray:
    """Hashed cells of unit vectors: ``probes`` for each table."""
    keys = np.zeros((len(unit), tables, probes), np.int64)
    for t in range(tables):
        x = unit @ np.random.default_rng(t).normal(size=(unit.shape[1], 8)) / cell
        home = lattice_points(x)
        far = -2 * (x - home) @ STEPS.T  # squared distance to each neighbour, but for a constant
        near = np.argsort(far, axis=1, kind="stable")[:, :probes - 1]
        cells = np.concatenate([home[:, None], home[:, None] + STEPS[near]], axis=1)
        twice = np.rint(cells * 2).astype(np.int64).astype(np.uint64)
        h = np.full(twice.shape[:2], t + 1, np.uint64)
        for i in range(8):
            h = (h ^ twice[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        keys[:, t] = h.view(np.int64)
    return keys.reshape(len(unit), -1)


def _pairs(threshold: float):
    """Links within a block: how many rows each row meets for the first time here,
    and an edge to the smallest row it is connected with."""

    def kernel(table: pa.Table):
        ids, copies, key = (table[c].to_numpy() for c in ("id", "copies", "key"))
        sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
        vectors, keys = table["vector"].to_pylist(), np.array(table["keys"].to_pylist(), np.int64)

        def compare(left: np.ndarray, right: np.ndarray):
            for size in np.unique(sizes[left]):
                a, b = left[sizes[left] == size], right[sizes[right] == size]
                if not len(b):
                    continue
                x, y = (np.array([vectors[i] for i in rows], np.float64) for rows in (a, b))
                for unit in (x, y):  # scaled first, as squares of large numbers overflow
                    unit /= np.abs(unit).max(axis=1)[:, None]
                    unit /= np.linalg.norm(unit, axis=1)[:, None]
                i, j = np.nonzero(x @ y.T >= threshold)
                i, j = a[i], b[j]
                if left is right:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                here = key[i[0]]
                first = np.zeros(len(i), bool)
                for start in range(0, len(i), 100_000):
                    p, q = keys[i[start:start + 100_000]], keys[j[start:start + 100_000]]
                    met = np.zeros(p.shape, bool)
                    for k in range(q.shape[1]):
                        met |= p == q[:, k:k + 1]
                    first[start:start + 100_000] = np.where(met, p, np.iinfo(np.int64).max).min(axis=1) == here
                i, j = i[first], j[first]
                if not len(i):
                    continue
                rows, at = np.unique(np.concatenate([i, j]), return_inverse=True)
                p, q = at[:len(i)], at[len(i):]
                links = np.bincount(p, copies[j], len(rows)) + np.bincount(q, copies[i], len(rows))
                root = ids[rows].copy()
                while True:
                    low = np.minimum(root[p], root[q])
                    new = root.copy()
                    np.minimum.at(new, p, low)
                    np.minimum.at(new, q, low)
                    if (new == root).all():
                        break
                    root = new
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(links.astype(np.int64)), pa.array(root)],
                                                 ["id", "links", "root"])

        return compare

    return kernel


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                 tables: int = 8, cell: float = 1.5, probes: int = 3) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest id reachable) and kept."""
    numbers = F.col(vector).cast("array<double>")
    sound = (F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
             & F.exists(numbers, lambda x: x != 0))
    rows = staged(vectors.select(F.col(key).cast("long").alias("vec_id"), F.when(sound, numbers).alias("vector")))
    distinct = staged(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("id is not null"))

    def filed(column: pa.Array) -> pa.Array:
        out: list = [None] * len(column)
        values = column.to_pylist()
        sizes = np.array([len(v) for v in values])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            x = np.array([values[i] for i in at])
            x /= np.abs(x).max(axis=1)[:, None]
            x /= np.linalg.norm(x, axis=1)[:, None]
            for i, keys in zip(at, cell_keys(x, tables, cell, probes)):
                out[i] = keys
        return pa.array(out, pa.list_(pa.int64()))

    keyed = staged(distinct.withColumn("keys", F.arrow_udf(filed, "array<long>")("vector")))
    found = staged(compare_blocks(keyed.withColumn("key", F.explode(F.array_distinct("keys"))), "key", "id", _pairs(threshold),
                                  "id long, links long, root long"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = (distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
