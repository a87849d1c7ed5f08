"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it.  For
every positive, its hard negatives are the rows of other labels that score highest
among those whose score lies in a window below the positive's.

Candidates are dealt into blocks of bounded size, and every block meets every block of
anchors.  Within a block each dimension has its candidates in order.  An anchor reads
these lists from the end that its sign favours, scores each candidate it comes upon in
full, and stops once no unread candidate can match the worst score it keeps: the sum of
its products with the values it has reached bounds them all.  The best of all blocks
are then merged, so the result is that of comparing every anchor with every row.

Scores are inner products of whole numbers: a component ``x`` counts as
``floor(scale * x)``.  Ties go to the smaller id.  Rows without an id, a label or a
vector, and vectors that are empty or hold a null or non-finite component, take no
part; vectors of different lengths never meet.  Of rows that share an id one takes
part.  Scores are exact; one beyond 64 bits counts as the greatest or least of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.llm.staging import staged

CANDIDATES = 8192  # rows of a block of candidates, on average
ANCHORS = 1024  # rows of a block of anchors
READS = (1 / 64, 1 / 8, 1)  # how far the lists are read before each look at the threshold
EXACT = 2.0 ** 53  # up to here, sums of whole numbers are exact as doubles
LEAST, MOST = -2 ** 63, 2 ** 63 - 1


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)``, as doubles if every score is exact that way, else as
    Python's integers."""
    most = np.abs(vectors).max(initial=0) * scale + 1
    if most * most * vectors.shape[1] < EXACT:
        return np.floor(vectors * scale)
    exact = [[int(x) * scale if abs(x) >= EXACT else int(np.floor(x * scale)) for x in row] for row in vectors.tolist()]
    return np.array(exact, object).reshape(vectors.shape)


class SortedBlock:
    """Candidates of one block, in order along every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """``(score, id)`` of the first ``k`` allowed rows of each window of scores, best
        first.  Both ends belong to a window."""
        size, used = len(self.ids), np.flatnonzero(anchor != 0)
        weights, unread = anchor[used], allowed.copy()
        scores, rows, low = np.empty(0, self.vectors.dtype), np.empty(0, int), 0
        for share in READS:
            high = int(np.ceil(share * size))
            depth = np.arange(low, high)[:, None]
            met = np.zeros(size, bool)
            met[self.order[np.where(weights < 0, depth, size - 1 - depth), used].ravel()] = True
            new = np.flatnonzero(unread & (met | (high == size)))
            unread[new] = False
            scores, rows, low = np.concatenate([scores, self.vectors[new] @ anchor]), np.concatenate([rows, new]), high
            if scores.dtype == object:
                scores = np.array([min(max(s, LEAST), MOST) for s in scores], object)
            reached = self.order[np.where(weights < 0, high - 1, size - high), used]
            threshold = (self.vectors[reached, used] * weights).sum()
            found, ended = [], True
            for least, most in windows:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                if len(inside) > k:
                    inside = inside[scores[inside] >= np.sort(scores[inside])[-k]]
                found.append(sorted(((int(scores[i]), int(self.ids[rows[i]])) for i in inside), key=lambda x: (-x[0], x[1]))[:k])
                ended &= bool(threshold < (found[-1][-1][0] if len(found[-1]) == k else least))
            if ended:
                break
        return found


def _in_blocks(rows: DataFrame, anchors: DataFrame, same_label: bool, scale: int, k: int) -> DataFrame:
    """``(anchor_id, window, score, id)``: the first ``k`` rows of each anchor's
    windows in every block of candidates, of its own label or of all others."""
    blocks = rows.count() // CANDIDATES + 1
    anchor_blocks = anchors.count() // ANCHORS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    at = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    nothing = F.lit(None).cast("array<struct<least: bigint, most: bigint>>")
    both = (rows.select("id", "label", "vector", nothing.alias("windows"), at(blocks).alias("block"), every(anchor_blocks).alias("anchors"))
            .unionByName(anchors.select("id", "label", "vector", "windows", at(anchor_blocks).alias("anchors"), every(blocks).alias("block"))))

    def searched(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        windows, lists = table["windows"].to_pylist(), table["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        starts, values, out = np.cumsum(lengths) - lengths, lists.flatten().to_numpy(), []
        is_anchor = np.array([w is not None for w in windows], bool)
        for length in np.unique(lengths[is_anchor]):
            of_length = np.flatnonzero(lengths == length)
            vectors = whole_numbers(values[starts[of_length][:, None] + np.arange(length)], scale)
            held = ~is_anchor[of_length]
            own = labels[of_length]
            if same_label:
                blocks_of = {label: np.flatnonzero(held & (own == label)) for label in np.unique(own[~held])}
            else:
                blocks_of = {None: np.flatnonzero(held)}
            for label, of in blocks_of.items():
                if not len(of):
                    continue
                block, theirs = SortedBlock(ids[of_length[of]], vectors[of]), own[of]
                for i in np.flatnonzero(~held & ((own == label) | (not same_label))):
                    anchor = of_length[i]
                    allowed = block.ids != ids[anchor] if same_label else theirs != own[i]
                    spans = [(w["least"], w["most"]) for w in windows[anchor]]
                    for number, rows_found in enumerate(block.best(vectors[i], allowed, spans, k)):
                        out += [(ids[anchor], number, *found) for found in rows_found]
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        ["anchor_id", "window", "score", "id"])

    return both.groupBy("block", "anchors").applyInArrow(searched, "anchor_id long, window int, score long, id long")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each key with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label: Column | None = None,
                   vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` is a condition on ``id``.  ``label`` is an expression over ``rows``
    (default: the column ``label``).  A negative's score lies between the two
    percentages of ``window`` of its positive's.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (rows.select(F.col(id_col).cast("long").alias("id"), (F.col("label") if label is None else label).cast("long").alias("label"), vector.alias("vector"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.coalesce(sound, F.lit(False))))
    once = staged(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("id", "_row.*"))
    anchors = once.where(is_anchor)

    anywhere = F.array(F.struct(F.lit(LEAST).alias("least"), F.lit(MOST).alias("most")))
    near = _first(_in_blocks(once, anchors.withColumn("windows", anywhere), True, scale, positives), ["anchor_id"], positives)
    least, most = (F.lit(share).cast("decimal(20,0)") * F.col("score") for share in window)
    span = F.struct(F.ceil(least / 100).cast("long").alias("least"), F.floor(most / 100).cast("long").alias("most"))
    wanted = staged(near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), span.alias("span")))).alias("_near")))
    windowed = anchors.join(wanted.withColumnRenamed("anchor_id", "id"), "id").withColumn("windows", F.col("_near.span"))
    found = _first(_in_blocks(once, windowed, False, scale, negatives), ["anchor_id", "window"], negatives)
    positive = F.get("_near", F.col("window"))
    return found.join(wanted, "anchor_id").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))
