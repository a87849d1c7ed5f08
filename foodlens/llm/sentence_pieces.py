"""Sampled SentencePiece segmentation, and lossless decoding.

``encode`` draws one segmentation of each text from all segmentations that the
vocabulary allows.  A forward pass over the lattice of pieces sums the weights
of every way to reach a position; walking back from the end then samples each
piece in proportion to the weight that ends there, so whole segmentations come
out with their exact probabilities.  Every draw is a hash of the row's key, the
seed and the position, so a row always gets the same segmentation, however the
table is partitioned and however often a task runs.

Pieces hold a space only at their start, so the lattice falls apart at every
word and equal words share one forward pass.  Characters without a piece, and a
literal U+2581 (which pieces use for the space), become byte pieces; decoding
therefore returns every text exactly.

Null texts give null pieces, an empty text gives no pieces.  A null key draws
as key 0.  Both functions build columns, so other columns never matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession, functions as F

SPACE = "▁"
LONG = 1000  # characters from which a word's positions are worked out together
SLICE_CHARS = 1_000_000  # characters whose lattices are in memory at once
_HASH = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNITS = re.compile(r" *[^ ]+| +")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Splitmix64: well spread 64-bit values from any integers."""
    x = x + _MIX
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(seed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 for each place of a row with this seed."""
    return ((_mixed(seed ^ _mixed(places.astype(np.uint64))) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


def running_shares(weight: np.ndarray) -> np.ndarray:
    """The forward pass over one long word: from the weight of the piece of each length
    that ends at each position to its running share of all ways to get there.

    Only the weight of all ways to a position depends on the position before, so that
    is summed step by step over the pieces there are, and the shares follow at once."""
    n, widest = weight.shape
    end, length = np.nonzero(weight)
    cuts = np.searchsorted(end, np.arange(n + 1)).tolist()
    pieces = list(zip(length.tolist(), weight[end, length].tolist()))
    recent, growth = [0.0] * (widest - 1) + [1.0], np.empty(n)
    for p in range(n):  # recent[-1 - k]: weight of all ways to k characters before
        total = 0.0
        for k, w in pieces[cuts[p]:cuts[p + 1]]:
            total += w * recent[-1 - k]
        growth[p] = total / recent[-1]
        recent.append(total)
        if len(recent) > 8 * widest or total < 1e-150:
            recent = [x / total for x in recent[-widest:]]
    reach = np.zeros((n, widest))
    reach[:, 0] = 1
    for k in range(1, widest):
        reach[k:, k] = reach[k:, k - 1] / growth[:n - k]
    return np.cumsum(weight * reach, axis=1) / growth[:, None]


class PieceModel:
    """The pieces of a SentencePiece model with sampling weights.

    BPE models score a piece by its merge rank, not its probability, so the
    weight follows Zipf's law over the ranks, ``(rank + 1) ** -sharpness``.
    """

    def __init__(self, model: bytes, sharpness: float):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.vocab_size()
        self.texts: list[bytes] = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        pieces, rank = {}, 0
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value], self.texts[i] = i, bytes([value])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                rank += 1
                pieces[piece.replace(SPACE, " ")] = (i, (rank + 1.0) ** -sharpness)
                self.texts[i] = piece.replace(SPACE, " ").encode()
        self.size, self.longest = size, max(map(len, pieces))
        self.unknown = (size + 1.0) ** (-2 * sharpness)
        hashes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * int(_HASH) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[k] = h
        slots = (hashes * _MIX) >> np.uint64(44)
        order = np.argsort(slots, kind="stable")
        slots = slots[order]
        self.hashes = np.append(hashes[order], np.zeros(8, np.uint64))
        self.ids = np.array([i for i, _ in pieces.values()], np.int32)[order]
        self.weights = np.array([w for _, w in pieces.values()], np.float32)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[slots] = True
        self.first = np.zeros(1 << 20, np.int32)
        self.first[slots[::-1]] = np.arange(len(slots), dtype=np.int32)[::-1]
        self.fullest = int(np.unique(slots, return_counts=True)[1].max())

    def lattice(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For equally long words, one a row: for each end position the running
        share of the pieces by length, and the pieces' codes."""
        words, n = codes.shape
        widest = min(n, self.longest)
        weight = np.zeros((words, n, widest), np.float32)
        piece = np.zeros((words, n, widest), np.int32)
        weight[:, :, 0] = self.unknown
        piece[:, :, 0] = self.size + codes
        own = codes.astype(np.uint64) + np.uint64(1)
        for k in range(widest):
            h = own if k == 0 else own[:, k:] + h[:, :-1] * _HASH
            slots = ((h * _MIX) >> np.uint64(44)).astype(np.int32)
            row, end = np.nonzero(self.maybe[slots])
            found, at = h[row, end], self.first[slots[row, end]]
            for _ in range(self.fullest - 1):
                at += self.hashes[at] != found
            same = self.hashes[at] == found
            row, end, at = row[same], end[same] + k, at[same]
            weight[row, end, k] = self.weights[at]
            piece[row, end, k] = self.ids[at]
        if n > LONG:
            for own in weight:
                own[:] = running_shares(own)
            return weight, piece
        reach = np.zeros((words, widest))  # of many rare characters too large for single precision
        reach[:, 0] = 1
        for p in range(n):  # reach[:, k]: weight of all ways to k characters before the end
            ways = np.cumsum(weight[:, p] * reach, axis=1)
            total = ways[:, -1:]
            weight[:, p] = ways / total
            reach[:, 1:] = reach[:, :-1] / total
            reach[:, 0] = 1
        return weight, piece

    def sample(self, words: list[str], seeds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Codes of the sampled pieces of ``words``, in order; ``starts`` are the
        words' positions in their text, ``seeds`` those of their rows."""
        distinct = dict.fromkeys(words)
        known = dict(zip(distinct, range(len(distinct))))
        word_of = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        lengths = np.fromiter(map(len, known), np.int64, len(known))
        text = np.frombuffer("".join(known).encode("utf-32-le"), np.uint32).astype(np.int32)
        first = np.cumsum(lengths) - lengths
        size = lengths[word_of]
        offsets = np.cumsum(size) - size
        out = np.full(int(size.sum()), -1, np.int32)
        by_length = np.argsort(size, kind="stable")
        sorted_size = size[by_length]
        for n in np.unique(lengths):
            own = np.nonzero(lengths == n)[0]
            row_of = np.empty(len(lengths), np.int64)
            row_of[own] = np.arange(len(own))
            share, piece = self.lattice(text[first[own][:, None] + np.arange(n)])
            here = by_length[np.searchsorted(sorted_size, n):np.searchsorted(sorted_size, n, "right")]
            row, seed, begin, offset = row_of[word_of[here]], seeds[here], starts[here], offsets[here]
            end = np.full(len(here), n)
            if n > LONG:
                for r, own, b, o in zip(row, seed, begin, offset):
                    draw = draws(own, b + np.arange(1, n + 1))
                    last = n - 1
                    back = (share[r, :, :-1] < draw[:, None]).sum(axis=1)
                    steps = back.tolist()
                    ends = []
                    while last >= 0:
                        ends.append(last)
                        last -= steps[last] + 1
                    ends = np.array(ends)
                    out[o + ends - back[ends]] = piece[r, ends, back[ends]]
                continue
            while len(end):
                draw = draws(seed, begin + end)
                k = (share[row, end - 1, :-1] < draw[:, None]).sum(axis=1)
                out[offset + end - 1 - k] = piece[row, end - 1, k]
                end = end - 1 - k
                more = end > 0
                if not more.all():
                    row, seed, begin, offset, end = (x[more] for x in (row, seed, begin, offset, end))
        return out

    def encode(self, text: str, key: int, seed: int) -> np.ndarray:
        """The pieces of one text."""
        return next(self.encode_all([text], [key], seed))

    def encode_all(self, texts: Iterable[str], keys: Iterable[int], seed: int) -> Iterator[np.ndarray]:
        """The pieces of each text, a bounded amount of text at a time."""
        for _, parts in groupby(self._parts(texts, keys, seed), itemgetter(0)):
            yield np.concatenate([pieces for _, pieces in parts])

    def _parts(self, texts: Iterable[str], keys: Iterable[int], seed: int) -> Iterator[tuple[int, np.ndarray]]:
        """Number of the text and pieces of every part of every text."""
        words, rows, held = [], [], 0
        for row, (text, key) in enumerate(zip(texts, keys)):
            own = int(_mixed(np.array([key & 0xFFFFFFFFFFFFFFFF], np.uint64) ^ np.uint64(seed))[0])
            if not text:
                rows.append((row, 0, own, 0))
            for begin, part in segments(" " + text if text else ""):
                units = _UNITS.findall(part) if "  " in part or part[-1] == " " else \
                    [" " + w for w in part[1:].split(" ")] if part[0] == " " else _UNITS.findall(part)
                rows.append((row, begin, own, len(units)))
                words += units
                held += len(part)
                if held >= SLICE_CHARS:
                    yield from self._slice(words, rows)
                    words, rows, held = [], [], 0
        if rows:
            yield from self._slice(words, rows)

    def _slice(self, words: list[str], rows: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, np.ndarray]]:
        """The same for the parts in ``rows``: number of the text, place in it, seed and how
        many of the ``words`` the part has."""
        row, begin, seed, sizes = zip(*rows)
        bounds = np.cumsum([0, *map(len, words)])
        starts = bounds[np.cumsum(sizes) - sizes]
        codes = self.sample(words, np.repeat(np.array(seed, np.uint64), sizes), bounds[:-1] + np.repeat(np.array(begin) - starts, sizes))
        for own, part in zip(row, np.split(codes, starts[1:])):
            yield own, self.spelled(part[part >= 0])

    def spelled(self, codes: np.ndarray) -> np.ndarray:
        """Codes with characters that have no piece spelled in byte pieces."""
        odd = codes >= self.size
        if not odd.any():
            return codes
        spelt = {int(c): self.byte_ids[list(chr(c).encode())] for c in np.unique(codes[odd] - self.size)}
        times = np.ones(len(codes), np.int64)
        times[odd] = [len(spelt[c]) for c in (codes[odd] - self.size).tolist()]
        out = np.repeat(codes, times)
        out[np.repeat(odd, times)] = np.concatenate([spelt[c] for c in (codes[odd] - self.size).tolist()])
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")[1:]


def segments(text: str, most: int = 1_000_000) -> Iterator[tuple[int, str]]:
    """A text in parts of about ``most`` characters, cut only where a word starts."""
    begin = 0
    while len(text) - begin > most:
        cut = text.find(" ", begin + most)
        while cut > 0 and text[cut - 1] == " ":
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield begin, text[begin:cut]
        begin = cut
    if begin < len(text):
        yield begin, text[begin:]


@lru_cache(maxsize=2)
def _model(model: bytes, sharpness: float) -> PieceModel:
    return PieceModel(model, sharpness)


def encode(spark: SparkSession, model_path: str, key: Column, text: Column,
           seed: int = 0, sharpness: float = 0.5) -> Column:
    """Ids of the pieces of a segmentation sampled for each row (array<int>).

    Higher ``sharpness`` favours frequent pieces, 0 draws all segmentations
    alike.  The model file (under 1 MB) is read here and sent to the tasks.
    """
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("array<int>")
    def sampled(keys: pa.Array, texts: pa.Array) -> pa.Array:
        # A text has at most a piece for each byte and its leading space.  Pages of the
        # array that stay unused take no memory.
        room = (pc.sum(pc.binary_length(texts)).as_py() or 0) + len(texts)
        values, offsets, end = np.empty(room, np.int32), np.zeros(len(texts) + 1, np.int32), 0
        pieces = _model(model.value, sharpness).encode_all(
            (t.as_py() or "" for t in texts), (k.as_py() or 0 for k in keys), seed)
        for row, ids in enumerate(pieces, 1):
            values[end:end + len(ids)] = ids
            offsets[row] = end = end + len(ids)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[:end]), mask=texts.is_null())

    # Else Spark would draw again wherever the column is used.
    return sampled.asNondeterministic()(key.cast("long"), text)


def decode(spark: SparkSession, model_path: str, ids: Column) -> Column:
    """The text that the piece ids stand for; exact for the ids of ``encode``."""
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("string")
    def joined(rows: pa.Array) -> pa.Array:
        pieces = _model(model.value, 1.0)
        ids, offsets = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        valid = rows.is_valid().to_pylist()
        # Row by row, since a batch of Python numbers takes many times the memory of its text.
        text = lambda i: pieces.decode(ids[offsets[i]:offsets[i + 1]].tolist()) if valid[i] else None
        return pa.concat_arrays([pa.array(map(text, range(i, min(i + 500, len(rows)))), pa.string())
                                 for i in range(0, max(1, len(rows)), 500)])

    return joined(ids)
