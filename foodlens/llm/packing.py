"""Pack documents into training sequences of several context sizes.

Documents are tokenized and dealt into groups of bounded size, and every group is
packed on its own, so packing needs one shuffle and no task holds more than a group.
Inside a group each document belongs to the tier of the smallest context that holds
it.  The longest tier is packed first, largest documents first, and what is left of
its windows is filled with the longest fitting documents of the shorter tiers; then
the next tier's turn comes.  A gap that no whole document fits is filled by cutting
the shortest one that is longer, so windows of every size are full, but for the last
ones of a group and for gaps of up to ``slack`` tokens that are not worth a cut.
Sequences of one context are then dealt into steps of equal tokens, so that steps cost
about the same attention.

Every document is followed by an end id.  Null texts count as empty, and an empty text
is a single end id.  Documents over the longest context are cut into whole windows and
a rest.  Rows that share an id are documents of their own with equal ``doc_id``.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

CONTEXTS = (4096, 2048, 1024, 512)
GROUP_BYTES = 1 << 23  # text of a group; a token takes a byte at least
STEP_TOKENS = 1 << 16  # tokens of a training step
REMEMBERED = 600_000  # words whose ids a worker keeps; it starts anew beyond
LONG = 64  # characters from which a word is not worth keeping
LATIN_END = 0x250  # letters before it are letters to every library
SLICE_BYTES = 1 << 23  # text tokenized at a time

PIECE = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step", pa.int64())])


class WordIds(dict):
    """Token ids (little-endian uint32) by word, for tokenizers that split at white
    space and drop it."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelled = {ord(c): split(c)[0][0] for c in map(chr, range(128, LATIN_END)) if c.isalpha()}
        self.ends = {"": b"", **{mark: self._any(mark) for mark in ".,"}}

    def _part(self, text: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()

    def _any(self, word: str) -> bytes:
        if any(s in word for s in self.specials):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return b"".join(self._part(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normalize(word)))

    def of(self, words: list[str]) -> list[bytes]:
        """The ids of each of these (distinct) words."""
        new = {w: None for w in words if w not in self}
        plain = [w for w in new if (w[:-1] if w[-1:] in self.ends else w).isalpha()]
        for word, normal in zip(plain, self.normalize(" ".join(plain)).split(" ")):
            end = normal[-1:] if normal[-1:] in self.ends else ""
            stem = normal.removesuffix(end)
            if stem.isascii() and stem.isalpha():  # one pre-token, and perhaps a mark
                new[word] = self._part(stem) + self.ends[end]
            elif stem.isalpha() and ord(max(stem)) < LATIN_END:
                new[word] = self._part(stem.translate(self.spelled)) + self.ends[end]
        for word, ids in new.items():
            if ids is None:
                new[word] = self._any(word)
        self.update(new)
        found = list(map(self.__getitem__, words))
        if len(self) > REMEMBERED:
            self.clear()
            self.update(new)
        for word in [w for w in new if len(w) > LONG]:
            del self[word]
        return found


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def encode_texts(words: WordIds, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in a row, each text with ``end`` behind it, and where each starts.

    Each distinct word of the texts is looked up once; the ids are then gathered."""
    for blank in "\t\n\r":
        texts = pc.replace_substring(texts, blank, " ")
    split = pc.split_pattern(texts.cast(pa.large_string()), " ")
    coded = split.flatten().dictionary_encode()
    found = words.of(coded.dictionary.to_pylist()) + [np.uint32(end).astype("<u4").tobytes()]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    flat = np.frombuffer(b"".join(found), "<u4")
    ends = np.cumsum(pc.list_value_length(split).to_numpy())
    word = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(found) - 1)
    size = sizes[word]
    stops = np.cumsum(size)
    ids = flat[np.repeat((np.cumsum(sizes) - sizes)[word] - stops + size, size) + np.arange(stops[-1] if len(stops) else 0)]
    return ids, np.concatenate([[0], stops[ends + np.arange(len(ends))]])


class _Pool:
    """Pieces by length, with the longest of at most a given length at hand."""

    def __init__(self, pieces: list[tuple[int, int, int]], longest: int):
        self.held: list[list[tuple[int, int, int]]] = [[] for _ in range(longest + 1)]
        for piece in sorted(pieces, reverse=True):
            self.held[piece[2]].append(piece)
        self.bits = sum(1 << n for n, held in enumerate(self.held) if held)

    def add(self, piece: tuple[int, int, int]) -> None:
        self.held[piece[2]].append(piece)
        self.bits |= 1 << piece[2]

    def take(self, length: int) -> tuple[int, int, int]:
        piece = self.held[length].pop()
        if not self.held[length]:
            self.bits ^= 1 << length
        return piece

    def longest(self, most: int) -> int:
        """Greatest length of at most ``most``; 0 without one."""
        return max(0, (self.bits & ((2 << most) - 1)).bit_length() - 1)

    def shortest_over(self, length: int) -> int:
        """Smallest length above ``length``; 0 without one."""
        over = self.bits >> (length + 1)
        return length + 1 + (over & -over).bit_length() - 1 if over else 0


def pack(pieces: list[tuple[int, int, int]], contexts: tuple[int, ...] = CONTEXTS,
         slack: int = 4) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """``(context, pieces)`` of every sequence; a piece is ``(document, start, length)``
    and no longer than the longest context."""
    pool, packed, last = _Pool(pieces, contexts[0]), [], []
    for context, shorter in zip(contexts, [*contexts[1:], 0]):
        while (length := pool.longest(context)) > shorter:
            window, gap = [pool.take(length)], context - length
            while gap:
                if fits := pool.longest(gap):
                    window.append(pool.take(fits))
                elif context == contexts[0] and gap <= slack or not (long := pool.shortest_over(gap)):
                    break
                else:
                    document, start, length = pool.take(long)
                    window.append((document, start, gap))
                    pool.add((document, start + gap, length - gap))
                    fits = gap
                gap -= fits
            if gap and context < contexts[0]:
                last += window  # nothing is left that could fill it
            else:
                packed.append((context, window))
    return packed + [(contexts[0], last)] * bool(last)


def _steps(packed: list, step_tokens: int) -> list[int]:
    """Step of each sequence: those of one context are dealt by falling attention
    cost, there and back, into steps of equal size."""
    steps, first = [0] * len(packed), 0
    for context in sorted({c for c, _ in packed}, reverse=True):
        cost = {i: sum(p[2] ** 2 for p in window) for i, (c, window) in enumerate(packed) if c == context}
        count = -(-len(cost) * context // step_tokens)
        for place, i in enumerate(sorted(cost, key=lambda i: (-cost[i], i))):
            lap, at = divmod(place, count)
            steps[i] = first + (at if lap % 2 == 0 else count - 1 - at)
        first += count
    return steps


def pack_documents(docs: DataFrame, tokenizer_path: str, end: int, id_col: str = "doc_id", text_col: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS, slack: int = 4, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: ``(id_col, start, length, ids, doc_tokens,
    sequence_id, offset, context, step)``.

    ``ids`` are little-endian uint32; ``start`` is where the piece lies in its document
    and ``offset`` where it lies in its sequence.  ``tokenizer_path`` names a tokenizer
    that drops white space; the file (a few MB) is read here and sent to the tasks.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    longest = contexts[0]
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    total = rows.agg(F.sum(F.octet_length("_text").cast("long") + 1)).first()[0] or 0
    id_type = rows.schema["_id"].dataType.simpleString()

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(spec.value)
        for batch in batches:
            texts = batch.column(1)
            size = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            cuts = np.unique([0, *np.searchsorted(size, np.arange(SLICE_BYTES, size[-1] if len(size) else 0, SLICE_BYTES)), len(texts)])
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                ids, bounds = encode_texts(words, texts.slice(low, high - low), end)
                count = np.diff(bounds)
                windows = -(-count // longest)
                row = np.repeat(np.arange(high - low), windows)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)) * longest
                length = np.minimum(longest, count[row] - start)
                places = np.concatenate([bounds[row] + start, bounds[-1:]]) * 4
                held = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(row)), pa.array(start), pa.array(length), held.cast(pa.binary()),
                     pa.array(count[row])], ["_id", "start", "length", "ids", "doc_tokens"])

    pieces = rows.mapInArrow(tokenized, f"_id {id_type}, start long, length long, ids binary, doc_tokens long")
    group = F.pmod(F.xxhash64("_id", "start", "doc_tokens"), F.lit(total // GROUP_BYTES + 1))

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["ids"].to_pylist()
        base, total_of = table["start"].to_pylist(), table["doc_tokens"].to_pylist()
        found = pack([(i, 0, n) for i, n in enumerate(table["length"].to_pylist())], contexts, slack)
        first, out = key[0].as_py() << 32, []
        for number, ((context, window), step) in enumerate(zip(found, _steps(found, step_tokens))):
            offset = 0
            for row, start, length in window:
                out.append((row, base[row] + start, length, ids[row][4 * start:4 * (start + length)], total_of[row],
                            first + number, offset, context, first + step))
                offset += length
        rows_of, *columns = zip(*out)
        return pa.table([table["_id"].take(pa.array(rows_of)), *map(pa.array, columns, PIECE.types)], [id_col, *PIECE.names])

    schema = StructType([StructField(id_col, rows.schema["_id"].dataType), *from_arrow_schema(PIECE).fields])
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(packed, schema)
