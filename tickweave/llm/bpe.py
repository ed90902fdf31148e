"""Byte-level BPE: whole texts to token ids by merge ranks, and ids back to bytes.

Texts are cut by the GPT-2 split pattern on arrays of code points. The distinct words
of each batch go through the ranked merges once, and their ids are then taken for every
occurrence; decoding joins the tokens' byte pieces. A worker keeps words it has merged
in a cache of bounded size. Nothing is shuffled.

Null text counts as empty (no ids). Special-token strings in a text are ordinary text.
Repeated rows are encoded each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .textarrays import text_slices

#: Pattern that cuts texts into words before the merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
#: Code points with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes (a vocabulary of about 1 MB), read where the job is started."""
    with open(path, "rb") as ranks:
        return ranks.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank (the token's id); lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            classes[point] = LETTER if kind == "L" else NUMBER
    classes[list(WHITE_SPACE)] = SPACE
    return classes


def word_starts(points: np.ndarray, classes: np.ndarray, document_start: np.ndarray) -> np.ndarray:
    """Mark where words of the split pattern begin, given each code point's class.

    Runs of one class form words. One blank before a run joins it; of other white space
    before a word, the last character stands alone. An apostrophe that opens a word takes
    one of the endings s, t, re, ve, m, ll, d with it.
    """
    n = len(points)
    kind = classes[points]
    run = document_start.copy()
    run[1:] |= kind[1:] != kind[:-1]
    starts = run.copy()
    space = kind == SPACE
    opens = run & ~space & ~document_start
    opens[1:] &= space[:-1]
    opens[:1] = False
    at = np.flatnonzero(opens)                 # words right after white space
    starts[at - 1] = True                      # the last white-space character parts from its run
    joined = at[points[at - 1] == 0x20]
    starts[joined] = False                     # a blank goes with the word
    quote = np.flatnonzero(starts & (points == 0x27))
    if len(quote):
        limit = np.append(np.flatnonzero(document_start), n)
        end = limit[np.searchsorted(limit, quote, side="right")]
        first = np.where(quote + 1 < end, points[np.minimum(quote + 1, n - 1)], 0)
        second = np.where(quote + 2 < end, points[np.minimum(quote + 2, n - 1)], 0)
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        for chosen, length in ((one, 1), (two, 2)):
            places = quote[chosen]
            starts[places + 1] = False
            after = places + 1 + length
            starts[after[after < n]] = True
    return starts


class Encoder:
    """Encodes Arrow string arrays with one vocabulary; made once per worker and content."""

    _made: dict[tuple, "Encoder"] = {}
    #: Words a worker keeps with their ids before it starts its cache anew.
    cache_words = 500_000

    def __init__(self, content: bytes):
        self.ranks = parse_ranks(content)
        self.classes = character_classes()
        self._forget()
        self.pieces = pa.array([t for t, _ in sorted(self.ranks.items(), key=lambda x: x[1])], pa.binary())

    @classmethod
    def of(cls, content: bytes) -> "Encoder":
        key = (cls, hash(content))
        if key not in cls._made:
            cls._made[key] = cls(content)
        return cls._made[key]

    def _forget(self) -> None:
        """Start the cache anew: each word's number, and all words' ids end to end."""
        self.numbers: dict[bytes, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def merged(self, word: bytes) -> list[int]:
        """Fold the ranked merges over one word's bytes: the lowest rank first, leftmost on ties."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        parts = [word[i:i + 1] for i in range(len(word))]
        if len(parts) > 200:
            return self._merged_long(parts)
        pairs = [ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
        while pairs:
            best = min(pairs)
            if best == 1 << 40:
                break
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 40)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 40)
        return [ranks[p] for p in parts]

    def _merged_long(self, parts: list[bytes]) -> list[int]:
        """The same fold with a heap of pairs, for words of hundreds of bytes and more."""
        import heapq

        ranks, n = self.ranks, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] is not left or j >= n or parts[j] is not right:
                continue
            parts[i], parts[j] = left + right, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [ranks[p] for p in parts if p is not None]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (int32) and each text's offsets into them."""
        values = ["" if t is None else t for t in texts.to_pylist()]
        points = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        ends = np.cumsum(lengths)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(values) + 1, np.int64)
        first = np.zeros(len(points), bool)
        first[(ends - lengths)[lengths > 0]] = True
        at = np.flatnonzero(word_starts(points, self.classes, first))
        width = (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int8)
        byte_ends = np.cumsum(width, dtype=np.int64)
        offsets = np.append(byte_ends[at] - width[at], byte_ends[-1])
        data = "".join(values).encode()
        flat = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = flat.dictionary_encode()
        distinct, index = coded.dictionary.to_pylist(), np.asarray(coded.indices)
        if len(self.numbers) > self.cache_words or len(self.ids) > 20 * self.cache_words:
            self._forget()
        known = np.array([self.numbers.get(word, -1) for word in distinct], np.int64)
        for new in np.flatnonzero(known < 0).tolist():
            self.ids.extend(self.merged(distinct[new]))
            self.ends.append(len(self.ids))
            known[new] = self.numbers[distinct[new]] = len(self.numbers)
        vocabulary, limits = np.frombuffer(self.ids, np.int32), np.frombuffer(self.ends, np.int64)
        begin = limits[known]
        counts = limits[known + 1] - begin
        each = counts[index]
        done = np.cumsum(each)
        take = np.repeat(begin[index] - (done - each), each) + np.arange(done[-1])
        cuts = np.searchsorted(at, np.append(0, ends))
        return vocabulary[take], np.append(0, done)[cuts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """Each text's bytes: its tokens' pieces joined."""
        joined = self.pieces.cast(pa.large_binary()).take(pa.array(ids))
        if not len(joined):
            yield from (b"" for _ in offsets[1:])
            return
        where = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
        data = memoryview(joined.buffers()[2] or b"")
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield bytes(data[where[a]: where[b]])


def encode_texts(docs, ranks: bytes, id_col: str = "doc_id", text_col: str = "text"):
    """Token ids of each whole text and their decoded bytes.

    Returns id, ids (array of int) and decoded (binary), one row per input row.
    """
    from pyspark.sql import functions as F

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches):
        encoder = Encoder.of(content.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                     pa.array(encoder.decode(ids, offsets), pa.binary())], ["id", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encoded, f"id {kind}, ids array<int>, decoded binary")
            .withColumnRenamed("id", id_col))
