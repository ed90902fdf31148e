"""Pack tokenized documents into fixed-length sequences, shortest pack first.

Each document's token ids, and a closing id, are cut into full sequences and a rest. The
histogram of piece lengths decides the packing: lengths are placed longest first, each
into the shortest pack that has room, or into a new one. What this gives is a short list
of packing patterns with counts. Pieces then take their places in the patterns by their
rank among the pieces of their length, so no group of pieces is gathered anywhere.

A null or empty text has only the closing id. Repeated rows are packed each on their own.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import work_root
from .bpe import SPLIT, Encoder
from .textarrays import text_slices

CLOSING_ID = 0


class LibraryEncoder(Encoder):
    """Cuts and counts words like its parent, and leaves new words' merges to tiktoken."""

    cache_words = 150_000       # merging a word again costs little here

    def __init__(self, content: bytes):
        super().__init__(content)
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def merged(self, word: bytes) -> list[int]:
        return self.library.encode_ordinary(word.decode())


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut every document's ids into pieces of at most ``capacity``.

    Returns id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), doc_tokens and, if asked for, ids.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def pieces(batches):
        encoder = LibraryEncoder.of(content.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets = encoder.encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], CLOSING_ID).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                tokens = np.diff(offsets)
                cuts = -(-tokens // capacity)
                row = np.repeat(np.arange(len(tokens)), cuts)
                start = capacity * (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
                length = np.minimum(capacity, tokens[row] - start)
                begin = offsets[row] + start
                crc = [zlib.crc32(ids[a: a + n]) for a, n in zip(begin.tolist(), length.tolist())]
                arrays = [part.column("id").take(pa.array(row)), pa.array(start), pa.array(length),
                          pa.array(crc, pa.int64()), pa.array(tokens[row])]
                if with_ids:
                    arrays.append(pa.ListArray.from_arrays(
                        pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, columns)

    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
              + ", ids array<int>" * with_ids)
    return rows.mapInArrow(pieces, schema).withColumnRenamed("id", id_col)


def packing_patterns(histogram: dict[int, int], capacity: int) -> Counter:
    """How often each pattern, a tuple of (length, times), is used for this histogram."""
    packs: list[dict[tuple, int]] = [{} for _ in range(capacity + 1)]     # by tokens in the pack
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for total in range(1, capacity - length + 1):
            # Packs that take a piece become longer ones, which this loop meets again.
            for pattern in list(packs[total]):
                if not left:
                    break
                count = packs[total][pattern]
                taken = min(count, left)
                left -= taken
                if count == taken:
                    del packs[total][pattern]
                else:
                    packs[total][pattern] = count - taken
                longer = (pattern[:-1] + ((length, pattern[-1][1] + 1),) if pattern[-1][0] == length
                          else pattern + ((length, 1),))
                packs[total + length][longer] = packs[total + length].get(longer, 0) + taken
            if not left:
                break
        each = capacity // length
        for times, count in ((each, left // each), (left % each, 1)):
            if times and count:
                pattern = ((length, times),)
                packs[times * length][pattern] = packs[times * length].get(pattern, 0) + count
    return Counter({pattern: count for by in packs for pattern, count in by.items()})


class Places:
    """Sequence and offset of the piece with a given length and rank."""

    def __init__(self, patterns: Counter):
        slots, sequence = [], 0
        used: Counter = Counter()
        for pattern, count in sorted(patterns.items()):
            offset = 0
            for length, times in pattern:
                for _ in range(times):
                    slots.append((length, used[length], sequence, offset))
                    used[length] += count
                    offset += length
            sequence += count
        slots.sort()
        table = np.array(slots, np.int64).reshape(-1, 4)
        lengths = np.array(sorted(used), np.int64)
        counts = np.array([used[x] for x in lengths.tolist()], np.int64)
        self.base = np.zeros(int(lengths.max(initial=0)) + 1, np.int64)
        self.base[lengths] = np.cumsum(counts) - counts
        self.starts = self.base[table[:, 0]] + table[:, 1]
        self.sequences, self.offsets = table[:, 2], table[:, 3]

    def __call__(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        line = self.base[lengths] + ranks
        slot = np.searchsorted(self.starts, line, "right") - 1
        return self.sequences[slot] + line - self.starts[slot], self.offsets[slot]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset to every piece; lengths are from 1 to ``capacity``.

    Pieces are written once and read again where they lie, so their contents are not
    shuffled. A piece's rank is its place among those of its length in its partition, plus
    those in earlier partitions; one row of counts per partition reaches the driver.
    """
    work_root(pieces.sparkSession)
    kept = pieces.select("*", F.spark_partition_id().alias("_part")).checkpoint()

    def count(batches):
        part, counts = None, np.zeros(capacity + 1, np.int64)
        for batch in batches:
            if len(batch):
                part = batch.column(1)[0].as_py()
                counts += np.bincount(batch.column(0).to_numpy(), minlength=capacity + 1)
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "counts": pa.array([counts.tobytes()], pa.binary())})

    ahead, total = {}, np.zeros(capacity + 1, np.int64)
    counted = kept.select(F.col(length_col).cast("long"), "_part").mapInArrow(count, "part int, counts binary")
    for part, counts in sorted(counted.collect()):
        ahead[part] = total
        total = total + np.frombuffer(counts, np.int64)
    histogram = {length: int(total[length]) for length in np.flatnonzero(total).tolist()}
    shared = pieces.sparkSession.sparkContext.broadcast((Places(packing_patterns(histogram, capacity)), ahead))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        places, before = shared.value
        seen = None
        for lengths, parts in batches:
            if seen is None:
                seen = before[parts.iloc[0]].copy()
            values = lengths.to_numpy()
            sequence, offset = places(values, seen[values] + lengths.groupby(values).cumcount().to_numpy())
            seen += np.bincount(values, minlength=capacity + 1)
            yield pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Ranks count all rows of a partition, so no later filter may move below them.
    placed = kept.withColumn("_at", place.asNondeterministic()(F.col(length_col), F.col("_part")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit numbers."""
    return pd.Series([zlib.crc32(np.asarray(x).astype("<u4").tobytes()) for x in ids], dtype="int64")
