"""Benchmark text inside documents: every word that repeats a stretch of a benchmark item.

An item is searched for by windows of ``WINDOW`` consecutive words; an item of fewer words is
one window. To hold a window, a document must hold all its shingles (runs of ``SHINGLE``
words), so one of them is enough to find candidates: the one that is rarest over all
documents. A candidate must leave room for the words before and after the shingle, and is
then compared word by word.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case; they
are compared by 64-bit hashes. Null and blank texts have no words and no hits. Items without
words are never found. Repeated items count once by their id, and repeated documents are
separate rows. Texts of any length are read whole; a single text that is longer than the
usual slice is handled alone. Columns other than the named ones are ignored.

Windows go to the tasks in parts of at most ``PART_WINDOWS``, each part with a pass over the
documents of its own, so the size of the benchmark does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root
from .textarrays import SpanHasher, mixed, runs, text_bytes, text_slices

WINDOW, SHINGLE = 10, 3
#: Pairs of a window and its item that are sent to all tasks at once at most (about 30 MB).
PART_WINDOWS = 1 << 18
#: Candidates that are compared at once at most.
MAX_CANDIDATES = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

FOUND = "id {id}, hash long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words end to end, and the place of each text's first one (and the end)."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = runs(IN_WORD[data], offsets)
    return SpanHasher(data)(starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place; the last places have none."""
    n = max(len(words) - size + 1, 0)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + words[i: i + n])
    return total


def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, words) of every window of every item."""
    for whole in batches:
        for batch in text_slices(whole, "text", 1 << 17):
            words, firsts = words_of(batch.column("text"))
            sizes = np.minimum(np.diff(firsts), WINDOW)
            counts = np.where(sizes > 0, np.diff(firsts) - sizes + 1, 0)
            item = np.repeat(np.arange(len(sizes)), counts)
            start = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[item]
            ends = np.cumsum(sizes[item])
            taken = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes[item] - start, sizes[item])
            lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), words[taken].view(np.int64))
            yield pa.record_batch([batch.column("item").take(pa.array(item)), lists], ["item", "words"])


class ShingleTable:
    """Sorted shingles of each size, found in texts."""

    def __init__(self, sizes: np.ndarray, hashes: np.ndarray):
        self.keys = {int(size): np.unique(hashes[sizes == size]) for size in np.unique(sizes)}
        self.maybe = {}
        for size, keys in self.keys.items():
            self.maybe[size] = np.zeros(1 << 22, bool)
            self.maybe[size][keys >> np.uint64(42)] = True

    def find(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the table's shingles among the words, and which one each is."""
        hashes, keys = shingle_hashes(words, size), self.keys[size]
        places = np.flatnonzero(self.maybe[size][hashes >> np.uint64(42)])
        which = np.minimum(np.searchsorted(keys, hashes[places]), len(keys) - 1)
        same = keys[which] == hashes[places]
        return places[same], which[same]


class WindowIndex:
    """Windows by their rarest shingle, and the items that have them."""

    def __init__(self, items: pa.Array, words: pa.ListArray):
        """One item and the words of one of its windows per row."""
        sizes = np.asarray(pc.list_value_length(words)).astype(np.int64)
        padded = np.zeros((len(words), WINDOW), np.uint64)
        padded[np.arange(WINDOW) < sizes[:, None]] = np.asarray(words.flatten()).view(np.uint64)
        both = np.column_stack([sizes.astype(np.uint64), padded])
        windows, of = np.unique(both, axis=0, return_inverse=True)
        self.sizes, self.words = windows[:, 0].astype(np.int64), windows[:, 1:]
        order = np.argsort(of.ravel(), kind="stable")
        self.names = items.take(pa.array(order))
        self.first_name = np.searchsorted(of.ravel()[order], np.arange(len(windows) + 1))
        # All shingles: size, hash, window, place in the window.
        own = np.minimum(self.sizes, SHINGLE)
        self.shingles = []
        for size in np.unique(own):
            ids = np.flatnonzero(own == size)
            for place in range(WINDOW - int(size) + 1):
                some = ids[self.sizes[ids] >= place + size]
                total = shingle_hashes_of(self.words[some, place: place + int(size)])
                self.shingles.append((np.full(len(some), size), total, some, np.full(len(some), place)))
        self.shingles = tuple(map(np.concatenate, zip(*self.shingles)))
        self.table = ShingleTable(*self.shingles[:2])

    def choose_rarest(self, counts: dict[int, np.ndarray]) -> None:
        """Keep one shingle of each window: the one that documents have least often."""
        size, hashes, window, place = self.shingles
        often = np.zeros(len(size), np.int64)
        for s, keys in self.table.keys.items():
            mine = size == s
            often[mine] = counts[s][np.searchsorted(keys, hashes[mine])]
        order = np.lexsort((place, often, window))
        first = order[np.unique(window[order], return_index=True)[1]]
        self.shingles = tuple(column[first] for column in self.shingles)
        self.table = ShingleTable(*self.shingles[:2])
        self.by_key = {}
        for s, keys in self.table.keys.items():
            mine = np.flatnonzero(self.shingles[0] == s)
            key = np.searchsorted(keys, self.shingles[1][mine])
            order = np.argsort(key, kind="stable")
            self.by_key[s] = (np.searchsorted(key[order], np.arange(len(keys) + 1)), mine[order])

    def occurrences(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places where windows begin, and which windows, some at a time."""
        for size in self.table.keys:
            places, key = self.table.find(words, size)
            cuts, chosen = self.by_key[size]
            total = np.cumsum(cuts[key + 1] - cuts[key])
            start = 0
            while start < len(places):
                done = total[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(total, done + MAX_CANDIDATES, side="right")))
                yield self._verified(words, firsts, places[start:end], cuts[key[start:end]],
                                     cuts[key[start:end] + 1], chosen)
                start = end

    def _verified(self, words, firsts, places, low, high, chosen):
        counts = high - low
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        entry = chosen[np.repeat(low, counts) + nth]
        window = self.shingles[2][entry]
        place = np.repeat(places, counts)
        begin, text = place - self.shingles[3][entry], np.searchsorted(firsts, place, side="right") - 1
        fits = (begin >= firsts[text]) & (begin + self.sizes[window] <= firsts[text + 1])
        begin, window = begin[fits], window[fits]
        for i in range(WINDOW):
            longer = self.sizes[window] > i
            same = ~longer
            same[longer] = words[begin[longer] + i] == self.words[window[longer], i]
            begin, window = begin[same], window[same]
        return begin, window


def shingle_hashes_of(rows: np.ndarray) -> np.ndarray:
    """Hash of each row of words, as ``shingle_hashes`` gives it."""
    size = rows.shape[1]
    total = np.full(len(rows), size, np.uint64)
    for i in range(size):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return total


def _within(places: np.ndarray, size: int, firsts: np.ndarray) -> np.ndarray:
    """Whether shingles from these places end in the text they begin in."""
    return places + size <= firsts[np.searchsorted(firsts, places, side="right")]


def _shingle_counts(docs: DataFrame, table: ShingleTable) -> dict[int, np.ndarray]:
    """How often all documents have each shingle of the table."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches):
        table = shared.value
        counts = {size: np.zeros(len(keys), np.int64) for size, keys in table.keys.items()}
        for whole in batches:
            for batch in text_slices(whole, "text"):
                words, firsts = words_of(batch.column("text"))
                for size, total in counts.items():
                    places, which = table.find(words, size)
                    total += np.bincount(which[_within(places, size, firsts)], minlength=len(total))
        for size, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array(np.full(len(seen), size, np.int32)), pa.array(seen),
                                   pa.array(total[seen])], ["size", "which", "n"])

    found = docs.select("text").mapInArrow(count, "size int, which long, n long")
    rows = found.groupBy("size", "which").agg(F.sum("n").alias("n")).toPandas()
    counts = {size: np.zeros(len(keys), np.int64) for size, keys in table.keys.items()}
    for size, total in counts.items():
        mine = rows[rows["size"] == size]
        total[mine["which"].to_numpy(np.int64)] = mine["n"].to_numpy(np.int64)
    return counts


def _search(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Documents with the word spans and items that one part of the windows gives them."""
    rows, index = windows.toArrow(), None
    if rows.num_rows:
        index = WindowIndex(*(rows[name].combine_chunks() for name in ("item", "words")))
        index.choose_rarest(_shingle_counts(docs, index.table))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def find(batches):
        index = shared.value
        for whole in batches:
            for batch in text_slices(whole, "text"):
                words, firsts = words_of(batch.column("text"))
                cover = np.zeros(len(words) + 1, np.int32)
                pairs = [np.zeros((0, 2), np.int64)]
                for begin, window in index.occurrences(words, firsts) if index else ():
                    np.add.at(cover, begin, 1)
                    np.add.at(cover, begin + index.sizes[window], -1)
                    text = np.searchsorted(firsts, begin, side="right") - 1
                    pairs.append(np.unique(np.column_stack([text, window]), axis=0))
                start, end = runs(np.cumsum(cover[:-1]) > 0, firsts)
                text = np.searchsorted(firsts, start, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(start - firsts[text]), pa.array(end - firsts[text])], ["start", "end"])
                yield pa.record_batch([
                    batch.column("id"), batch.column("hash"), pa.array(np.diff(firsts)),
                    pa.ListArray.from_arrays(_cuts(text, batch.num_rows), spans),
                    _items(np.unique(np.concatenate(pairs), axis=0), index, batch.num_rows)],
                    ["id", "hash", "n_words", "spans", "items"])

    return docs.mapInArrow(find, FOUND.format(id=docs.schema["id"].dataType.simpleString()))


def _cuts(text: np.ndarray, texts: int) -> pa.Array:
    return pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))


def _items(pairs: np.ndarray, index: WindowIndex | None, texts: int) -> pa.Array:
    """Names of the items of each text's windows."""
    if not len(pairs):
        return pa.ListArray.from_arrays(_cuts(pairs[:, 0], texts), pa.array([], pa.string()))
    low, high = index.first_name[pairs[:, 1]], index.first_name[pairs[:, 1] + 1]
    counts = high - low
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return pa.ListArray.from_arrays(_cuts(np.repeat(pairs[:, 0], counts), texts),
                                    index.names.take(pa.array(np.repeat(low, counts) + nth)))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", part_windows: int = PART_WINDOWS) -> DataFrame:
    """Where each document repeats the benchmark.

    Returns, for every document, its id, ``n_words``, ``spans`` (from and to which word it
    repeats items) and ``items`` (ids of the items that it has windows of, as sorted text).
    """
    work_root(docs.sparkSession)
    windows = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(item_windows, "item string, words array<long>").distinct()
               .withColumn("hash", F.xxhash64("item", "words")).checkpoint())
    parts = max(1, -(-windows.count() // part_windows))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                        F.col(text_col).cast("string").alias("text"))
    found = [_search(texts, windows.where(F.pmod("hash", F.lit(parts)) == part).select("item", "words"))
             for part in range(parts)]
    result = found[0]
    if parts > 1:
        for other in found[1:]:
            result = result.union(other)
        # Equal documents have equal hits: they are one row here, and several again after.
        result = result.groupBy("id", "hash").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items"), F.count("*").alias("rows"))
        merged = F.pandas_udf(_merged, "array<struct<start:long,end:long>>")
        copies = F.explode(F.array_repeat(F.lit(0), (F.col("rows") / parts).cast("int")))
        result = result.select("id", "n_words", merged("spans.start", "spans.end").alias("spans"), "items", copies)
    return result.select(F.col("id").alias(id_col), "n_words", "spans",
                         F.array_sort(F.array_distinct("items")).alias("items"))


def _merged(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Spans of each row with those that overlap or touch made one."""
    def merge(starts, ends):
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        first = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1]))[:len(starts)])
        last = np.concatenate((first[1:], [len(starts)]))[:len(first)] - 1
        return [{"start": a, "end": b} for a, b in zip(starts[first], ends[last])]
    return pd.Series([merge(*row) for row in zip(starts, ends)])
