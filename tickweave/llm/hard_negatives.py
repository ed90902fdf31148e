"""Hard negatives for contrastive training: rows of another label that score almost as high.

Scores are inner products of integer vectors (components times 256, rounded down). The
search is exact. Vectors lie in cells, one for each pair of centres of two codebooks, which
are learned for the two halves of the components. What a cell can score at most is the sum
of what its halves can: product with the centre, plus length of the query times the radius.
Each query visits cells in falling order of that sum with a heap over the two sorted lists
of half scores. It stops once no later cell can hold a better row within its windows.

Queries first visit enough cells to have candidates, and in a second pass those that can
still change the result. Cells are stored in blocks of about ``BLOCK_ROWS`` vectors; a block
is read by one task, which then gets the queries that need it in batches.

Rows without an id, a label or a vector, and those with a component that is null or not
finite, take no part. Rows that repeat an id count as one (with the least label and vector).
Shorter vectors are filled up with zeros. Tables without anchors or labels in common give
no rows. Components may be up to 10 million; other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root

#: Centres of each codebook, and vectors they are learned from at most.
CENTRES, SAMPLE_ROWS = 16, 4096
#: Vectors that a query's first cells have together, at least.
FIRST_ROWS = 2000
BLOCK_ROWS = 8192
#: Queries that one block's task gets at most, about; more are dealt to several tasks.
QUERY_GROUP = 1 << 20
#: Queries scored at once.
BATCH_QUERIES = 256
FAR = 1 << 62


def integer_vector(embedding: Column) -> Column:
    """Components times 256, rounded down; null if one is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256)))


def learn_centres(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(rows, centres)[0]
        for i in np.unique(nearest):
            centres[i] = rows[nearest == i].mean(axis=0)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre and its distance."""
    nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
    return nearest, np.sqrt(((rows - centres[nearest]) ** 2).sum(axis=1))


def _matrix(lists: pa.ListArray, kind=np.float64) -> np.ndarray:
    return np.asarray(lists.flatten()).astype(kind).reshape(len(lists), -1)


class Cells:
    """Centres of the two halves, how far their vectors lie, and each cell's rows and blocks."""

    def __init__(self, halves: list[np.ndarray]):
        self.halves = halves

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell of each vector, and its distance from the centre of each half."""
        cut = self.halves[0].shape[1]
        (first, near), (second, far) = (_nearest(part, centres) for part, centres in zip(
            (vectors[:, :cut], vectors[:, cut:]), self.halves))
        return first * len(self.halves[1]) + second, near, far

    def measure(self, cells: np.ndarray, rows: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        """Take in the rows and greatest distances of every cell that has rows."""
        first, second = np.divmod(cells, len(self.halves[1]))
        self.radii = [np.zeros(len(centres)) for centres in self.halves]
        np.maximum.at(self.radii[0], first, near)
        np.maximum.at(self.radii[1], second, far)
        self.rows = np.zeros(len(self.halves[0]) * len(self.halves[1]), np.int64)
        self.rows[cells] = rows
        # Small cells share a block, large ones are cut into several.
        self.parts = np.maximum(1, -(-self.rows // BLOCK_ROWS))
        self.block = np.zeros(len(self.rows), np.int64)
        block, room = -1, 0
        for cell in np.flatnonzero(self.rows):
            if self.parts[cell] > 1 or self.rows[cell] > room:
                block, room = block + 1, BLOCK_ROWS
            self.block[cell] = block
            room -= self.rows[cell]
            block += self.parts[cell] - 1

    def visit(self, query: np.ndarray) -> Iterator[tuple[int, float, float]]:
        """(cell, greatest score, least score possible) in falling order of the greatest."""
        cut = self.halves[0].shape[1]
        middle, reach = [], []
        for part, centres, radius in zip((query[:cut], query[cut:]), self.halves, self.radii):
            middle.append(centres @ part)
            reach.append(np.sqrt(part @ part) * radius + 1e-6 * (1 + np.abs(middle[-1])))
        high = [m + r for m, r in zip(middle, reach)]
        order = [np.argsort(-h, kind="stable") for h in high]
        high = [h[o] for h, o in zip(high, order)]
        low = [(m - r)[o] for m, r, o in zip(middle, reach, order)]
        heap, seen = [(-high[0][0] - high[1][0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(order[0][i]) * len(order[1]) + int(order[1][j])
            if self.rows[cell]:
                yield cell, -bound, low[0][i] + low[1][j]
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(order[0]) and b < len(order[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-high[0][a] - high[1][b], a, b))

    def wanted(self, query: np.ndarray, lows: np.ndarray, highs: np.ndarray, best: np.ndarray | None) -> list[int]:
        """Cells of a query's first pass, or after it those that can still change its result.

        ``best`` has the score that a row must reach in each window to be among the first.
        """
        cells, rows = [], 0
        least = lows if best is None else np.maximum(lows, best)
        for cell, high, low in self.visit(query):
            if high < least.min():
                break
            first_pass = rows < FIRST_ROWS
            useful = (high >= lows) & (low <= highs)
            if useful.any():
                rows += int(self.rows[cell])
                if first_pass == (best is None) and (best is None or ((high >= least) & (low <= highs)).any()):
                    cells.append(cell)
            if best is None and rows >= FIRST_ROWS:
                break
        return cells


def _scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products, exact: as floats where these hold every sum, else as integers."""
    if len(vectors) and np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] < 2.0 ** 53:
        return (vectors.astype(np.float64) @ queries.astype(np.float64).T).astype(np.int64)
    return vectors @ queries.T


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:count]]


ROWS = ("block int, is_query int, id long, label long, vector array<long>, cell int, cells array<int>, "
        "lows array<long>, highs array<long>")


def _scan(same_label: bool, count: int):
    """Read each block's vectors, then score the queries that follow them."""
    def scan(batches):
        block, held, vectors = None, [], None
        for batch in batches:
            column = {name: np.asarray(batch.column(name)) for name in ("block", "is_query", "id", "label", "cell")}
            edges = np.flatnonzero(np.diff(column["block"]) | np.diff(column["is_query"])) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                if column["block"][start] != block:
                    block, held, vectors = column["block"][start], [], None
                part = batch.slice(start, end - start)
                if not column["is_query"][start]:
                    held.append([column[name][start:end] for name in ("id", "label", "cell")]
                                + [_matrix(part.column("vector"), np.int64)])
                elif held:
                    vectors = vectors or [np.concatenate(columns) for columns in zip(*held)]
                    for i in range(0, part.num_rows, BATCH_QUERIES):
                        yield _answer(vectors, part.slice(i, BATCH_QUERIES), same_label, count)
    return scan


def _answer(vectors: list[np.ndarray], queries: pa.RecordBatch, same_label: bool, count: int) -> pa.RecordBatch:
    ids, labels, cells, rows = vectors
    scores = _scores(rows, _matrix(queries.column("vector"), np.int64))
    found = []
    for i, query in enumerate(queries.select(["id", "label", "cells", "lows", "highs"]).to_pylist()):
        fit = np.flatnonzero(np.isin(cells, query["cells"]) & ((labels == query["label"]) == same_label)
                             & (ids != query["id"]))
        own = scores[fit, i]
        for window, (low, high) in enumerate(zip(query["lows"], query["highs"])):
            inside = np.flatnonzero((own >= low) & (own <= high))
            best = inside[_first(ids[fit[inside]], own[inside], count)]
            found += [(query["id"], window, int(ids[fit[j]]), int(own[j])) for j in best]
    columns = list(zip(*found)) or [[]] * 4
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["query", "window", "id", "score"])


def _route(shared, first_pass: bool):
    """List the blocks that each query needs, with its cells there."""
    def route(batches):
        cells = shared.value
        for batch in batches:
            vectors, rows = _matrix(batch.column("vector")), []
            windows = batch.select(["lows", "highs", "best"]).to_pylist()
            for i, (vector, window) in enumerate(zip(vectors, windows)):
                best = None if first_pass else np.array(window["best"], np.float64)
                wanted = cells.wanted(vector, np.array(window["lows"], np.float64),
                                      np.array(window["highs"], np.float64), best)
                blocks = {}
                for cell in wanted:
                    for part in range(cells.parts[cell]):
                        blocks.setdefault(int(cells.block[cell]) + part, []).append(cell)
                rows += [(i, block, some) for block, some in blocks.items()]
            taken = batch.take(pa.array([row[0] for row in rows], pa.int64()))
            n = len(rows)
            yield pa.record_batch([
                pa.array([row[1] for row in rows], pa.int32()), pa.array(np.ones(n, np.int32)), taken.column("id"),
                taken.column("label"), taken.column("vector"), pa.array(np.zeros(n, np.int32)),
                pa.array([row[2] for row in rows], pa.list_(pa.int32())), taken.column("lows"),
                taken.column("highs")], [field.split()[0] for field in ROWS.split(", ")])
    return route


class VectorIndex:
    """All vectors by cell, ready to be searched by many queries."""

    def __init__(self, vectors: DataFrame):
        """Index (id, label, vector); the vectors have equal lengths and there is at least one."""
        spark = vectors.sparkSession
        sample = _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector")
                         .toArrow()["vector"].combine_chunks())
        cut = (sample.shape[1] + 1) // 2
        cells = Cells([learn_centres(part, CENTRES) for part in (sample[:, :cut], sample[:, cut:])])

        def place(batches):
            for batch in batches:
                found = cells.place(_matrix(batch.column("vector")))
                yield pa.record_batch([*batch.columns, pa.array(found[0].astype(np.int32)), *map(pa.array, found[1:])],
                                      [*batch.schema.names, "cell", "near", "far"])

        placed = vectors.select("id", "label", "vector").mapInArrow(
            place, "id long, label long, vector array<long>, cell int, near double, far double").checkpoint()
        sizes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("near"), F.max("far")).toPandas()
        cells.measure(*(sizes[name].to_numpy() for name in sizes.columns))
        self.cells = spark.sparkContext.broadcast(cells)
        parts, blocks = (F.array(*map(F.lit, column.tolist())) for column in (cells.parts, cells.block))
        salt = F.pmod(F.xxhash64("id"), F.get(parts, F.col("cell")))
        none = F.lit(None)
        self.rows = placed.select(
            (F.get(blocks, F.col("cell")) + salt).cast("int").alias("block"), F.lit(0).alias("is_query"), "id", "label",
            "vector", "cell", none.cast("array<int>").alias("cells"), none.cast("array<long>").alias("lows"),
            none.cast("array<long>").alias("highs"))

    def search(self, queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        """First ``count`` rows in each window of each query: (query, window, rank, id, score).

        Queries have id, label, vector and the least and greatest scores of their windows
        (``lows``, ``highs``). Their own row is left out, and rows of another label, or of
        the same one.
        """
        groups = max(1, -(-queries.count() // QUERY_GROUP))
        best = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "id"))

        def one_pass(queries: DataFrame, first_pass: bool) -> DataFrame:
            asked = queries.select("id", "label", "vector", "lows", "highs", "best").mapInArrow(
                _route(self.cells, first_pass), ROWS).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
            rows = self.rows.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1))))
            # One block and group after the other; numbers of both in one.
            rows = rows.unionByName(asked).withColumn("block", (F.col("block") * groups + F.col("group")).cast("int"))
            found = (rows.drop("group").repartition("block").sortWithinPartitions("block", "is_query")
                     .mapInArrow(_scan(same_label, count), "query long, window int, id long, score long"))
            return found.withColumn("rank", best).where(F.col("rank") <= count).drop("rank")

        queries = queries.withColumn("best", F.lit(None).cast("array<long>"))
        found = one_pass(queries, True).checkpoint()
        # A window that is full already only needs rows that reach its last one.
        full = found.groupBy("query", "window").agg(F.min("score").alias("score"), F.count("*").alias("n"))
        full = full.where(F.col("n") == count).groupBy("query").agg(
            F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("full"))
        again = queries.join(full, queries["id"] == full["query"], "left").withColumn("best", F.transform(
            "lows", lambda low, i: F.coalesce(F.try_element_at("full", i), F.lit(-FAR))))
        found = found.union(one_pass(again, False))
        return found.withColumn("rank", best).where(F.col("rank") <= count).checkpoint()


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Mine negatives for every anchor and each of its nearest rows of the same label.

    A negative has another label and scores from ``percent[0]`` to ``percent[1]`` percent of
    what the positive does. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; higher scores come first, ties by smaller id.
    """
    work_root(rows.sparkSession)
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          integer_vector(F.col(vector_col)).alias("vector"), is_anchor.alias("anchor"))
    vectors = vectors.where("id is not null and label is not null and vector is not null").groupBy("id").agg(
        F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").checkpoint()
    length = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not length:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("long"), F.lit(length) - F.size("vector"))))
    index = VectorIndex(vectors)

    anchors = vectors.where("anchor").drop("anchor")
    near = index.search(anchors.withColumns({"lows": F.array(F.lit(-FAR)), "highs": F.array(F.lit(FAR))}),
                        True, positives).drop("window")
    # Bounds as whole numbers: division rounds towards zero, so it is corrected for the lower one.
    low = F.ceil((F.col("score") * percent[0]).cast("decimal(38,0)") / 100).cast("long")
    high = F.floor((F.col("score") * percent[1]).cast("decimal(38,0)") / 100).cast("long")
    windows = near.withColumns({"low": low, "high": high}).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("rank", "low", "high"))).alias("near"))
    asked = anchors.join(windows, anchors["id"] == windows["query"]).select(
        "id", "label", "vector", F.col("near.low").alias("lows"), F.col("near.high").alias("highs"))
    found = index.search(asked, False, negatives)
    return (near.select(F.col("query").alias("anchor_id"), (F.col("rank") - 1).alias("window"),
                        F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(found.select(F.col("query").alias("anchor_id"), "window", "rank", F.col("id").alias("negative_id"),
                               F.col("score").alias("negative_score")), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
