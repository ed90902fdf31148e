"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments of 16 bits. Codes within distance d of a query
agree with it in one segment up to d / 4 bits, so looking up all segment values within
radius r finds every code nearer than 4 (r + 1). Each query's radius grows until its kth
best verified distance lies below that, which proves the answer complete.

Queries are sent to the codes in blocks of bounded size; each task searches the codes it
reads, a bounded number at a time, and the tasks' best rows are merged. Rows with equal
codes are one entry that keeps the smallest ids needed, so a very common code costs
nothing extra. Null embeddings or ids are left out; null components count as zero; ties go
to the smaller id. A query is no neighbour of its own row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
#: Queries sent to the tasks at once, codes indexed at once in a task, and segment values
#: looked up at once.
QUERY_BLOCK, CODE_BLOCK, PROBES = 500_000, 1_000_000, 2_000_000


def sign_code(vector: Column) -> Column:
    """64-bit code of the signs of a vector's first 64 components."""
    signs = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(signs, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def flips(bits: int) -> np.ndarray:
    """All 16-bit masks with so many bits set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(WIDTH), bits)], np.uint32)


class Search:
    """The k best codes of every query so far, each named by the smallest id that has it."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.distance = np.full((len(queries), k), BITS + 1, np.int64)
        self.name = np.zeros((len(queries), k), np.int64)

    def add(self, codes: np.ndarray, names: np.ndarray) -> None:
        """Search distinct ``codes``, growing each query's radius as far as it must."""
        orders, begins = [], []
        for s in range(SEGMENTS):
            part = (codes >> np.uint64(s * WIDTH)).astype(np.uint32) & np.uint32(0xFFFF)
            orders.append(np.argsort(part, kind="stable"))
            begins.append(np.searchsorted(part[orders[-1]], np.arange((1 << WIDTH) + 1)))
        active = np.arange(len(self.queries))
        for radius in range(WIDTH + 1):
            masks = flips(radius)
            step = max(1, PROBES // len(masks))
            for i in range(0, len(active), step):
                rows = active[i: i + step]
                for s in range(SEGMENTS):
                    own = (self.queries[rows] >> np.uint64(s * WIDTH)).astype(np.uint32) & np.uint32(0xFFFF)
                    self._verify(rows, (own[:, None] ^ masks).astype(np.int64), begins[s], orders[s], codes, names)
            # All codes nearer than SEGMENTS * (radius + 1) are verified by now.
            active = active[self.distance[active, -1] >= SEGMENTS * (radius + 1)]
            if not len(active):
                break

    def _verify(self, rows, probes, begin, order, codes, names) -> None:
        counts = begin[probes + 1] - begin[probes]
        total = np.cumsum(counts.sum(1))
        first = 0
        while first < len(rows):                # as many queries as give PROBES candidates
            last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + PROBES, "right")))
            n = counts[first:last].ravel()
            done = np.cumsum(n)
            if len(done) and done[-1]:
                at = np.repeat(begin[probes[first:last].ravel()] - (done - n), n) + np.arange(done[-1])
                found = order[at]
                query = np.repeat(np.repeat(rows[first:last], probes.shape[1]), n)
                distance = np.bitwise_count(codes[found] ^ self.queries[query]).astype(np.int64)
                near = distance <= self.distance[query, -1]
                self._keep(query[near], distance[near], names[found[near]])
            first = last

    def _keep(self, query, distance, name) -> None:
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        distance = np.concatenate([distance, self.distance[touched].ravel()])
        name = np.concatenate([name, self.name[touched].ravel()])
        order = np.lexsort((name, distance, query))
        query, distance, name = query[order], distance[order], name[order]
        fresh = np.ones(len(query), bool)       # a code may be found through several segments
        fresh[1:] = (query[1:] != query[:-1]) | (name[1:] != name[:-1]) | (distance[1:] != distance[:-1])
        fresh |= distance > BITS
        query, distance, name = query[fresh], distance[fresh], name[fresh]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.distance[query[best], place[best]] = distance[best]
        self.name[query[best], place[best]] = name[best]


def nearest(codes: DataFrame, queries: DataFrame, k: int, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """The k rows with the nearest codes for every query: query_id, rank from 1, id, distance.

    Both tables hold an id (long) and a 64-bit code (long).
    """
    spark = codes.sparkSession
    by_code = Window.partitionBy("code").orderBy("id")
    entries = (codes.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna()
               .withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1)
               .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"))
               .select(F.col("ids")[0].alias("name"), "code", "ids").checkpoint())
    asked = (queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(code_col).alias("code"))
             .dropna().distinct().checkpoint())
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        part = asked.where(F.col("block") == block).select("query_id", "code").toArrow()
        shared = spark.sparkContext.broadcast((part["query_id"].to_numpy(), part["code"].to_numpy().view(np.uint64)))

        def searched(batches, shared=shared):
            ids, wanted = shared.value
            search, held, rows = Search(wanted, k + 1), [], 0
            for batch in batches:
                held.append(batch)
                rows += batch.num_rows
                if rows >= CODE_BLOCK:
                    search.add(*_columns(held))
                    held, rows = [], 0
            if rows:
                search.add(*_columns(held))
            query, place = np.nonzero(search.distance <= BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), pa.array(search.name[query, place]), pa.array(search.distance[query, place])],
                ["query_id", "name", "distance"])

        best = entries.select("code", "name").mapInArrow(searched, "query_id bigint, name bigint, distance bigint")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query_id").orderBy("distance", "name")
    codes_found = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")
    rows = (codes_found.join(entries.select("name", "ids"), "name")
            .select("query_id", "distance", F.explode("ids").alias("id")).where("id != query_id"))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table["code"].to_numpy().view(np.uint64), table["name"].to_numpy()
