"""Near-duplicate documents: an exact Jaccard join of word shingles.

Two documents can only be similar if they share a shingle among the first few of each,
under any order of all shingles. Candidates come from one order, rare shingles first; they
must then share a first shingle under two further orders as well before their whole sets
are compared. A parity sketch drops most other pairs where they are joined: every shingle
that only one of two sets has changes one bit at most, so sketches never differ in more
bits than the sets differ in shingles. Sketches grow with their sets; short ones would let
all large sets pass that have a passage in common, however unlike the rest is. Documents
with equal sets are one entry throughout.

The result is each document's component: similar pairs are linked, and links are followed.
Large groups of near copies are therefore not compared pair by pair. In a first pass each
shingle's documents meet one of them, the one nearest to the group's common text; in a
second pass only documents that are still in different components meet.

Null or blank texts have no shingles and are linked with nothing. Texts shorter than one
shingle count as one shingle of all their words. Documents without an id only join the
component of one with equal shingles. Shingles are compared by
64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_root
from .components import components
from .fingerprints import let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: 64-bit words of a parity sketch.
SKETCH = [f"k{i}" for i in range(4)]
#: Sets larger than this have a second sketch as well, whose length grows with the set.
SMALL_SET = 100
#: Where sets of more components than this share a shingle, second sketches are compared.
FEW_COMPONENTS = 3
#: Ids of rows to fetch that are sent to all tasks at most; more are joined by shuffle.
BROADCAST_IDS = 4_000_000


def shingles(text: Column, words: int) -> Column:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words, A-Z in lower case."""
    def grams(w: Column) -> Column:
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).when(
            F.size(w) < words, F.array(F.xxhash64(w))).otherwise(F.transform(
                F.slice(w, F.lit(1), F.greatest(F.size(w) - words + 1, F.lit(1))),
                lambda x, i: F.xxhash64(x, *[w[i + k] for k in range(1, words)])))

    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    parts = F.split(plain, r"[\x20\x09-\x0D]+")
    return F.sort_array(F.array_distinct(let(F.array_remove(parts, ""), grams)))


def least_shared(size: Column, percent: int) -> Column:
    """Shingles that a set of this size shares with any similar set at least."""
    return F.ceil(size * percent / 100).cast("int")


def leading(sets: Column, size: Column, percent: int, seed: int) -> Column:
    """The first shingles of a set under the order that hashing with ``seed`` gives."""
    ordered = F.sort_array(F.transform(sets, lambda x: F.xxhash64(F.lit(seed), x)))
    return F.slice(ordered, F.lit(1), size - least_shared(size, percent) + 1)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shingle count and component of similar documents.

    Documents link when 100 * shared >= percent * all distinct shingles of both. Returns
    id, n_shingles (long) and component_id, the least id that links lead to.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Hashes below ``bound`` are counted over all documents: half as many again as lead a set.
    share = min(1.0, 1.5 * (1 - percent / 100) + 0.02)
    bound = int(-(1 << 63) + share * (1 << 64)) if share < 1 else (1 << 63) - 1
    sets = texts.select("id", shingles(F.col("text"), words).alias("s")).select(
        "id", F.size("s").alias("n"), F.xxhash64("s").alias("h1"),
        F.xxhash64(F.lit(7), F.col("s")).alias("h2"),
        let(F.size(F.filter("s", lambda x: x < bound)), lambda low: F.struct(
            low.alias("counted"), F.slice("s", F.lit(1), F.greatest(
                low, F.size("s") - least_shared(F.size("s"), percent) + 1)).alias("some"))).alias("lead"))
    sets = sets.checkpoint()
    named = sets.where("n > 0 and id is not null").select("id", "n", "h1", "h2")
    same = named.groupBy("n", "h1", "h2").agg(F.min("id").alias("rep"), F.count("*").alias("ids"))
    copies = (named.join(same.where("ids > 1"), ["n", "h1", "h2"]).where("id != rep").select("id").distinct()
              .checkpoint())
    few = copies.count() <= BROADCAST_IDS
    firsts = (sets.where("n > 0 and id is not null").join(F.broadcast(copies) if few else copies, "id", "left_anti")
              .select(F.col("id").alias("rep"), "n", "lead"))
    tokens = firsts.select("rep", F.posexplode("lead.some").alias("place", "token"))
    # A shingle's row of the counts is small next to its rows of documents: hash it, don't sort.
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1").hint("shuffle_hash")
    sizes = firsts.select("rep", "n", F.col("lead.counted").alias("counted"))
    buckets = _leading_rare(tokens.join(shared, "token"), sizes, percent).checkpoint()
    several = buckets.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").select("token")
    buckets = buckets.join(several, "token")
    known = _sketched(texts, buckets.select(F.col("rep").alias("id")).distinct(), words, percent).checkpoint()
    buckets = buckets.join(known.select(F.col("id").alias("rep"), *SKETCH), "rep").checkpoint()

    links = _verified(_pairs_with_hub(buckets, percent), known, percent).checkpoint()
    found = components(links)
    rest = _verified(_pairs_across(buckets, found, known, percent), known, percent).checkpoint()
    if not rest.isEmpty():
        found = components(links.union(rest))

    reps = same.select("n", "h1", "h2", "rep").join(
        found.select(F.col("id").alias("rep"), "component"), "rep", "left")
    reps = reps.select("n", "h1", "h2", F.coalesce("component", "rep").alias("component"))
    return (sets.select("id", "n", "h1", "h2").join(reps, ["n", "h1", "h2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def _leading_rare(tokens: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(token, rep, n, pos): the shared ones among each set's first shingles, rare ones first.

    ``tokens`` holds the shingles that several sets have. The others of a set come before
    them in this order: nothing is linked through them, but they take their places.
    Shingles that were not counted come last, in order of their hashes.
    """
    entries = tokens.groupBy("rep").agg(F.collect_list(F.struct("df", "token", "place")).alias("all"))
    entries = entries.join(sizes, "rep").withColumn("all", F.sort_array(F.transform("all", lambda x: F.struct(
        (x["place"] >= F.col("counted")).alias("late"),
        F.when(x["place"] < F.col("counted"), x["df"]).otherwise(0).alias("df"),
        x["token"].alias("token"), x["place"].alias("place")))))
    # Taken before the arrays are exploded; beside explode() it would be evaluated for every element.
    early = F.size(F.filter("all", lambda x: ~x["late"]))
    entries = entries.select("rep", "n", "all", (F.col("counted") - early).alias("unshared"))
    ranked = entries.select("rep", "n", "unshared", F.posexplode("all").alias("i", "x"))
    placed = ranked.select(
        F.col("x.token").alias("token"), "rep", "n",
        F.when(F.col("x.late"), F.col("x.place")).otherwise(F.col("unshared") + F.col("i")).alias("pos"))
    return placed.where(F.col("pos") <= F.col("n") - least_shared(F.col("n"), percent))


def _sketched(texts: DataFrame, ids: DataFrame, words: int, percent: int) -> DataFrame:
    """Whole sets of some documents, their first shingles under two orders, and their sketches."""
    ids = ids.checkpoint()
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = texts.join(wanted, "id").select("id", shingles(F.col("text"), words).alias("s"))

    def word(i: int) -> Column:
        mine = F.filter("s", lambda x: F.shiftright(x, 6).bitwiseAND(F.lit(len(SKETCH) - 1)) == i)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(F.lit(63)).cast("int"))))

    wide = F.pandas_udf(_wide_sketches, "array<long>")(F.when(F.size("s") > SMALL_SET, F.col("s")))
    return sets.select("id", "s", wide.alias("wide"), *[leading(F.col("s"), F.size("s"), percent, seed).alias(f"first{seed}")
                                    for seed in (1, 2)], *[word(i).alias(k) for i, k in enumerate(SKETCH)])


def _wide_sketches(sets: pd.Series) -> pd.Series:
    """Parities of the shingles that fall on each bit; at least 64 bits for every 25 shingles."""
    def sketch(shingles):
        if shingles is None:
            return None
        bits = 64 << int(np.ceil(np.log2(len(shingles) / 25)))
        odd = np.bincount(np.asarray(shingles, np.int64) & (bits - 1), minlength=bits) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
    return pd.Series([sketch(shingles) for shingles in sets], dtype="object")


def _wide_difference() -> Column:
    """Bits that the wide sketches of sets a and b differ in, or null if one has none.

    Of two lengths the longer is twice the other for sets of similar size, and is folded.
    """
    def xor(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))

    def folded(own: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, xor(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half))).otherwise(own)

    a, b = F.col("a.wide"), F.col("b.wide")
    return F.aggregate(xor(folded(a, b), folded(b, a)), F.lit(0), lambda total, x: total + F.bit_count(x))


def _possible(percent: int) -> Column:
    """Whether sizes, places of a common shingle and sketches allow sets a and b to be similar."""
    differing = sum((F.bit_count(F.col(f"a.{k}").bitwiseXOR(F.col(f"b.{k}"))) for k in SKETCH), F.lit(0))
    needed = F.ceil(percent * (F.col("a.n") + F.col("b.n")) / (100 + percent))
    return ((100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            & (F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos")) >= needed)
            & (differing <= F.col("a.n") + F.col("b.n") - 2 * needed))


def _pairs_with_hub(buckets: DataFrame, percent: int) -> DataFrame:
    """Pair the sets of each shingle with the one that has it earliest."""
    hubs = buckets.groupBy("token").agg(
        F.min(F.struct("pos", "rep", "n", *SKETCH)).alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    hubs = hubs.select("token", "hub.*")
    return (buckets.alias("b").join(hubs.alias("a"), "token")
            .where((F.col("a.rep") != F.col("b.rep")) & _possible(percent))
            .select(F.least("a.rep", "b.rep").alias("a"), F.greatest("a.rep", "b.rep").alias("b")).distinct())


def _pairs_across(buckets: DataFrame, found: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with a common shingle that are in different components.

    The sets of a shingle's largest component meet only sets outside it.
    """
    placed = (buckets.join(found.select(F.col("id").alias("rep"), "component"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    per = placed.groupBy("token", "component").agg(F.count("*").alias("sets"))
    main = (per.groupBy("token").agg(F.max(F.struct("sets", "component")).alias("top"),
                                     F.count("*").alias("parts")).where("parts > 1")
            .select("token", "parts", F.col("top.component").alias("main")))
    # Many unlike sets meet where a passage is common. Their sketches must tell apart what the
    # short ones can't, or the pairs would grow with the square of the sets.
    wide = known.select(F.col("id").alias("wide_id"), "wide")
    mixed = placed.join(main, "token")
    mixed = mixed.join(wide, (F.col("rep") == F.col("wide_id")) & (F.col("parts") > FEW_COMPONENTS), "left")
    differing = F.col("a.n") + F.col("b.n") - 2 * F.ceil(percent * (F.col("a.n") + F.col("b.n")) / (100 + percent))
    return (mixed.where("component != main").alias("a").join(mixed.alias("b"), "token")
            .where((F.col("a.component") != F.col("b.component"))
                   & ((F.col("b.component") == F.col("b.main")) | (F.col("a.rep") < F.col("b.rep")))
                   & _possible(percent) & F.coalesce(_wide_difference() <= differing, F.lit(True)))
            .select(F.least("a.rep", "b.rep").alias("a"), F.greatest("a.rep", "b.rep").alias("b")).distinct())


def _verified(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar: first by two more orders, then by their whole sets."""
    one = known.select(*[F.col(c).alias(f"a_{c}") for c in ("id", "s", "first1", "first2")])
    other = known.select(*[F.col(c).alias(f"b_{c}") for c in ("id", "s", "first1", "first2")])
    both = F.size(F.array_intersect("a_s", "b_s"))
    return (pairs.join(one, F.col("a") == F.col("a_id")).join(other, F.col("b") == F.col("b_id"))
            .where(F.arrays_overlap("a_first1", "b_first1") & F.arrays_overlap("a_first2", "b_first2"))
            .where(100 * both >= percent * (F.size("a_s") + F.size("b_s") - both))
            .select("a", "b"))
