"""Benchmark passages in documents against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tickweave.llm.decontamination import benchmark_passages


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, items):
    """Hit words as spans, and the items found, by comparing every window at every place."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        for window in {tuple(item[i: i + size]) for i in range(len(item) - size + 1)} if item else ():
            for i in range(len(own) - size + 1):
                if tuple(own[i: i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(name)
    starts = sorted(i for i in hit if i - 1 not in hit)
    ends = sorted(i + 1 for i in hit if i + 1 not in hit)
    return len(own), list(zip(starts, ends)), sorted(found)


@pytest.mark.parametrize("part_windows", [1 << 18, 40])
def test_hits_equal_a_plain_search(spark, part_windows):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["Ab", "b7", "été", "d", "x", "y", "z"]) for _ in range(n))
    items = [some(n) for n in (1, 2, 3, 9, 10, 11, 25, 40)] + ["of of of of of of of of of of of of", "", None, "?!",
                                                                "rare word"]
    items = [(i, text) for i, text in enumerate(items)] + [(100, items[7]), (7, items[7]), (2, "another of that id")]
    texts = [None, "", " .", "d", "of " * 500, "Rare, word", "rare", "word rare"]
    for i in range(40):
        item = words(items[i % 8][1])
        cut = item[rng.randrange(3):][:rng.randrange(5, 40)]
        texts.append(f"{some(6)} -- {'! '.join(cut).upper()} {some(rng.randrange(30))}")
    texts += [texts[-1], texts[-1]]
    docs = [(i if i < 47 else 47, text, "clash") for i, text in enumerate(texts)]
    found = benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string, hash string").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"), part_windows=part_windows)
    got = sorted((r["doc_id"], r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in found.collect())
    names = [(str(i), text) for i, text in items]
    assert got == sorted((i, *plain_search(text, names)) for i, text, _ in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["spans"]) for r in benchmark_passages(docs, items).collect()] == [(2, [])]
    assert benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
