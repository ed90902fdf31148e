"""Hard negatives against a plain comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickweave.llm import hard_negatives as H


def plain(rows, anchor):
    """All scores of all anchors, sorted."""
    known = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        known[i] = min(known.get(i, (label, whole)), (label, whole))
    found = []
    for a, (label, vector) in known.items():
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in known.items() if i != a)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fit = [(i, -s) for s, i, own in scored if own != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(a, positive, rank + 1, i, -score, s) for rank, (i, s) in enumerate(fit[:3])]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_equals_comparing_all_rows(spark, monkeypatch, small):
    """With small blocks and first passes, cells are cut up and most searches go on."""
    if small:
        for name, value in {"BLOCK_ROWS": 16, "FIRST_ROWS": 20, "CENTRES": 5, "QUERY_GROUP": 20}.items():
            monkeypatch.setattr(H, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 7))
    rows = [(i, (centres[i % 6] + rng.normal(size=7) * 0.7).tolist(), int(i % 6 if i % 5 else rng.integers(6)))
            for i in range(400)]
    rows += [(1000 + i, rows[3][1], 3 + i % 2) for i in range(60)]                     # one vector many times
    rows += [(2000, None, 1), (2005, [1.0, None, 2.0], 1), (2010, [float("nan")] * 7, 1), (2015, [1.0] * 7, None),
             (2020, [float("inf")] * 7, 2), (None, [1.0] * 7, 2), (2025, [3.0, 1.0], 2), (2030, [], 2),
             (2035, [0.0] * 7, 4), (5, rows[5][1], rows[5][2]), (2040, [300.0, -9e5] + [0.5] * 5, 1)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, cell int")
    found = H.hard_negatives(table.repartition(5), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 5 == 0)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert H.hard_negatives(none, F.lit(True)).count() == 0


def test_cells_come_in_order_and_bound_their_rows():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 10)) * 100
    cells = H.Cells([H.learn_centres(rows[:, :5], 6), H.learn_centres(rows[:, 5:], 6)])
    own, near, far = cells.place(rows)
    names, counts = np.unique(own, return_counts=True)
    cells.measure(names, counts, *(np.array([d[own == c].max() for c in names]) for d in (near, far)))
    visited = list(cells.visit(rows[0]))
    assert sorted(cell for cell, _, _ in visited) == sorted(names)
    assert all(a[1] >= b[1] for a, b in zip(visited, visited[1:]))
    for cell, high, low in visited:
        scores = rows[own == cell] @ rows[0]
        assert low <= scores.min() and scores.max() <= high
