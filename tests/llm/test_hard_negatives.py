"""Hard negatives against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercalake.llm.hard_negatives import hard_negatives, reaching, vertical_scan


def plain_negatives(rows, every):
    kept = {i: (l, [math.floor(256 * x) for x in v]) for i, v, l in rows
            if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, own) in kept.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, (l, v) in kept.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(s, i) for s, i, l in scored if l != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(anchor, positive, n, i, -p, -s) for n, (s, i) in enumerate(inside[:10], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few centres, with ties, copies and broken rows."""
    pick = random.Random(3)
    centres = [[pick.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(n, [round(x + pick.gauss(0, 0.15), 2) for x in centres[n % 4]], pick.choice([n % 4, n % 4, pick.randrange(4)])) for n in range(700)]
    rows += [(n + 700, v, l) for n, (_, v, l) in enumerate(rows[:60])] + [(n, [0.5] * 20, 1) for n in range(800, 830)]
    return rows + [(900, None, 1), (901, [0.1] * 20, None), (902, [0.1, None], 2), (904, [float("nan")] * 20, 1), (905, [float("inf")] * 20, 1),
                   (None, [0.1] * 20, 1), (910, [], 3), (920, [-0.4, 0.5], 1), (930, [0.0] * 20, 2)]


def test_equals_a_comparison_of_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr("mercalake.llm.hard_negatives.BLOCK_ROWS", 150)
    monkeypatch.setattr("mercalake.llm.hard_negatives.ANCHORS_TOGETHER", 7)
    table = spark.createDataFrame(vectors, "id long, lane array<double>, block int").repartition(3)
    found = hard_negatives(table.union(table.where("id < 50")), F.col("id") % 10 == 0, "id", "lane", "block", lanes=3)
    assert sorted(map(tuple, found.collect())) == plain_negatives(vectors, 10)


def test_scan_reads_to_the_end_only_what_may_count():
    columns = np.random.default_rng(1).integers(-20, 20, (64, 5000))
    anchor = np.where(np.arange(64) < 8, 900, 1)
    seen = []
    at, scores = vertical_scan(columns, anchor, np.arange(5000), lambda s, *b: seen.append(len(s)) or reaching(s, *b, 5))
    assert seen[1] < 500 and set(np.argsort(-(anchor @ columns))[:5]) <= set(at) and (scores == (anchor @ columns)[at]).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(empty, F.col("vec_id") % 2 == 0).collect() == []
