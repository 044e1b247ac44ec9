"""Hard negatives equal a brute-force search over all pairs. Vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from courtline.llm.hard_negatives import Bucket, best_rows, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, bucket int"


def _brute_force(rows, anchors):
    known = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    out = []
    for a in sorted(set(anchors) & set(known)):
        label, vector = known[a]
        scores = {v: sum(x * y for x, y in zip(vector, w)) for v, (_, w) in known.items()}
        order = sorted(known, key=lambda v: (-scores[v], v))
        for p in [v for v in order if v != a and known[v][0] == label][:5]:
            fits = [v for v in order if known[v][0] != label and 80 * scores[p] <= 100 * scores[v] <= 100 * scores[p]]
            out += [(a, p, rank, v, scores[p], scores[v]) for rank, v in enumerate(fits[:5], 1)]
    return sorted(out)


def _rows():
    rng = random.Random(6)
    centres = [[rng.gauss(0, .3) for _ in range(12)] for _ in range(4)]
    rows = [(v, [x + rng.gauss(0, .12) for x in rng.choice(centres)], rng.randrange(4)) for v in range(600)]
    rows += [(600 + v, rows[3][1], v % 3) for v in range(80)]
    rows += [(700, None, 1), (701, [0.1, None], 1), (702, [math.nan] * 12, 1), (703, [math.inf] * 12, 2), (704, [.5] * 12, None),
             (705, [], 1), (706, [.4, .3], 2), (710, [0.0] * 12, 3), (720, [-.4] * 12, 9), (730, [5.0] * 12, 0)]
    return rows


def test_equals_brute_force_in_one_and_in_many_buckets(spark):
    rows = _rows()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:40]], SCHEMA).repartition(4)
    want = _brute_force(rows, range(0, 1000, 10))
    assert len(want) > 500
    for bucket_rows in (8192, 50):
        found = hard_negatives(frame, F.col("vec_id") % 10 == 0, bucket_rows)
        assert sorted(map(tuple, found.collect())) == want


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_candidates_hold_every_high_score():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(500, 8)) * 100)
    bucket = Bucket(vectors)
    left_out = 0
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        least = np.sort(scores)[-20]
        near = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(near)
        left_out += 500 - len(near)
    assert left_out > 500 * 50 // 10


def test_large_products_are_exact():
    row = np.array([[2.0 ** 30 + 1, 2.0 ** 30 + 3]])
    assert Bucket(row).scores(row[0], np.array([0]))[0] == (2 ** 30 + 1) ** 2 + (2 ** 30 + 3) ** 2


def test_repeated_rows_take_one_place():
    ids, scores = np.array([5] * 30 + [1, 2, 3]), np.array([9] * 30 + [8, 8, 7])
    best = best_rows(ids, scores, 3)
    assert ids[best].tolist() == [5, 1, 2]
