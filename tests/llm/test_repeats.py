"""Removed bytes equal a brute-force search for repeated 400-byte strings. Texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from courtline.llm.repeats import GATHERED, LENGTH, prefix_intervals, repeat_report


def _brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone, strict=True) if not g)).hexdigest()


@pytest.mark.parametrize("gathered", [GATHERED, 8, 0])
def test_equals_brute_force(spark, gathered):
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choices("abcdé \n", k=n))

    base = text(1500)
    texts = [None, "", "x" * 399, "x" * 400, "y" * 401, "xyz" * 300, "ab" + "xyz" * 140, base, base, text(900)]
    for n in (398, 399, 400, 401, 700):
        cut = rng.randrange(700)
        texts.append(text(rng.randrange(300)) + base[cut:cut + n] + text(rng.randrange(300)))
    for _ in range(12):
        edited = list(base)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    texts.append(texts[9][100:600] + texts[9][50:550])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, copies int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeat_report(docs, gathered).collect()}
    assert got == dict(enumerate(_brute(texts)))
    assert repeat_report(docs.where("false"), gathered).collect() == []


def test_intervals_nest():
    assert list(prefix_intervals([3, 5, 3, 1])) == [(5, 1, 2), (3, 0, 3), (1, 0, 4)]
