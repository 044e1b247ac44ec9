"""Collocations equal a brute-force count over the texts. Texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from courtline.llm.phrases import FILTER_BITS, collocations, phrases_by_text


def _brute_force(rows, min_count, top):
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        text, lang = re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: c for p, c in f.items() if c >= min_count and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p in often for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and f[p] >= f[(p[0], *p[i:j])]}
    best = {}
    for p, a in often.items():
        if p not in inside:
            lang, cuts = p[0], []
            for k in range(2, len(p)):
                left, right = f[p[:k]], f[(lang, *p[k:])]
                cuts.append((1000 * a * n[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            best.setdefault(lang, []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, found in best.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1))


def _rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abCdé ", k=rng.randint(1, 4))) for _ in range(60)]
    fixed = ["New York city hall", "x" * 90 + " y", "of the"]
    rows = [(0, None, "en"), (1, "", None), (2, "\t \n", "en"), (3, "Lone", "xx"), (4, "a b " * 9000, "und")]
    for i in range(5, 160):
        words = [rng.choice(fixed) if rng.random() < .2 else rng.choice(vocabulary) for _ in range(rng.randint(1, 120))]
        text = "".join(w + rng.choice([" "] * 12 + ["  ", "\t", ". ", "\n", ",", "!?"]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "de", None])))
    return rows + rows[20:30]


def test_collocations_equal_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "k", 0.5) for r in rows], "doc_id long, text string, lang string, phrase string, n double").repartition(5)
    for min_count, top in ((12, 2000), (5, 40)):
        found = collocations(docs, min_count, top).collect()
        assert sorted(tuple(r)[:8] for r in found) == _brute_force(rows, min_count, top)
    texts = {d: t.encode() for d, t, _ in rows if t}
    for r in found:
        at = re.findall("[^ \t]+", texts[r.doc_id][r.start:].decode())
        assert " ".join(at).lower().startswith(r.phrase)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_runs_that_share_a_fingerprint_are_counted_by_text(spark):
    docs = spark.createDataFrame([(1, "one two. one two. two three", "en"), (2, "one  two one", "en")], "doc_id long, text string, lang string")
    texts = docs.select("*", F.xxhash64("lang").alias("lang_hash"))
    everything = spark.sparkContext.broadcast(np.full(1 << (FILTER_BITS - 6), ~np.uint64(0)))
    found = {r.phrase: (r.size, r.n, r.doc_id, r.start) for r in phrases_by_text(texts, everything).collect()}
    assert found == {"one": (1, 4, 1, 0), "two": (1, 4, 1, 4), "three": (1, 1, 1, 22), "one two": (2, 3, 1, 0),
                     "two three": (2, 1, 1, 18), "two one": (2, 1, 2, 5), "one two one": (3, 1, 2, 0)}
