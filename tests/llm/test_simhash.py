"""SimHash fingerprints and their groups equal brute-force versions. Texts are made up."""

from __future__ import annotations

import random
import re

import xxhash

from courtline.llm.simhash import group_fingerprints, simhash_groups


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """The smallest place that each fingerprint reaches."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_groups_equal_brute_force_also_across_slices(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(25):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 60])):
            prints.add(at)
            step = rng.sample(range(64), rng.choice([1, 4, 5, 9]))
            at ^= sum(1 << b for b in step)
    prints |= {12345 ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(0, 64, 5) for b in range(a) for c in (a, 63)}
    signed = sorted(map(_signed, prints))
    want = [signed[k] for k in _groups([v % (1 << 64) for v in signed])]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for slice_rows in (4096, 16):
        root = {r.fingerprint: r.root for r in group_fingerprints(frame, slice_rows).collect()}
        assert [root.get(v, v) for v in signed] == want


def test_documents_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcXYZé", k=rng.randint(1, 5))) for _ in range(200)]
    texts = [None, "", " \n", "One", "one", "two parts \x0b here", "A b c d", "a B c d e"]
    base = rng.choices(vocabulary, k=400)
    for i in range(60):
        own = list(base) if i % 2 else rng.choices(vocabulary, k=rng.randint(1, 30))
        for _ in range(i % 5):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\t", "\n "]).join(own))
    texts += [texts[9], "again " * 70_000 + "and once more then"]
    ids = [3 * i % len(texts) if len(texts) % 3 else i for i in range(len(texts))]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in zip(ids, texts)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    prints = [_fingerprint(t) for t in texts]
    groups = _groups(prints)
    first = {g: min(d for d, h in zip(ids, groups) if h == g) for g in groups}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {d: (f"{p:016x}", first[g]) for d, p, g in zip(ids, prints, groups)}
    assert len(set(groups)) < len(texts) - 20


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (2, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_groups(rows).collect())
    assert got == [("2", "2"), ("2", "2"), ("None", "2"), ("None", "2"), ("None", "None")]
