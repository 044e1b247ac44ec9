"""Quality, decontamination and near-duplicate results equal brute-force versions. Texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from courtline.llm.decontaminate import contamination_report, drop_contaminated
from courtline.llm.near_duplicates import drop_near_duplicates, near_duplicate_report
from courtline.llm.quality import judge_documents


def _texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [None, "", " \n\t", "Two words", "two  WORDS", "five short words are here", "#* a <b> | %\n#* a <b> | %\n\n\n"]
    base = rng.choices(vocabulary, k=200)
    for i in range(60):
        own = list(base) if i % 3 else rng.choices(vocabulary, k=rng.randint(1, 120))
        for _ in range(i % 7):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        cut = rng.randrange(len(own))
        texts.append(" ".join(own[:cut]) + "\n" + " ".join(own[cut:]).capitalize())
    texts += [texts[10], "again and again " * 20, "Menu home about contact\n" + " ".join(rng.choices(vocabulary, k=40))]
    return texts


def _frame(spark, texts, **more):
    return spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n int")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(spark):
    texts = _texts()
    for r in judge_documents(_frame(spark, texts)).collect():
        text, words = texts[r.doc_id] or "", _words(texts[r.doc_id])
        lines = Counter(x for x in text.split("\n") if _words(x))
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_boilerplate_is_counted_per_host_and_text(spark):
    rng = random.Random(2)
    menu = "Home - About - Contact - " + " ".join(f"item{k}" for k in range(30))
    rows = []
    for i in range(60):
        own = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(25))
        rows.append((i, f"{menu}\n{own}" if i < 20 else own, "a"))
        rows.append((100 + i, f"{menu}\n{own}" if i < 5 else own, None))
        rows.append((200 + i, f"copied {own}" if i < 1 else rows[2][1], "b"))
    got = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i] for i in range(20)) and all(got[i] for i in range(20, 60))
    assert all(got[i] for i in got if i >= 100)


def test_boilerplate_of_a_large_host_is_found(spark):
    menu = "Home - About - Contact - " + " ".join(f"item{k}" for k in range(30))
    own = [" ".join(f"word{i}x{k}" for k in range(25)) for i in range(600)]
    rows = [(i, f"{menu}\n{t}" if i < 11 else t, "a") for i, t in enumerate(own)]
    got = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i in got if not got[i]} == set(range(11))


def test_benchmark_phrases(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "the"]
    items = [(k, " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([30, 12, 10, 4, 1])] + [(7, None), (8, "!"), (9, "The the THE")]
    items.append((10, items[0][1]))
    texts = [None, "", "...", "the-the, the!"]
    for i in range(40):
        own = rng.choices(vocabulary, k=80)
        k = i % 9
        said = (items[k][1] or "").split()
        if i < 30 and said:
            cut = said[i % 5:i % 5 + 14]
            own[20:20 + len(cut)] = [w.upper() if w != "é" else w for w in cut]
        texts.append(" ,".join(own))

    def words(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    docs, bench = _frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    clean = set()
    for r in contamination_report(docs, bench).collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for k, text in items:
            said = words(text)
            for phrase in [said[i:i + 10] for i in range(max(1, len(said) - 9))] if said else []:
                for i in range(len(own) - len(phrase) + 1):
                    if own[i:i + len(phrase)] == phrase:
                        hit |= set(range(i, i + len(phrase)))
                        found.add(str(k))
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.n_near >= bool(hit)
        clean |= set() if hit else {r.doc_id}
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == clean
    assert contamination_report(docs.where("false"), bench).collect() == []
    assert {r.n_hit for r in contamination_report(docs, bench.where("false")).collect()} == {0}


def test_near_duplicate_groups(spark):
    texts = _texts()
    sets = []
    for t in texts:
        own = [w.lower() for w in _words(t)]
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = _frame(spark, texts)
    got = {r.doc_id: r for r in near_duplicate_report(docs).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert {r.doc_id for r in drop_near_duplicates(docs.union(docs)).collect()} == {i for i in range(len(texts)) if group[i] == i}
    assert near_duplicate_report(docs.where("false")).collect() == []


@pytest.mark.parametrize("changed", [4, 5])
def test_large_groups_of_near_copies_stay_whole(spark, changed):
    rng = random.Random(changed)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for i in range(3000):
        own = list(base)
        for k in rng.sample(range(200), changed):
            own[k] = f"x{i}y{k}"
        texts.append(own)
    has = np.zeros((len(texts), 196), np.float32)
    for i, own in enumerate(texts):  # a changed word is in no other text, so only the base's shingles can be common
        has[i] = [own[k:k + 5] == base[k:k + 5] for k in range(196)]
    common = has @ has.T
    linked = 100 * common >= 75 * (2 * 196 - common)
    group = np.arange(len(texts))
    while True:
        low = np.where(linked, group, len(texts)).min(1)
        low = np.minimum(low, group)
        if (low == group).all():
            break
        group = low
    got = {r.doc_id: r.component_id for r in near_duplicate_report(_frame(spark, map(" ".join, texts))).collect()}
    assert len(set(group.tolist())) < len(texts)
    assert got == dict(enumerate(group.tolist()))
