"""Passages are removed from later documents only, and only when long enough. Texts are made up."""

from __future__ import annotations

import random

import numpy as np

from courtline.llm.line_dedup import drop_repeated_passages, line_dedup_report, patience_align

A, B, C = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
NOTICE = "all rights reserved"


def _texts(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, line int")
    return sorted(((r.doc_id, r.text) for r in drop_repeated_passages(docs).collect()), key=lambda r: (r[0] or -1, r[1] or ""))


def test_later_document_loses_shared_passages(spark):
    rows = [(1, f"{A}\n\n{B}\n{NOTICE}"), (2, f"own line\n{A} \r\n\n{B}\nend"), (3, f"{NOTICE}\nnew"), (4, f"{C}\n{C}"),
            (5, C), (6, None), (7, ""), (8, "own line\nx")]
    assert _texts(spark, rows) == [
        (1, rows[0][1]), (2, "own line\n\nend"), (3, rows[2][1]), (4, rows[3][1]), (5, ""), (6, None), (7, ""), (8, "own line\nx")]


def test_short_lines_add_up_to_a_passage_across_earlier_documents(spark):
    lines = [" ".join(f"w{i}{k}" for k in range(10)) for i in range(4)]
    rows = [(1, lines[1]), (2, "\n".join(lines)), (3, "\n".join(["mine", *lines, "mine too"]))]
    assert _texts(spark, rows)[2] == (3, "mine\nmine too")


def test_every_copy_of_a_passage_goes_whatever_document_has_it(spark):
    lines = [" ".join(f"v{i}{k}" for k in range(10)) for i in range(4)]
    passage = "\n".join(lines)
    rows = [(1, "\n".join(reversed(lines))), (2, f"{passage}\n{A}"), (3, f"mine\n{passage}\n\nand\n{passage}\n{A}\nmore\n{A}")]
    assert _texts(spark, rows) == [(1, rows[0][1]), (2, rows[1][1]), (3, "mine\n\nand\nmore")]


def test_lines_from_different_places_are_no_passage(spark):
    lines = [" ".join(f"u{i}{k}" for k in range(10)) for i in range(5)]
    joined = "\n".join(lines)
    apart = [(i, f"own {i}\n{line}\nmine {i}") for i, line in enumerate(lines)]
    assert _texts(spark, [*apart, (9, joined)])[-1] == (9, joined)
    assert _texts(spark, [(1, "\nother text\n".join(lines)), (9, joined)])[-1] == (9, joined)


def _common_runs_removed(texts, min_words=25):
    """Every line in a run of lines that also stands, as it is, in an earlier text."""
    split = [[x for x in t.split("\n")] for t in texts]
    out = []
    for i, own in enumerate(split):
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = own[a:b]
                if len(" ".join(run).split()) >= min_words and any(
                        run == other[k:k + b - a] for other in split[:i] for k in range(len(other))):
                    gone |= set(range(a, b))
        out.append("\n".join(x for k, x in enumerate(own) if k not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(1)
    lines = [" ".join(f"{chr(97 + i)}{k}" for k in range(rng.choice([1, 8, 13, 26]))) for i in range(12)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    want = _common_runs_removed(texts)
    assert [t for _, t in _texts(spark, [(i + 1, t) for i, t in enumerate(texts)])] == want
    assert sum(a != b for a, b in zip(texts, want)) > 20


def test_repeated_ids_rows_and_copies(spark):
    rows = [(1, A), (1, A), (2, f"{B}\nx"), (2, f"y\n{B}"), (None, C), (3, C), *((i, A) for i in range(10, 60))]
    got = _texts(spark, rows)
    assert len(got) == len(rows) and got.count((1, A)) == 2
    assert sum(B in (t or "") for i, t in got if i == 2) == 1
    assert (None, C) in got and (3, "") in got
    assert all(t == "" for i, t in got if (i or 0) >= 10)


def test_report_and_empty_table(spark):
    docs = spark.createDataFrame([(1, A), (2, A)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed_lines, r.n_removed_chars) for r in line_dedup_report(docs).collect()} == {(1, 0, 0), (2, 1, len(A))}
    assert line_dedup_report(docs.where("false")).collect() == []


def test_alignment_keeps_one_order():
    here, there = np.arange(6), np.array([5, 0, 1, 9, 2, 3])
    assert patience_align(here, there, np.ones(6, bool)).tolist() == [False, True, True, False, True, True]
    # The repeated line 3 -> 7 does not fit between the unique lines around it.
    assert patience_align(np.arange(4), np.array([0, 7, 2, 3]), np.array([1, 0, 1, 0], bool)).tolist() == [True, False, True, True]
