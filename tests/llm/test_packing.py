"""Packed pieces give back every token, keep the limits and waste little. Texts are made up."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm.packing import SequenceLimits, best_fit, pack_documents

TEXTS = [None, "", "It's  <|endoftext|> fine\u0085  \x1c 12345 été", "word " * 5000, "x" * 300, "\n\n \t a", "日本語 тест 🙂 <|im_start|>", "same", "same"]


def _tokens(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_hold_every_token(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [t for p in pieces for t in p.ids] == _tokens(text)
        assert all(p.length == 2048 for p in pieces[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_very_long_runs_of_blanks(spark):
    texts = [" " * 2_000_000, "a" + " \n" * 600_000 + "b", "c" + "\t" * 9_999 + "d"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [t for p in pieces for t in p.ids] == _tokens(text)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("score", ["residual_norm", "dot_product"])
def test_every_limit_holds(score):
    lengths = np.sort(np.random.default_rng(3).integers(1, 500, 400))[::-1]
    limits = SequenceLimits(tokens=1000, documents=5, attention=300_000, score=score)
    sequence, _ = best_fit(lengths, limits)
    for s in set(sequence.tolist()):
        own = lengths[sequence == s]
        assert own.sum() <= 1000 and len(own) <= 5 and (own ** 2).sum() <= 300_000


def test_default_limits_waste_little():
    lengths = np.sort(np.random.default_rng(5).lognormal(5.5, 1, 5000).astype(int).clip(1, 2048))[::-1]
    sequence, _ = best_fit(lengths, SequenceLimits())
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_too_long_piece_is_refused():
    with pytest.raises(ValueError):
        best_fit(np.array([3000]), SequenceLimits())
