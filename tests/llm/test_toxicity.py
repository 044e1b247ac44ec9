"""The classifier finds held-out toxic texts, also by spellings it never saw. Texts are made up."""

from __future__ import annotations

import random
import zlib

from courtline.llm.toxicity import drop_toxic, score_documents, toxicity_report, train

RUDE = ["grumbleface", "nastywort", "blathersnout"]


def _corpus():
    rng = random.Random(1)
    plain = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(900):
        words, toxic = rng.choices(plain, k=60), int(i % 5 == 0)
        if toxic:
            words[5:8] = [rng.choice(RUDE) for _ in range(3)]
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_and_new_spellings(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_report(docs, labels).collect()}
    held = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i, r in got.items() if r.held_out} == set(held)
    assert sum(got[i].predicted == rows[i][2] for i in held) > 0.95 * len(held)
    model = train(docs, labels)
    odd = spark.createDataFrame([(1, rows[1][1] + " grumblefacee nastywortt grumblfacee"), (2, rows[1][1]), (3, None), (4, ""), (5, "!")],
                                "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in score_documents(odd, model).collect()}
    assert score[1] > 0.5 > score[2] and score[3] == score[4] == score[5]
    assert drop_toxic(docs, labels).columns == docs.columns


def test_empty_tables_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity_report(docs, labels).collect()] == [0]
    assert toxicity_report(docs.where("false"), labels).collect() == []
