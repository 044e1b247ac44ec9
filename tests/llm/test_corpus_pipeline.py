"""All stages together: repeated, benchmark and toxic texts go, the rest is packed. Texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_clean_documents_are_packed(spark, scratch_dir):
    rng = random.Random(8)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    item, copied = text(30), text(80)
    texts = [copied, copied, text(60) + " " + item, None, "", *(text(70) for _ in range(20))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == set(range(len(texts))) - {1, 2}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns, name


def test_columns_with_clashing_names_survive_every_stage(spark, scratch_dir):
    names = ["_hash", "_removed", "_worded", "_toxicity", "toxicity", "_doc", "_text"]
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, 9, *names), (2, text + "\nmore", 9, *names)],
                                 "doc_id long, text string, n_chars long, " + ", ".join(f"`{n}` string" for n in names))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, "never seen")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, scratch_dir).collect()
        assert rows and all([r[n] for n in names] == names for r in rows), name
