"""Score texts for toxicity from the letters of their words.

A text is the set of its words; a word is the bag of its character n-grams. Every n-gram
has a small vector, a text is the mean of its n-grams' vectors, and a linear softmax over
that mean gives the score. Vectors and softmax are trained together, so a misspelling that
was never seen still shares most of its n-grams with the words that were.

The model is fitted in one task on a bounded sample of labelled texts and then shrinks to
one weight per n-gram, which every scoring task receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from courtline.llm.columns import unused_name
from courtline.llm.text_blocks import PUNCTUATION, TextBlock, text_blocks

BLOCK_BYTES = 1 << 18
"""Texts worked on at once; their n-grams take about a hundred times as much memory."""


@dataclass(frozen=True)
class ToxicityParameters:
    """Settings of the classifier. At most `sample_texts` labelled texts are learned from."""

    sample_texts: int = 8_000
    buckets: int = 1 << 18
    orders: tuple[int, ...] = (3, 4, 5)
    width: int = 4
    steps: int = 1_200
    batch: int = 64
    rate: float = 0.3
    threshold: float = 0.3
    seed: int = 7


@dataclass(frozen=True)
class ToxicityModel:
    """The trained model with each n-gram vector already projected on the toxic direction."""

    weights: np.ndarray
    bias: float
    parameters: ToxicityParameters


def subwords(block: TextBlock, p: ToxicityParameters) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of each n-gram of each text's distinct words, ordered by text."""
    block = block.lower()
    starts, ends, text = block.words(PUNCTUATION)
    _, first = np.unique(block.keys(text, block.span_hashes(starts, ends)), return_index=True)
    first.sort()
    starts, sizes, text = starts[first] - 1, ends[first] - starts[first] + 2, text[first]
    at = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    left = np.repeat(starts + sizes, sizes) - at
    data = np.where(PUNCTUATION[block.data], 32, block.data).astype(np.uint32)
    data = np.concatenate([data, np.zeros(max(p.orders), np.uint32)])
    text = np.repeat(text, sizes)
    buckets, texts, h = [], [], np.zeros(len(block.data), np.uint32)
    for k in range(max(p.orders)):
        h = h * np.uint32(0x01000193) + data[k:k + len(h)] + np.uint32(k + 1)
        if k + 1 in p.orders:
            whole = left > k
            mixed = h[at[whole]] * np.uint32(0x9E3779B1)
            buckets.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(p.buckets))
            texts.append(text[whole])
    return np.concatenate(buckets), np.concatenate(texts)


def fit(texts: pa.Array, labels: np.ndarray, p: ToxicityParameters) -> ToxicityModel:
    """Train n-gram vectors and softmax together by stochastic gradients with per-row step sizes."""
    bags: list[np.ndarray] = []
    for block in text_blocks(texts, BLOCK_BYTES):
        ids, text = subwords(block, p)
        order = np.argsort(text, kind="stable")
        bags += np.split(ids[order].astype(np.int32), np.cumsum(np.bincount(text, minlength=block.n_rows))[:-1])
    rng = np.random.default_rng(p.seed)
    vectors = rng.uniform(-1, 1, (p.buckets, p.width)).astype(np.float32) / p.width
    softmax, bias = np.zeros((p.width, 2), np.float32), np.zeros(2, np.float32)
    seen, seen_softmax = np.full(p.buckets, 1e-8, np.float32), np.full((p.width, 2), 1e-8, np.float32)
    rows = rng.permutation([i for i, b in enumerate(bags) if len(b)])
    batches = [rows[i:i + p.batch] for i in range(0, len(rows), p.batch)]
    for k in rng.permutation(np.arange(p.steps) % max(1, len(batches))) if batches else ():
        part = batches[k]
        ids, sizes, truth = np.concatenate([bags[r] for r in part]), np.array([len(bags[r]) for r in part]), labels[part]
        mean = np.add.reduceat(vectors[ids], np.concatenate([[0], np.cumsum(sizes)[:-1]])) / sizes[:, None]
        z = mean @ softmax + bias
        prob = np.exp(z - z.max(1, keepdims=True))
        prob /= prob.sum(1, keepdims=True)
        prob[np.arange(len(truth)), truth] -= 1
        pull = prob @ softmax.T / sizes[:, None]
        used = np.flatnonzero(np.bincount(ids, minlength=p.buckets))
        step = np.stack([np.bincount(ids, np.repeat(pull[:, d], sizes), p.buckets)[used] for d in range(p.width)], 1)
        grad = mean.T @ prob
        seen_softmax += grad ** 2
        softmax -= p.rate * grad / np.sqrt(seen_softmax)
        bias -= p.rate * prob.mean(0)
        seen[used] += (step ** 2).mean(1)
        vectors[used] -= p.rate * step / np.sqrt(seen[used])[:, None]
    way = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel(vectors @ way, float(bias[1] - bias[0]), p)


def score(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of the toxic class for each text; a text without words gets the bias alone."""
    out = []
    for block in text_blocks(texts, BLOCK_BYTES):
        ids, text = subwords(block, model.parameters)
        n = np.bincount(text, minlength=block.n_rows)
        total = np.bincount(text, model.weights[ids], minlength=block.n_rows)
        out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + model.bias, -50, 50))))
    return np.concatenate(out) if out else np.zeros(0)


LABELLED = "crc32(cast(doc_id as string)) % 4 != 2"
"""Documents whose labels may be learned from; the others measure the classifier."""


def train(docs: DataFrame, labels: DataFrame, p: ToxicityParameters = ToxicityParameters()) -> ToxicityModel:
    """Fit the classifier on the labelled documents outside the held-out quarter.

    If there are more than `sample_texts`, those with the smallest hashes of doc_id are taken.
    NULL labels and documents without a label are left out. Without any usable label the model
    scores every text 0.
    """
    known = labels.where("toxic is not null").where(LABELLED).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(p.sample_texts)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        if rows.num_rows:
            rows = rows.take(pa.compute.sort_indices(rows, [("text", "ascending"), ("toxic", "ascending")])).combine_chunks()
            model = fit(rows["text"].chunk(0), np.asarray(rows["toxic"]), p)
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    found = sample.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(1).mapInArrow(
        learn, "weights binary, bias double").first()
    if found is None:
        return ToxicityModel(np.zeros(p.buckets, np.float32), -50.0, p)
    return ToxicityModel(np.frombuffer(found.weights, np.float32), found.bias, p)


def score_documents(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """All rows and columns with a column `name` (0 to 1, higher: more likely toxic).

    Only the text is looked at. NULL and empty texts and texts without words get the model's
    bias, so repeated texts always get equal scores. An existing column of that name is replaced.
    """
    @F.pandas_udf("double")
    def toxicity(texts):
        return pd.Series(score(pa.array(texts, pa.string(), from_pandas=True), model))

    return docs.withColumn(name, toxicity(F.col("text").cast("string")))


def toxicity_report(docs: DataFrame, labels: DataFrame, p: ToxicityParameters = ToxicityParameters()) -> DataFrame:
    """Per document, whether it was held out from learning, its score and the verdict."""
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels, p))
    return scored.select(
        "doc_id", F.expr(f"not coalesce({LABELLED}, true)").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= p.threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, p: ToxicityParameters = ToxicityParameters()) -> DataFrame:
    """The documents that the classifier does not call toxic, with their own columns."""
    name = unused_name(docs, "toxicity")
    return score_documents(docs, train(docs, labels, p), name).where(F.col(name) < p.threshold).drop(name)
