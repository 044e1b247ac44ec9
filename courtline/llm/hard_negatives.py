"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Vectors are kept in buckets of similar length. In a bucket the score that an anchor looks for
becomes a least cosine, as no vector there is longer than the longest. For a cosine that high,
every coordinate of a unit vector has to lie in a range around the anchor's own. Each bucket holds
sorted lists of its coordinates; the ranges of the anchor's largest coordinates, its focus, cut
candidates out of these lists, and only vectors in all of them are scored in full.

Buckets and blocks of anchors have bounded sizes, and each bucket meets each block in one task.
Copies of a vector are spread over buckets like any others. A bucket hands on no more than the
few best rows of each anchor, which is all that can be among the best of all buckets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtline.sources.tables import store

STEPS = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT, MOST_PERCENT = 80, 100
FOCUS = 4
BUCKET_ROWS = 8192
ANCHOR_ROWS = 1024
_SLACK = 1e-9
"""Ranges are wider by this much, so rounding never loses a candidate."""
_LARGEST = 2 ** 63 - 1


def whole_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole steps of 1/256, of rows that have a label and only finite components."""
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    return rows.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "label", steps.alias("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.asarray(pc.list_value_length(vectors)).astype(np.int64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.asarray(pc.list_flatten(vectors))
    return out


class Bucket:
    """Vectors of similar length with sorted lists of the coordinates of their directions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0.0)
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self._lists:
            order = np.argsort(self.directions[:, coordinate])
            self._lists[coordinate] = order, self.directions[order, coordinate]
        return self._lists[coordinate]

    def candidates(self, anchor: np.ndarray, least_score: float) -> np.ndarray:
        """Rows that may score `least_score` or more with the anchor."""
        length = np.linalg.norm(anchor)
        if least_score <= 0:
            return np.arange(len(self.vectors))
        cosine = least_score / max(length * self.longest, 1e-300) - _SLACK
        if cosine > 1:
            return np.zeros(0, np.int64)
        angle, direction = np.arccos(max(cosine, -1.0)), anchor / length
        found = None
        for k in np.argsort(-np.abs(direction))[:FOCUS]:
            own = np.arccos(np.clip(direction[k], -1, 1))
            low, high = np.cos(min(own + angle, np.pi)) - _SLACK, np.cos(max(own - angle, 0.0)) + _SLACK
            if found is None:
                order, values = self._list(k)
                found = order[np.searchsorted(values, low):np.searchsorted(values, high, side="right")]
            else:
                found = found[(self.directions[found, k] >= low) & (self.directions[found, k] <= high)]
        return found

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products with whole numbers; past 53 bits in whole arithmetic."""
        some = self.vectors[rows]
        if len(some) and np.abs(some).max(initial=0) * np.abs(anchor).sum() >= 2 ** 53:
            exact = (sum(int(x) * int(y) for x, y in zip(row, anchor)) for row in some)
            return np.array([max(-_LARGEST, min(score, _LARGEST)) for score in exact], dtype=np.int64)
        return (some @ anchor).astype(np.int64)


def best_rows(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, equal ones by smaller id; a repeated row takes one place."""
    if len(scores) > 4 * n:
        keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    else:
        keep = np.arange(len(scores))
    order = keep[np.lexsort((ids[keep], -scores[keep]))]
    new = np.ones(len(order), bool)
    new[1:] = (ids[order][1:] != ids[order][:-1]) | (scores[order][1:] != scores[order][:-1])
    if new.sum() < min(n, len(scores)) and len(keep) < len(scores):
        # Repeated rows took places of others.
        _, first = np.unique(np.stack([ids, scores]), axis=1, return_index=True)
        return first[np.lexsort((ids[first], -scores[first]))][:n]
    return order[new][:n]


def _meet(rows: DataFrame, anchors: DataFrame, buckets: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`search` applied to every bucket of rows with every block of anchors."""
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")
    everywhere = anchors.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    met = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return met.groupBy("bucket", "block").cogroup(everywhere.groupBy("bucket", "block")).applyInArrow(search, schema)


def _width(rows: pa.Table, anchors: pa.Table) -> int:
    return max((int(pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (rows, anchors)), default=0)


def _positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of the bucket that have each anchor's label."""
    width = _width(rows, anchors)
    ids, labels, vectors = np.asarray(rows["vec_id"]), np.asarray(rows["label"]), _matrix(rows["vector"], width)
    found = []
    by_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
    buckets = {label: Bucket(vectors[own]) for label, own in by_label.items()}
    for anchor_id, label, anchor in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"], width)):
        if label not in by_label:
            continue
        own, bucket = ids[by_label[label]], buckets[label]
        # A few rows give a score that the best ones reach at least.
        first = np.flatnonzero(own[:16 * POSITIVES] != anchor_id)
        start = best_rows(own[first], bucket.scores(anchor, first), POSITIVES)
        least = bucket.scores(anchor, first[start[-1:]])[0] if len(start) == POSITIVES else -1
        near = bucket.candidates(anchor, float(least))
        near = near[own[near] != anchor_id]
        scores = bucket.scores(anchor, near)
        best = best_rows(own[near], scores, POSITIVES)
        found.append((np.full(len(best), anchor_id), own[near][best], scores[best]))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], columns)))


def _negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """For each anchor and positive, the best rows of the bucket that have another label and a score in the band."""
    width = _width(rows, anchors)
    ids, labels, bucket = np.asarray(rows["vec_id"]), np.asarray(rows["label"]), Bucket(_matrix(rows["vector"], width))
    found = []
    for anchor_id, label, positives, anchor in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(),
                                                   anchors["positives"].to_pylist(), _matrix(anchors["vector"], width)):
        # No score lies between 80 and 100 percent of a negative one.
        positives = [p for p in positives if p["positive_score"] >= 0]
        if not positives:
            continue
        least = min(p["positive_score"] for p in positives) * LEAST_PERCENT / 100
        near = bucket.candidates(anchor, least)
        near = near[labels[near] != label]
        scores = bucket.scores(anchor, near)
        for p in positives:
            score = p["positive_score"]
            fits = np.flatnonzero((scores >= -(-LEAST_PERCENT * score // 100)) & (scores <= MOST_PERCENT * score // 100))
            best = fits[best_rows(ids[near][fits], scores[fits], NEGATIVES)]
            found.append((np.full(len(best), anchor_id), np.full(len(best), p["positive_id"]), np.full(len(best), score), ids[near][best], scores[best]))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
    return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], columns)))


def _first(rows: DataFrame, key: list[str], score: str, other: str, n: int) -> DataFrame:
    """The n rows of each key with the highest scores, equal ones by smaller id, numbered from 1."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), other)
    return rows.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows have vec_id, label and embedding; those for which `is_anchor` holds are anchors. Scores are
    inner products of vectors in whole steps of 1/256. An anchor's positives are the five rows of
    its label that score highest, and their negatives the five highest rows of other labels that
    reach 80 to 100 percent of the positive's score. Equal scores go by smaller vec_id.

    Rows without a vec_id, a label or a vector, or with a component that is NULL or not finite,
    take no part. Shorter vectors end in zeros. Scores stop at the largest long. A repeated row takes one place, an anchor is never
    its own positive, and of an anchor's rows with the same vec_id the smallest counts. Anchors
    without positives or negatives give no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    known = store(spark, whole_vectors(rows), "vectors")
    buckets = max(1, -(-known.count() // bucket_rows))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = store(spark, known.withColumn("squares", squares).repartitionByRange(buckets, "squares", "vec_id").select(
        F.spark_partition_id().alias("bucket"), "vec_id", "label", "vector"), "length_buckets")
    buckets = 1 + (by_length.agg(F.max("bucket")).first()[0] or 0)
    anchors = store(spark, known.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "vector")).alias("a")).select("anchor_id", "a.*"), "anchors")

    near = _meet(by_length, anchors, buckets, _positives, "anchor_id long, positive_id long, positive_score long")
    positives = _first(near, ["anchor_id"], "positive_score", "positive_id", POSITIVES).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = store(spark, anchors.join(positives, "anchor_id"), "positives")
    fitting = _meet(by_length, anchors, buckets, _negatives,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(fitting, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
