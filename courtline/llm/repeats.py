"""Find and remove long strings that occur anywhere else in the corpus.

Any 400-byte string holds the same anchor wherever it occurs: the 32 bytes with the smallest
hash in it. So only places with a common anchor can share a string. Anchors that occur once
are dropped; for the others, Spark gathers the text around each occurrence and sorts it by
what follows the anchor. That is the part of the suffix array in which repeats can lie. A scan
with a stack turns the common prefixes of neighbours into the tree of prefix intervals. In
each interval the text before the anchors is compared as well: where it differs, a repeat
ends on the left, where it agrees, the repeat is longer. Every occurrence gets its own
longest repeats, without pairing all occurrences.

Texts that occur twice as a whole are looked at once. Other texts with a common anchor meet in
one task, which holds about 800 bytes for each, so this is done for anchors with up to
`GATHERED` occurrences. Around more frequent anchors, Spark counts the hashes of all 400-byte
strings instead; no task holds such an anchor's texts then, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window, functions as F

from courtline.llm.text_blocks import TextBlock, text_blocks
from courtline.sources.tables import store

LENGTH, GRAM = 400, 32
BEFORE = LENGTH - GRAM
"""How far before its anchor a string of `LENGTH` bytes may start."""
GATHERED = 20_000
"""Most occurrences of an anchor whose surroundings are gathered in one task."""


def anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the anchor of every string of `LENGTH` bytes within one text."""
    size, width = len(block.data), BEFORE + 1
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(size - GRAM + 1)
    grams = block.span_hashes(at, at + GRAM)
    bits = np.uint64(size.bit_length())
    keys = np.full(-(-len(at) // width) * width, np.iinfo(np.uint64).max)
    keys[:len(at)] = (grams >> bits << bits) | at.astype(np.uint64)  # the leftmost of equals is the smallest
    rows = keys.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = size - LENGTH + 1
    least = np.minimum(since[:n], upto[width - 1:width - 1 + n])
    inside = np.zeros(size + 1, np.int64)
    long = np.diff(block.starts) - 1 >= LENGTH
    np.add.at(inside, block.starts[:-1][long], 1)
    np.add.at(inside, block.starts[1:][long] - LENGTH, -1)
    found = (least[np.cumsum(inside[:n]) > 0] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = found[np.diff(found, prepend=-1) != 0]
    return found, grams[found]


def _common(sorted_rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before it."""
    same = sorted_rows[1:] == sorted_rows[:-1]
    first = np.where(same.all(1), same.shape[1], same.argmin(1))
    return np.minimum(first, np.minimum(sizes[1:], sizes[:-1]))


def _matrix(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of one array, with their lengths."""
    sizes = np.asarray(pa.compute.binary_length(strings), dtype=np.int64)
    out = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings.to_pylist()), np.uint8)
    return out.reshape(-1, width), sizes


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every run of sorted strings with a longer common prefix than its surroundings.

    `common[i]` is the common prefix of strings i and i + 1. Inner runs come before outer ones.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            inner, first = stack.pop()
            yield inner, first, i
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def extents(after: np.ndarray, rank: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(member, bytes before, bytes after) of the repeats around one anchor.

    Members are sorted by the text after the anchor and `after` holds neighbours' common
    prefixes. `rank` is each member's place when sorted by the text before the anchor, read
    backwards, and `before` the common lengths there.
    """
    reached = np.full(len(rank), -1)
    for depth, first, last in prefix_intervals(after.tolist()):
        own = np.argsort(rank[first:last + 1]) + first
        places = rank[own]
        gaps = np.minimum.reduceat(before[:places[-1]], places[:-1])
        left = np.maximum(np.append(gaps, -1), np.insert(gaps, 0, -1))
        longer = (left > reached[own]) & (left + depth >= LENGTH)
        reached[own[longer]] = left[longer]
        yield from zip(own[longer].tolist(), left[longer].tolist(), [depth] * int(longer.sum()), strict=True)


def _anchor_places(texts: DataFrame, gathered: int) -> tuple[DataFrame, DataFrame | None]:
    """text_hash, gram and position (in bytes) of each text's anchors that occur anywhere else.

    Anchors with more than `gathered` occurrences come apart from the others, None if there are none.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.asarray(batch["text_hash"])
            for block in text_blocks(batch["text"]):
                at, grams = anchors(block)
                text = np.searchsorted(block.starts, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[block.first_row + text]), pa.array(grams.view(np.int64)), pa.array((at - block.starts[text]).astype(np.int32))],
                    ["text_hash", "gram", "position"])

    places = store(texts.sparkSession, texts.mapInArrow(find, "text_hash long, gram long, position int"), "anchors")
    place = F.struct("text_hash", "position")
    repeated = store(texts.sparkSession, places.groupBy("gram").agg(
        F.min(place).alias("a"), F.max(place).alias("b"), F.count(F.lit(1)).alias("n")).where("a <> b").select("gram", "n"), "repeated_anchors")
    rare, frequent = repeated.where(F.col("n") <= gathered), repeated.where(F.col("n") > gathered)
    return places.join(rare.select("gram"), "gram"), None if frequent.isEmpty() else places.join(frequent.select("gram"), "gram")


def _surroundings(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The text before (read backwards) and after each anchor."""
    of_text = places.groupBy("text_hash").agg(F.collect_set(F.struct("position", "gram")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, places = row["text"].encode(), row["places"]
                at = [p["position"] for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["text_hash"]] * len(at), pa.int64()), pa.array(at, pa.int32()), pa.array([p["gram"] for p in places], pa.int64()),
                     pa.array([data[max(0, p - BEFORE):p][::-1] for p in at], pa.binary()), pa.array([data[p:p + LENGTH] for p in at], pa.binary())],
                    ["text_hash", "position", "gram", "before", "after"])

    return texts.join(of_text, "text_hash").mapInArrow(
        cut, "text_hash long, position int, gram long, before binary, after binary")


def _repeats(surroundings: DataFrame) -> DataFrame:
    """text_hash, start and stop (in bytes) of every repeat of at least `LENGTH` bytes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*(rest.to_batches() if rest else ()), *([batch] if batch else ())]) if rest or batch else None
            if rows is None or not rows.num_rows:
                continue
            grams = np.asarray(rows["gram"])
            ends = np.append(np.flatnonzero(np.diff(grams)) + 1, np.array([len(grams)] * (batch is None), np.int64))
            whole = int(ends[-1]) if len(ends) else 0
            rest = rows.slice(whole)
            if not whole:
                continue
            rows = rows.slice(0, whole).combine_chunks()
            after, after_sizes = _matrix(rows["after"].chunk(0), LENGTH)
            before, before_sizes = _matrix(rows["before"].chunk(0), BEFORE)
            follows = _common(after, after_sizes)
            group = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            order = pa.compute.sort_indices(pa.table({"g": group, "b": rows["before"]}), [("g", "ascending"), ("b", "ascending")]).to_numpy()
            precedes = _common(before[order], before_sizes[order])
            rank = np.empty(whole, np.int64)
            rank[order] = np.arange(whole)
            found = []
            for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False):
                if b - a > 1:
                    found += [(a + i, left, right) for i, left, right in extents(follows[a:b - 1], rank[a:b] - a, precedes[a:b - 1])]
            member, left, right = np.array(found, np.int64).reshape(-1, 3).T
            at = np.asarray(rows["position"])[member]
            yield pa.RecordBatch.from_arrays(
                [rows["text_hash"].chunk(0).take(pa.array(member)), pa.array((at - left).astype(np.int32)), pa.array((at + right).astype(np.int32))],
                ["text_hash", "start", "stop"])

    return surroundings.repartition("gram").sortWithinPartitions("gram", "after").mapInArrow(
        scan, "text_hash long, start int, stop int")


def _counted_repeats(texts: DataFrame, places: DataFrame) -> DataFrame:
    """text_hash, start and stop of every run of repeated strings around frequent anchors.

    Every string of `LENGTH` bytes around such an anchor is one row with its hash. Counting them is
    combined within tasks first, and Spark splits the join where one string is very common.
    """
    of_text = places.groupBy("text_hash").agg(F.collect_set("position").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_hashes = np.asarray(batch["text_hash"])
            for block in text_blocks(batch["text"]):
                rows = batch["places"].slice(block.first_row, block.n_rows)
                text = np.repeat(np.arange(block.n_rows), np.asarray(pa.compute.list_value_length(rows)))
                at = np.asarray(rows.flatten()) + block.starts[text]
                near = np.zeros(len(block.data) + 1, np.int64)
                np.add.at(near, np.maximum(at - BEFORE, block.starts[text]), 1)
                np.add.at(near, np.minimum(at, block.starts[text + 1] - 1 - LENGTH) + 1, -1)
                starts = np.flatnonzero(np.cumsum(near) > 0)
                text = np.searchsorted(block.starts, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text_hashes[block.first_row + text]), pa.array((starts - block.starts[text]).astype(np.int32)),
                     pa.array(block.span_hashes(starts, starts + LENGTH).view(np.int64))], ["text_hash", "start", "string"])

    strings = texts.join(of_text, "text_hash").mapInArrow(cut, "text_hash long, start int, string long")
    repeated = strings.groupBy("string").count().where("count > 1")
    found = strings.join(repeated, "string", "left_semi")
    run = F.col("start") - F.row_number().over(Window.partitionBy("text_hash").orderBy("start"))
    return found.withColumn("run", run).groupBy("text_hash", "run").agg(
        F.min("start").alias("start"), (F.max("start") + LENGTH).alias("stop")).drop("run")


def remove_repeats(docs: DataFrame, gathered: int = GATHERED) -> DataFrame:
    """Per document, what is left without its repeated strings.

    Gives doc_id, n_bytes, removed (start and stop of each maximal run, in UTF-8 bytes) and
    kept_sha256 of the remaining bytes. Every byte goes that lies in a string of 400 bytes
    which also starts anywhere else, in the same document or another; repeats are judged on
    the input. NULL texts count as empty. Repeated rows are copies, so all of them lose
    their text if it has 400 bytes. Other columns are ignored. `gathered` decides how repeats
    around an anchor are found, not which.
    """
    hashed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    # All joins below read the same columns of `texts`, so Spark shuffles the texts once.
    texts = hashed.groupBy("text_hash").agg(F.min("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    places, frequent = _anchor_places(hashed.select("text_hash", "text"), gathered)
    repeats = _repeats(_surroundings(texts, places))
    if frequent is not None:
        repeats = repeats.unionByName(_counted_repeats(texts, frequent))
    spans = repeats.groupBy("text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            rows = []
            for text_hash, text, copies, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, runs = text.encode(), []
                for start, stop in [(0, len(data))] if copies > 1 and len(data) >= LENGTH else sorted((s["start"], s["stop"]) for s in spans or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stop)
                    else:
                        runs.append([start, stop])
                left = hashlib.sha256()
                for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)], strict=True):
                    left.update(data[a:b])
                rows.append((text_hash, len(data), [{"start": a, "stop": b} for a, b in runs], left.hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), kind, pa.string()), strict=True)], ["text_hash", "n_bytes", "removed", "kept_sha256"])

    left = texts.join(spans, "text_hash", "left").mapInArrow(
        cut, "text_hash long, n_bytes long, removed array<struct<start:int,stop:int>>, kept_sha256 string")
    return hashed.select("doc_id", "text_hash").join(left, "text_hash").drop("text_hash")


def repeat_report(docs: DataFrame, gathered: int = GATHERED) -> DataFrame:
    """Per document, how many bytes its repeated strings cover and the digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return remove_repeats(docs, gathered).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
