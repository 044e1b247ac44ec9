"""Remove passages of lines that an earlier document already has.

Every line is known by a hash and by how often it occurred before in its document, so a
document holds each line key once. A shared key points from the later document to the
first one that has it: the number of pointers grows with the lines, never with the square
of a group of copies. The pointers from one document to another are aligned by patience
diff: lines that both have once are matched along their longest common order, then the
repeated lines between them. What is aligned in long enough blocks leaves the later
document.

A block may also stand in a document that is not the first to have its lines, or several
times in one document. So the shortest long enough runs that start or end at each line are
looked up in all earlier documents; together they cover every common block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtline.llm.text_blocks import mix, powers
from courtline.sources.tables import store

MIN_BLOCK_WORDS = 25
"""Shortest aligned block, in words, that is removed; shorter ones are common phrases or notices."""


def _longest_order(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before[i] = piles[k - 1] if k else -1
        tops[k:k + 1], piles[k:k + 1] = [v], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def patience_align(here: np.ndarray, there: np.ndarray, unique: np.ndarray) -> np.ndarray:
    """Which shared lines keep their order in both documents.

    `here` are rising line numbers of the later document, `there` the same lines' numbers in
    the earlier one, `unique` marks lines that either has once. Unique lines are aligned
    first; the others are aligned in the gaps that these leave.
    """
    anchors = np.flatnonzero(unique)
    anchors = anchors[_longest_order(there[anchors].tolist())]
    kept = np.zeros(len(here), bool)
    kept[anchors] = True
    edges = [-1, *anchors.tolist(), len(here)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a > 1:
            low = there[a] if a >= 0 else -1
            high = there[b] if b < len(here) else np.iinfo(np.int64).max
            gap = np.arange(a + 1, b)
            gap = gap[(there[gap] > low) & (there[gap] < high)]
            kept[gap[_longest_order(there[gap].tolist())]] = True
    return kept


def removed_lines(lines: np.ndarray, first_doc: np.ndarray, there: np.ndarray, unique: np.ndarray,
                  words: np.ndarray, min_words: int) -> np.ndarray:
    """Positions of one document's shared lines in aligned blocks of at least `min_words` words.

    A block is unbroken in this document and in the one earlier document that it comes from.
    """
    long = [np.zeros(0, np.int64)]
    order = np.lexsort((lines, first_doc))
    for part in np.split(order, np.flatnonzero(np.diff(first_doc[order])) + 1):
        kept = part[patience_align(lines[part], there[part], unique[part])]
        broken = (np.diff(lines[kept]) != 1) | (np.diff(there[kept]) != 1)
        long += [b for b in np.split(kept, np.flatnonzero(broken) + 1) if words[b].sum() >= min_words]
    return np.sort(np.concatenate(long))


def worded_lines(docs: DataFrame) -> DataFrame:
    """doc (doc_id, text hash) and its lines that have a word: place among all lines, hash and words.

    White space at the ends of a line does not count.
    """
    def known(line: Column, at: Column) -> Column:
        said = F.btrim(line, F.lit(" \t\r\f"))
        words = F.char_length(said) - F.char_length(F.replace(said, F.lit(" "), F.lit(""))) + 1
        return F.struct(at.alias("at"), F.xxhash64(said).alias("hash"), F.when(said == "", 0).otherwise(words).alias("words"))

    every = F.transform(F.split("text", "\n", -1), known)
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc"),
                       F.filter(every, lambda x: x.words > 0).alias("lines"))


def shared_lines(worded: DataFrame) -> DataFrame:
    """Of documents as `worded_lines` gives them, every line that an earlier document has too, with its place in both documents.

    A document is a doc_id with its text, so rows that repeat both are one document. `line`
    numbers the lines that have a word, `at` is the line's place among all lines.
    """
    lines = worded.select("doc", F.posexplode("lines").alias("line", "l")).select("doc", "line", "l.*").dropDuplicates(["doc", "line"])
    same = Window.partitionBy("doc", "hash")
    lines = lines.withColumns({
        "nth": F.row_number().over(same.orderBy("line")), "times": F.count(F.lit(1)).over(same)})
    first = lines.groupBy("hash", "nth").agg(
        F.min(F.struct("doc", "line", "times")).alias("first"), F.count(F.lit(1)).alias("n"),
    ).where("n > 1").select("hash", "nth", "first")
    return lines.join(first, ["hash", "nth"]).where("doc > first.doc").select(
        "doc", "line", "at", "words", F.xxhash64("first.doc").alias("first_doc"), F.col("first.line").alias("first_line"),
        ((F.col("times") == 1) & (F.col("first.times") == 1)).alias("unique"))


def repeated_passages(worded: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """For documents that lose lines: doc (doc_id, text hash), and for each line whether it goes."""
    shared = shared_lines(worded).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("line", "at", "words", "first_doc", "first_line", "unique"))).alias("shared"),
        F.sum("words").alias("words")).where(F.col("words") >= min_words)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.asarray(batch["shared"].offsets) - batch["shared"].offsets[0].as_py()
            rows = batch["shared"].flatten()
            line, at, words, first_doc, first_line, unique = (
                f.to_numpy(zero_copy_only=False) for f in rows.flatten())
            gone = []
            for own in map(slice, edges, edges[1:]):
                lost = removed_lines(line[own], first_doc[own], first_line[own], unique[own], words[own], min_words)
                mask = np.zeros(at[own][lost[-1]] + 1 if len(lost) else 0, bool)
                mask[at[own][lost]] = True
                gone.append(mask)
            yield pa.RecordBatch.from_arrays(
                [*batch["doc"].flatten(), pa.array(gone, pa.list_(pa.bool_()))], ["doc_id", "text", "removed"])

    kind = worded.schema["doc"].dataType["doc_id"].dataType.simpleString()
    return shared.select("doc", "shared").mapInArrow(
        align, f"doc_id {kind}, text long, removed array<boolean>").where(F.size("removed") > 0)


def shortest_runs(words: np.ndarray, edges: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest runs of `min_words` words that start or end at each line.

    Entry k and k + 1 of `edges` bound document k; runs do not leave their document.
    """
    upto, line = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words))
    doc = np.searchsorted(edges, line, side="right") - 1
    end = np.searchsorted(upto, upto[line] + min_words)
    start = np.searchsorted(upto, upto[line + 1] - min_words, side="right") - 1
    ahead, back = end <= edges[doc + 1], start >= edges[doc]
    runs = np.stack([np.concatenate([line[ahead], start[back]]), np.concatenate([end[ahead], line[back] + 1])], 1)
    return tuple(np.unique(runs, axis=0).T)


def repeated_runs(worded: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """For documents with runs of lines that any earlier document has: doc_id, text hash, and which lines they span."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.asarray(batch["lines"].offsets).astype(np.int64)
            at, hashes, words = (np.asarray(f) for f in batch["lines"].flatten().flatten())
            start, end = shortest_runs(words, edges - edges[0], min_words)
            up, down = powers(len(at) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes.view(np.uint64)) * up[:len(at)])])
            runs = mix((sums[end] - sums[start]) * down[start])
            doc = np.searchsorted(edges - edges[0], start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(doc)), pa.array(runs.view(np.int64)), pa.array(at[start]), pa.array(at[end - 1])],
                ["doc", "run", "first", "last"])

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = []
            for spans in batch["spans"].to_pylist():
                change = np.zeros(max(s["last"] for s in spans) + 2, np.int64)
                np.add.at(change, [s["first"] for s in spans], 1)
                np.add.at(change, [s["last"] + 1 for s in spans], -1)
                masks.append(np.cumsum(change[:-1]) > 0)
            yield pa.RecordBatch.from_arrays([*batch["doc"].flatten(), pa.array(masks, pa.list_(pa.bool_()))], ["doc_id", "text", "removed"])

    kind = worded.schema["doc"].dataType["doc_id"].dataType.simpleString()
    runs = worded.where(F.size("lines") > 0).mapInArrow(
        find, f"doc struct<doc_id:{kind},text:long>, run long, first int, last int")
    earliest = runs.groupBy("run").agg(F.min("doc").alias("holder"), F.max("doc").alias("other")).where("holder < other").select("run", "holder")
    return runs.join(earliest, "run").where("doc > holder").groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans")).mapInArrow(
        span, f"doc_id {kind}, text long, removed array<boolean>")


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """The documents without the passages that a document of smaller doc_id already has.

    All rows and columns stay; only `text` changes. A passage is a run of lines that
    occurs in the same order in earlier documents and has at least `min_words` words; the
    first document keeps it. Blank lines stay, NULL texts stay NULL and empty ones empty. Of
    rows that share a doc_id but not the text, the one with the smaller text hash comes
    first; rows that repeat both count as one document. A NULL doc_id is the smallest.
    """
    # Stored, so that texts are split into lines once and not for every step that reads them.
    worded = store(docs.sparkSession, worded_lines(docs), "lines")
    gone = repeated_passages(worded, min_words).union(repeated_runs(worded, min_words)).groupBy("doc_id", "text").agg(
        F.collect_list("removed")).toDF("_doc", "_text", "_removed")
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_doc"]) & (F.xxhash64(docs["text"]) == gone["_text"]), "left")

    def stays(line: Column, i: Column) -> Column:
        return (F.btrim(line, F.lit(" \t\r\f")) == "") | ~F.exists(gone["_removed"], lambda lines: F.coalesce(F.get(lines, i), F.lit(False)))

    left = F.filter(F.split(docs["text"], "\n", -1), stays)
    text = F.when(gone["_removed"].isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])


def line_dedup_report(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Per document, how many lines it lost and the digest of what is left of its text."""
    lost = drop_repeated_passages(docs.select("doc_id", "text", F.col("text").alias("before")), min_words)
    lines = [F.size(F.split(F.coalesce(c, F.lit("")), "\n", -1)) for c in ("before", "text")]
    chars = [F.char_length(F.coalesce(c, F.lit(""))) for c in ("before", "text")]
    return lost.select(
        "doc_id", (chars[0] - chars[1]).cast("long").alias("n_removed_chars"),
        F.when(F.col("text") == "", F.when(F.col("before") == "", 0).otherwise(lines[0]))
        .otherwise(lines[0] - lines[1]).cast("long").alias("n_removed_lines"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
