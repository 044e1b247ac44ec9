"""Mine collocations: phrases whose words occur together far more often than chance has it.

Every run of up to five words gets a Rabin-Karp fingerprint from prefix polynomials over the
hashes of a text's words. Tasks count fingerprints in three readings of the texts: words and
pairs, then triples whose two pairs are frequent, then longer runs whose triples are. Each
count carries a pointer to a document with the run and a check value from other multipliers.
Only frequent runs are spelled out, from the document that their pointer names. If the check values of a
fingerprint differ from that text's, different runs share it, and they are counted by text.

What tasks know of earlier readings is a bitmap of fixed size. If it fills up, more rare runs are
counted in vain, but the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtline.llm.text_blocks import TextBlock, mix, powers, text_blocks
from courtline.sources.tables import store

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
READINGS = [(0, 1, 2), (3,), (4, 5)]
"""Sizes of the runs that each reading counts; a run of no words stands at every word and counts them all."""
FILTER_BITS = 26
"""Two to this power is the number of bits, 8 MB in all, in which tasks look fingerprints up."""
_AT_ONCE = 1 << 21
_ROWS = 1 << 17
_COUNT_BITS, _POINTER_BITS = 23, 40
_MULTIPLIERS = mix(np.arange(1, MAX_WORDS + 1, dtype=np.uint64)) | np.uint64(1)

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])


@dataclass
class WordRuns:
    """The words of a block of texts and a fingerprint for every run of them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    """The number of the piece, between two punctuation marks or line breaks, that each word is in."""
    lang: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    @classmethod
    def read(cls, block: TextBlock, langs: np.ndarray) -> WordRuns:
        """`langs` has a number for the language of every text of the block."""
        block = block.lower()
        starts, ends, text = block.words(SEPARATORS)
        up, _ = powers(len(starts) + 1)
        sums = np.zeros(len(starts) + 1, np.uint64)
        hashes = block.span_hashes(starts, ends)
        np.cumsum(hashes * up[:len(starts)], out=sums[1:])
        piece = np.cumsum(PIECE_ENDS[block.data])[starts]
        return cls(block.data, starts, ends, text, piece, langs[text], hashes, sums)

    def _runs(self, size: int) -> int:
        return max(len(self.starts) - max(size, 1) + 1, 0)

    def prints(self, size: int) -> np.ndarray:
        """The fingerprint of the run of `size` words that starts at each word, as far as there are that many."""
        n = self._runs(size)
        _, down = powers(len(self.starts) + 1)
        return mix((self.sums[size:size + n] - self.sums[:n]) * down[:n] + self.lang[:n] + np.uint64(size))

    def checks(self, size: int) -> np.ndarray:
        """A value of 31 bits for each such run that does not depend on its fingerprint."""
        n = self._runs(size)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += self.hashes[k:k + n] * _MULTIPLIERS[k]
        return (mix(total) >> np.uint64(33)).astype(np.int64)

    def whole(self, size: int) -> np.ndarray:
        """Whether each such run stays within its piece."""
        n = self._runs(size)
        return self.piece[:n] == self.piece[max(size, 1) - 1:][:n]


def _word_runs(batch: pa.RecordBatch) -> Iterator[tuple[TextBlock, WordRuns]]:
    langs = np.asarray(batch["lang_hash"]).view(np.uint64)
    for block in text_blocks(batch["text"]):
        yield block, WordRuns.read(block, langs[block.first_row:block.first_row + block.n_rows])


def _known(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _summed(waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows with count and pointer of a fingerprint in one number and the range of its checks in another.

    Takes fingerprints, pointers and checks, and sums as many at once as the bits for a count allow.
    """
    whole = [np.concatenate(column) for column in zip(*waiting)]
    for at in range(0, len(whole[0]), 2 * _AT_ONCE):
        yield from _summed_part(*(column[at:at + 2 * _AT_ONCE] for column in whole))


def _summed_part(prints: np.ndarray, pointers: np.ndarray, checks: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(prints)
    prints = prints[order]
    first = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
    times = np.diff(np.append(first, len(prints)))
    checks = checks[order]
    low, high = np.minimum.reduceat(checks, first), np.maximum.reduceat(checks, first)
    tally = np.minimum.reduceat(pointers[order], first) << _COUNT_BITS | times
    rows = pa.RecordBatch.from_arrays([pa.array(prints[first].view(np.int64)), pa.array(tally), pa.array(low << 32 | high - low)],
                                      ["print", "tally", "checks"])
    for at in range(0, len(rows), _ROWS):
        yield rows.slice(at, _ROWS)


def frequent_prints(texts: DataFrame, sizes: tuple[int, ...], bitmap: Broadcast | None, min_count: int) -> DataFrame:
    """The fingerprints of runs of these sizes that occur `min_count` times or more: print, n, pointer, low, high.

    `pointer` leads to a document with the run; `low` and `high` are its least and greatest check.
    `bitmap` knows the frequent runs that have one word less than the smallest of `sizes`; runs
    that contain others are left out, as they can't be frequent.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size_waiting = [], 0
        for batch in batches:
            pointers = np.asarray(batch["pointer"])
            for block, runs in _word_runs(batch):
                shorter = None if bitmap is None else _known(bitmap.value, runs.prints(sizes[0] - 1))
                for size in sizes:
                    keep = runs.whole(size)
                    if shorter is not None:
                        for k in range(size - sizes[0] + 2):
                            keep &= shorter[k:k + len(keep)]
                    at = np.flatnonzero(keep)
                    waiting.append((runs.prints(size)[at], pointers[block.first_row + runs.text[at]], runs.checks(size)[at]))
                    size_waiting += len(at)
                if size_waiting >= _AT_ONCE:
                    yield from _summed(waiting)
                    waiting, size_waiting = [], 0
        if size_waiting:
            yield from _summed(waiting)

    # Tasks have summed their own counts, so the rows are dealt before Spark sums the rest.
    counts = texts.select("text", "lang_hash", "pointer").mapInArrow(tally, "print long, tally long, checks long").repartition("print")
    low = F.shiftright("checks", 32)
    return counts.groupBy("print").agg(
        F.sum(F.col("tally").bitwiseAND((1 << _COUNT_BITS) - 1)).alias("n"), F.min(F.shiftright("tally", _COUNT_BITS)).alias("pointer"),
        F.min(low).alias("low"), F.max(low + F.col("checks").bitwiseAND((1 << 32) - 1)).alias("high")).where(F.col("n") >= min_count)


def print_bitmap(prints: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which `_known` finds all these fingerprints, and a few others."""
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = prints.select(F.shiftrightunsigned(place, 6).cast("int").alias("word"), bit.alias("bit"))
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[np.asarray(table["word"])] = np.asarray(table["bits"]).view(np.uint64)
    return bitmap


def _phrases(runs: WordRuns, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The words from each first to each last one, with single spaces between them."""
    raw = runs.data.tobytes()
    return pa.array([b" ".join(raw[a:b].split()) for a, b in zip(runs.starts[first].tolist(), runs.ends[last].tolist())], pa.binary())


def spelled_phrases(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """print, lang, phrase, size, check, doc_id and start of every frequent run, read from the document its pointer leads to."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, runs in _word_runs(batch):
                rows = batch.slice(block.first_row, block.n_rows)
                wanted = np.asarray(rows["prints"].flatten()).view(np.uint64)
                for size in range(MAX_WORDS + 1):
                    at = np.flatnonzero(runs.whole(size))
                    prints, first = np.unique(runs.prints(size)[at], return_index=True)
                    found = np.isin(prints, wanted)
                    prints, at = prints[found], at[first[found]]
                    text = runs.text[at]
                    phrases = _phrases(runs, at, at + size - 1) if size else pa.array([b""] * len(at), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints.view(np.int64)), rows["lang"].take(pa.array(text)), phrases, pa.array(np.full(len(at), size, np.int32)),
                         pa.array(runs.checks(size)[at]), rows["doc_id"].take(pa.array(text)), pa.array(runs.starts[at] - block.starts[text])],
                        ["print", "lang", "phrase", "size", "check", "doc_id", "start"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    sought = frequent.groupBy("pointer").agg(F.collect_list("print").alias("prints"))
    spelled = texts.join(sought, "pointer").select("text", "lang", "lang_hash", "doc_id", "prints").mapInArrow(
        spell, f"print long, lang string, phrase binary, size int, check long, doc_id {kind}, start long")
    return spelled.withColumn("phrase", F.col("phrase").cast("string")).dropDuplicates(["print"])


def phrases_by_text(texts: DataFrame, bitmap: Broadcast) -> DataFrame:
    """lang, phrase, size, n, doc_id and start of every run that the bitmap knows, counted by its text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, runs in _word_runs(batch):
                rows = batch.slice(block.first_row, block.n_rows)
                for size in range(1, MAX_WORDS + 1):
                    at = np.flatnonzero(runs.whole(size) & _known(bitmap.value, runs.prints(size)))
                    text = runs.text[at]
                    yield pa.RecordBatch.from_arrays(
                        [rows["lang"].take(pa.array(text)), _phrases(runs, at, at + size - 1), pa.array(np.full(len(at), size, np.int32)),
                         rows["doc_id"].take(pa.array(text)), pa.array(runs.starts[at] - block.starts[text])],
                        ["lang", "phrase", "size", "doc_id", "start"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.select("text", "lang", "lang_hash", "doc_id").mapInArrow(read, f"lang string, phrase binary, size int, doc_id {kind}, start long")
    return rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("e")).select("lang", "phrase", "size", "n", "e.*")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to five words with `min_count` occurrences or more, stored.

    Gives lang, phrase, size, its occurrences `n`, and doc_id and byte offset `start` of one of them.
    The phrase without words has the number of all words of a language.
    """
    spark = docs.sparkSession
    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string")
    texts = docs.select("doc_id", text.alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"),
                        F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - _POINTER_BITS).alias("pointer"))
    bitmap, known, readings = np.zeros(1 << (FILTER_BITS - 6), np.uint64), None, []
    for sizes in READINGS:
        readings.append(store(spark, frequent_prints(texts, sizes, known, min_count), "frequent_prints"))
        bitmap |= print_bitmap(readings[-1])
        known = spark.sparkContext.broadcast(bitmap)
    frequent = reduce(DataFrame.union, readings)
    found = store(spark, frequent.join(spelled_phrases(texts, frequent), "print"), "spelled_phrases")
    columns = ["lang", "phrase", "size", "n", "doc_id", "start"]
    shared = found.where((F.col("low") != F.col("check")) | (F.col("high") != F.col("check")))
    if shared.isEmpty():
        return found.select(*columns)
    counted = phrases_by_text(texts, spark.sparkContext.broadcast(print_bitmap(shared))).where(F.col("n") >= min_count)
    alone = found.join(counted, ["lang", "phrase"], "left_anti").join(shared.select("print"), "print", "left_anti")
    return store(spark, alone.select(*columns).union(counted.select(*columns)), "phrases")


def _part(first: int | Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of each language that hold together best: lang, rank, phrase, a, l, r, n, score, doc_id, start.

    A phrase of two to five words within a piece of text counts `a` times. Its score is a thousand
    times how much more often it occurs than its two parts, `l` and `r` times among `n` words,
    would meet by chance, at the cut where that is least. Phrases that only ever occur inside one
    longer phrase are left to that one. Letters A-Z count as lower case. NULL and empty texts have
    no words, a NULL language is `und`, repeated rows count as often as they stand there, and other
    columns are ignored. `doc_id` and `start` (in bytes) point to one occurrence.
    """
    found = frequent_phrases(docs, min_count)
    totals = found.where("size = 0").select("lang", F.col("n").alias("total"))
    counts = found.where("size > 0").select("lang", "phrase", F.col("n").alias("times"))
    words = found.where("size > 1").withColumn("words", F.split("phrase", " "))

    longer = words.where("size > 2").select("lang", "n", F.explode(F.array(
        _part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase")).distinct()
    cuts = words.join(longer, ["lang", "phrase", "n"], "left_anti").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "n", "doc_id", "start", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    parts = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
             .join(totals, "lang"))
    # Products may pass 64 bits; `div` of decimals is exact.
    score = F.expr("(cast(1000 * n as decimal(19)) * cast(total as decimal(18))) div (cast(l as decimal(19)) * cast(r as decimal(18)))")
    best = parts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "n", "total", "start")).alias("c"), F.min_by("doc_id", "k").alias("doc_id"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", F.col("c.n").alias("a"), "c.l", "c.r", F.col("c.total").alias("n"), "c.score", "doc_id", "c.start")
    return ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "doc_id", "start")
