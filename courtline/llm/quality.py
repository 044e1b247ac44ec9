"""Reject documents that break simple text rules or are mostly their host's boilerplate.

One pass counts words, symbols and repetitions in every whole text and gives each line a
hash of its words, so case, punctuation and spacing do not matter. A line that stands in
too many different texts of one host is boilerplate. A document that keeps too little
without its boilerplate is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from courtline.llm.text_blocks import PUNCTUATION, SPACES, TextBlock, text_blocks, windows
from courtline.sources.tables import store

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8


@dataclass(frozen=True)
class QualityLimits:
    """A document needs `min_words` words, at most `max_repeated` percent of them in repeated runs.

    A line is boilerplate if more than `line_texts` different texts of a host have it, however
    many texts the host has. `min_left` of the words must be left.
    """

    min_words: int = 20
    max_repeated: int = 30
    line_texts: int = 10
    min_left: float = 0.5


def _repeated_words(block: TextBlock, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in a run of eight words that their text has more than once."""
    runs, whole = windows(block.span_hashes(starts, ends), text, REPEAT_WORDS)
    keys = block.keys(text[:len(runs)], runs)
    known = np.sort(keys[whole])
    twice = np.unique(known[1:][known[1:] == known[:-1]])
    cover = np.zeros(len(starts) + 1, np.int64)
    if len(twice):
        at = np.flatnonzero(np.isin(keys, twice) & whole)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + REPEAT_WORDS, -1)
    return np.cumsum(cover[:-1]) > 0


def _line_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word count and a hash of the words of every line with a letter or digit."""
    low = block.lower()
    starts, ends, text = low.words(PUNCTUATION)
    line = np.searchsorted(np.flatnonzero(low.data == 10), starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(np.append(first, len(starts)))
    place = np.arange(len(starts)) - np.repeat(first, sizes)
    hashes = low.span_hashes(starts, ends) * (2 * place.astype(np.uint64) + np.uint64(1))
    return text[first], sizes, np.add.reduceat(hashes, first) if len(first) else hashes


def measure_texts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row: its counts, the hash of its text, and hash and word count of each line."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    columns = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                          F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                n, at = block.n_rows, block.starts[:-1]
                starts, ends, text = block.words(SPACES)
                said = ~SPACES[block.data]
                chars = said & ((block.data & 0xC0) != 0x80)
                line_ends = np.flatnonzero(block.data == 10)
                a, b = line_ends[:-1] + 1, line_ends[1:]
                worded = np.diff(np.concatenate([[0], np.cumsum(said)])[line_ends]) > 0
                a, b = a[worded], b[worded]
                of = np.searchsorted(block.starts, a, side="right") - 1
                distinct = np.unique(block.keys(of, block.span_hashes(a, b)), return_index=True)[1]
                line_text, line_words, line_hash = _line_hashes(block)
                edges = pa.array(np.searchsorted(line_text, np.arange(n + 1)), pa.int32())
                values = [
                    np.bincount(text, minlength=n), np.add.reduceat(chars, at, dtype=np.int64),
                    np.add.reduceat(SYMBOLS[block.data], at, dtype=np.int64),
                    np.bincount(of, minlength=n) - np.bincount(of[distinct], minlength=n),
                    np.bincount(text[_repeated_words(block, starts, ends, text)], minlength=n)]
                own = batch.slice(block.first_row, n)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["host"], own["text_hash"], *(pa.array(v, pa.int64()) for v in values),
                     pa.ListArray.from_arrays(edges, pa.array(line_hash.view(np.int64))),
                     pa.ListArray.from_arrays(edges, pa.array(line_words, pa.int32()))],
                    ["doc_id", "host", "text_hash", *counts, "line_hashes", "line_words"])

    return columns.mapInArrow(measure, f"doc_id {kind}, host string, text_hash long, "
                              + "".join(f"{c} long, " for c in counts) + "line_hashes array<long>, line_words array<int>")


def judge_documents(docs: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Every document's counts and whether it is kept.

    Copies of one text count once when lines are counted, so copies do not make each other
    boilerplate. NULL and empty texts have no words and fail; NULL hosts form one host.
    Repeated rows are each judged. Columns other than doc_id, text and the host are ignored.
    """
    texts = store(docs.sparkSession, measure_texts(docs, host), "quality")
    lines = texts.select("host", "text_hash", F.explode(F.array_distinct("line_hashes")).alias("line"))
    common = (lines.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > limits.line_texts).select("host", "line"))
    of_text = texts.dropDuplicates(["host", "text_hash"]).select(
        "host", "text_hash", F.explode(F.arrays_zip("line_hashes", "line_words")).alias("l"))
    lost = (of_text.select("host", "text_hash", F.col("l.line_hashes").alias("line"), F.col("l.line_words").alias("words"))
            .join(common, ["host", "line"]).groupBy("host", "text_hash").agg(F.sum("words").alias("n_boilerplate_words")))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeated * F.col("n_words"))
    judged = texts.join(lost, ["host", "text_hash"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.coalesce("n_boilerplate_words", F.lit(0)).alias("n_boilerplate_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return judged.select(
        *judged.columns[:-1], (~F.col("base_failed") & (left >= limits.min_left * F.col("n_words"))).alias("kept"),
        "n_boilerplate_words")
