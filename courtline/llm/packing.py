"""Tokenize documents and pack them into as few training sequences as possible.

Texts become token ids in parallel tasks. The pieces are then dealt into groups of a few
thousand, and each group is packed by vector best fit: every piece, longest
first, goes to the open sequence whose tokens, documents and attention cost it fills best.
A group leaves at most a few sequences half empty, so the total stays within a fraction of
a percent of one global packing while no task holds more than its group.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-pair vocabulary splits text before merging."""
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
DOCUMENT_END_ID = 0
GROUP_PIECES = 20_000
ROWS = 2_000
LONG_BLANK = re.compile(r"\s{10000}")
"""Blanks in a row that would use up the stack of the faster tokenizer."""


@dataclass(frozen=True)
class SequenceLimits:
    """What one training sequence may hold, and how much each limit weighs in the choice of a bin.

    Attention cost is the sum of squared piece lengths. The default limits on documents and
    attention cost never bind before the tokens do, so they cost no sequence; lower them for
    shorter masks or cheaper batches.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    score: str = "residual_norm"
    """Or "dot_product": prefer sequences with most room where the piece needs most."""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens={END_OF_TEXT: END_OF_TEXT_ID},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=1)
def _patient_encoding(vocabulary: bytes) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_buffer(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, tokens: int = 2048, keep_ids: bool = True) -> DataFrame:
    """Every document as pieces of at most `tokens` ids: doc_id, piece, start, length, ids_crc32[, ids].

    A document is its text's ids, then one end id; NULL and empty texts are that end id
    alone. Longer documents are cut so that only the first piece is short. `tokenizer_dir`
    holds `byte_bpe_50k.tiktoken` and the same vocabulary as `byte_bpe_50k.json`, for texts with very
    long runs of blanks; it defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, vocabulary = (docs.sparkSession.sparkContext.broadcast(Path(folder, f"byte_bpe_50k.{kind}").read_bytes())
                         for kind in ("tiktoken", "json"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def encode(text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return _patient_encoding(vocabulary.value).encode(text, add_special_tokens=False).ids
        return _encoding(ranks.value).encode(text, allowed_special="all")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            rows, ids = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = np.array([*encode(text or ""), DOCUMENT_END_ID], "<u4")
                first = len(own) % tokens or min(len(own), tokens)
                edges = [0, *range(first, len(own) + 1, tokens)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc, k, a, b - a, zlib.crc32(own[a:b].tobytes())))
                if keep_ids:
                    ids.append(own)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                offsets = np.concatenate([[0], np.cumsum(np.asarray(columns[3]))]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset in it of every piece, given in falling order of length."""
    caps = np.array([limits.tokens, limits.documents, limits.attention], float)
    weights = np.array(limits.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / caps
    if len(lengths) and (needs > 1).any():
        raise ValueError("a piece is larger than an empty sequence")
    room = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), np.int64)
    sequence, offset, used = (np.empty(len(lengths), np.int64) for _ in range(3))
    n_open = made = 0
    least = needs[-1] if len(lengths) else None
    for i, need in enumerate(needs):
        if i % 256 == 0:  # sequences too full for the shortest piece are closed
            still = np.flatnonzero((room[:n_open, 0] >= least[0]) & (room[:n_open, 1] >= least[1]))
            n_open = len(still)
            room[:n_open], names[:n_open] = room[still], names[still]
        left = room[:n_open] - need
        fits = np.flatnonzero(left.min(1) >= -1e-12) if n_open else ()
        if len(fits):
            if limits.score == "dot_product":
                b = fits[np.argmax(room[fits] @ (weights * need))]
            else:
                b = fits[np.argmin(left[fits] ** 2 @ weights)]
        else:
            b, n_open = n_open, n_open + 1
            room[b], names[b], used[made] = 1, made, 0
            made += 1
        room[b] -= need
        sequence[i], offset[i] = names[b], used[names[b]]
        used[names[b]] += lengths[i]
    return sequence, offset


def pack_pieces(pieces: DataFrame, n_pieces: int, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Give every row with a `length` its sequence_id and its offset there; other columns stay.

    `n_pieces` is about how many rows there are, or more. They are dealt evenly
    by a hash of doc_id and piece, whatever document or source they come from. Sequences have no gaps; their ids are unique, not consecutive.
    """
    groups = max(1, -(-n_pieces // GROUP_PIECES))
    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        order = pa.compute.sort_indices(
            rows, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(np.asarray(rows["length"].take(order)), limits)
        first = TaskContext.get().partitionId() << 32
        for i in range(0, rows.num_rows, ROWS):
            part = rows.take(order[i:i + ROWS]).combine_chunks()
            part = part.append_column("sequence_id", pa.array(first + sequence[i:i + ROWS]))
            yield from part.append_column("offset", pa.array(offset[i:i + ROWS])).to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, limits: SequenceLimits = SequenceLimits(),
                   keep_ids: bool = True) -> DataFrame:
    """Pack whole documents: one row per piece with its tokens and its place in a sequence.

    Only doc_id and text are read. An empty table gives no rows; repeated rows are packed
    as documents of their own.
    """
    pieces = token_pieces(docs, tokenizer_dir, limits.tokens, keep_ids)
    # A token has at least one byte, so there are no more pieces than this.
    size = docs.select(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()
    return pack_pieces(pieces, size[0] + size[1] // limits.tokens, limits)
