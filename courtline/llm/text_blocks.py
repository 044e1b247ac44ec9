"""Blocks of whole texts as byte arrays, with the words in them, for NumPy work inside tasks.

An Arrow batch is cut into blocks of about `BLOCK_BYTES`, so a task's memory does not
depend on the batch size; only a single text longer than that makes a larger block.
NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 2 << 20

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""Bytes that end a word made of anything but ASCII white space."""

_ASCII = np.arange(128)
PUNCTUATION = np.zeros(256, dtype=bool)
"""Bytes that end a word made of ASCII letters, digits and non-ASCII characters."""
PUNCTUATION[:128] = ~(((_ASCII >= 0x30) & (_ASCII <= 0x39)) | ((_ASCII >= 0x61) & (_ASCII <= 0x7A)))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return (h ^ (h >> np.uint64(29))) * _STEP ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up, down = np.empty(size, np.uint64), np.empty(size, np.uint64)
    for out, base in ((up, _BASE), (down, pow(_BASE, -1, 1 << 64))):
        out[0] = 1
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return up, down


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(size, BLOCK_BYTES * 2)
    return _powers(1 << (size - 1).bit_length())


@dataclass
class TextBlock:
    """Consecutive texts of a batch, each followed by a line feed; one line feed leads."""

    first_row: int
    n_rows: int
    data: np.ndarray
    starts: np.ndarray
    """Where each text starts in `data`; one more entry than there are texts."""
    _sums: np.ndarray | None = field(default=None, repr=False)

    def lower(self) -> "TextBlock":
        """The same block with A-Z in lower case."""
        return TextBlock(self.first_row, self.n_rows, LOWER[self.data], self.starts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        up, down = powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:len(self.data)],
                      out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def keys(self, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key for a text number and a hash; keys sort by text."""
        bits = np.uint64(self.n_rows.bit_length())
        return (text.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits)

    def words(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word between separator bytes."""
        edges = np.flatnonzero(np.diff(separators[self.data].view(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(self.starts, starts, side="right") - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks of whole texts."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.asarray(pa.compute.binary_length(raw), dtype=np.int64)
    first = 0
    while first < len(sizes):
        upto = np.cumsum(sizes[first:first + 100_000])
        n = max(1, int(np.searchsorted(upto, block_bytes, side="right")))
        data = np.frombuffer(b"\n" + b"\n".join(raw.slice(first, n).to_pylist()) + b"\n", np.uint8)
        starts = np.concatenate([[1], 1 + np.cumsum(sizes[first:first + n] + 1)])
        yield TextBlock(first, n, data, starts)
        first += n


def windows(word_hashes: np.ndarray, text_of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within one text, and whether each run is whole.

    Entry i is the run that starts at word i; runs that would leave their text are not whole.
    """
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _STEP + word_hashes[k:k + n]
    return mix(out), text_of[:n] == text_of[size - 1:]
