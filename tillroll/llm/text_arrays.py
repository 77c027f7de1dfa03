"""Numpy views of Arrow text columns: byte blocks, word bounds and span hashes.

A task walks its rows in blocks of bounded size (`text_blocks`), so memory does
not grow with the partition. Inside a block every step is one array operation
over all texts of the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Each byte takes about a hundred in arrays, and a worker keeps much of that: small blocks keep workers small.
BLOCK_BYTES = 250_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def small_batches(spark: SparkSession, size: str = "2m") -> None:
    """Make this session hand rows to Python in batches of at most ``size`` bytes.

    Spark counts rows by default, and ten thousand long texts take much memory
    on both sides of the pipe. Holds for all later queries of the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


@dataclass
class TextBlock:
    """Texts of consecutive rows as one byte array; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut record batches into blocks of at most ``limit`` text bytes, or one row. NULL reads as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            # Only the block is copied, not the batch.
            text = texts.slice(start, stop - start).cast(pa.large_string()).fill_null("")
            _, bounds, data = text.buffers()
            offsets = np.frombuffer(bounds, np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
            yield TextBlock(batch.slice(start, stop - start), data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(inverse: bool, n: int) -> np.ndarray:
    """The first ``n`` powers of the multiplier (or of its inverse) modulo 2**64."""
    if len(_powers[inverse]) < n:
        factors = np.full(max(1 << 16, 1 << (n - 1).bit_length()), _INVERSE if inverse else _MULTIPLIER, np.uint64)
        factors[0] = 1
        _powers[inverse] = np.multiply.accumulate(factors)
    return _powers[inverse][:n]


class SpanHasher:
    """Hashes of any spans of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(False, len(values)), out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes wherever they lie."""
        inverse = _power(True, len(self._sums))
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` values, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:n]) * _power(True, n))


def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit value per byte, the same in every process."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER + np.uint64(seed))


#: Bytes that separate words: space and the ASCII controls tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII letters A-Z in lower case, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Word bounds in a block; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: TextBlock, in_word: np.ndarray = ~SPACES) -> Words:
    """Maximal runs of bytes for which ``in_word`` holds, never across two texts."""
    inside = in_word[block.data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def word_hashes(block: TextBlock, found: Words, fold: np.ndarray | None = None, seed: int = 0) -> np.ndarray:
    """A 64-bit hash per word; ``fold`` replaces bytes before hashing (such as `LOWER`)."""
    values = byte_values(seed)
    values = values if fold is None else values[fold]
    return SpanHasher(values[block.data]).spans(found.starts, found.ends)


def word_windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``length`` words as ``(text, first word, end)``, never across texts.

    A text of fewer words, but not none, is one window.
    """
    counts = np.diff(found.first)
    sizes = np.minimum(counts, length)
    windows = np.where(counts > 0, counts - sizes + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    starts = found.first[text] + np.arange(len(text)) - (np.cumsum(windows) - windows)[text]
    return text, starts, starts + sizes[text]
