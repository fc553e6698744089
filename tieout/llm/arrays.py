"""Whole Arrow text columns as numpy arrays: bytes, words and rolling hashes.

Python workers get documents as Arrow batches.  These helpers look at a batch as
one byte buffer with document offsets, so that splitting, hashing and windowing
cost a few vector operations for the batch and not a Python step per word.

Words are runs of bytes other than space and 0x09-0x0D; they never cross documents.
Hashes have 64 bits: a sum of mixed symbols times powers of an odd base, taken from
running sums, so that any window's hash costs two look-ups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[0x41:0x5B] += 0x20  # A-Z only


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Powers:
    """Powers of the base and of its inverse, grown when a longer batch arrives."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 1 << int(n + 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair; equal ranges get equal hashes."""
    up, down = Powers.upto(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers ``start`` to ``start + count - 1`` for all pairs in turn, and each one's pair."""
    pair = np.repeat(np.arange(len(starts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(pair)) - before[pair] + starts[pair], pair


class Texts(NamedTuple):
    """The UTF-8 bytes of a text column; document ``i`` is ``data[offsets[i]:offsets[i+1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 2_000_000):
    """Cut a batch into runs of rows whose texts (or lists) hold about ``most_bytes`` at most.

    A longer text comes alone and whole.  This bounds the memory of vector steps.
    """
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    filled = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(filled, filled[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; document ``i`` has words ``first[i]`` to ``first[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """Bytes and offsets of a string column, without copying; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def words_of(texts: Texts) -> Words:
    """Where the words of every document begin and end."""
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(_SEPARATOR[texts.data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    before, after = inside[:-1], inside[1:]
    begins, stops = edge & after, edge & before
    joined = texts.offsets[before[texts.offsets] & after[texts.offsets]]  # two documents touch inside a word
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``lower`` treats A-Z as a-z."""
    values = (_BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES)[texts.data]
    return range_hashes(values, words.starts, words.ends)
