"""Removing byte strings that an earlier document has, by suffix arrays.

Text that may repeat forms shards.  Each shard is cut into parts with a suffix array each,
sorted by Larsson-Sadakane refinement: suffixes are ranked by their first bytes, and ranks of
twice the length come from pairs of ranks, for those suffixes only that are still tied.
Kasai's common prefixes then show which strings a part holds more than once, and binary
search finds the strings of one part in the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import _BYTE_VALUES, ranges, slices, texts_of
from tieout.llm.passages import Symbols, covered, repeated_spans
from tieout.llm.staging import schema_with

_GRAM = 20


def _read(column: pa.Array) -> Symbols:
    texts = texts_of(column)
    return Symbols(_BYTE_VALUES[texts.data], texts.data, texts.offsets)


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(text)]
    return key


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes or more."""
    n = len(text)
    key = _eight_bytes(text)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    known = 8
    while known < depth:
        start = np.flatnonzero(new)
        tied = np.repeat(np.diff(np.append(start, n)) > 1, np.diff(np.append(start, n)))
        place = np.flatnonzero(tied)
        if not len(place):
            break
        suffix = order[place]
        after = suffix + known
        second = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        again = np.lexsort((second, rank[suffix]))
        order[place] = suffix[again]
        pair = np.stack([rank[suffix][again], second[again]])
        new[place] = np.concatenate([[True], (pair[:, 1:] != pair[:, :-1]).any(axis=0)])
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix shares with the one before it in ``order``.

    Kasai's scan saves comparisons by going through the text in order, one suffix at a time.
    With a bounded depth it is faster to go through all suffixes at once, eight bytes a step.
    """
    keys = np.concatenate([_eight_bytes(text), np.zeros(depth + 8, np.uint64)])
    shared = np.zeros(len(order), np.int64)
    left, right, waiting = order[:-1], order[1:], np.arange(1, len(order))
    for step in range(0, depth, 8):
        differing = keys[left + step] ^ keys[right + step]
        # Leading zero bytes of what differs: a comparison per byte, exact for 64 bits.
        equal = sum((differing < np.uint64(1 << (64 - 8 * i))).astype(np.int64) for i in range(1, 8)) + (differing == 0)
        shared[waiting] += equal
        on = equal == 8
        left, right, waiting = left[on], right[on], waiting[on]
    return np.minimum(shared, depth)


def _strings(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(text, length)[at]
    return np.ascontiguousarray(windows).view(f"S{length}")[:, 0]


def _find(length: int, part_bytes: int = 1_000_000):
    def run(segments: list[bytes], number: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_doc = np.full(len(segments), np.iinfo(np.int64).max)
        np.minimum.at(first_doc, number, doc)
        sizes = np.array([len(segment) for segment in segments], np.int64)
        windows = sizes - length + 1
        before = np.cumsum(windows) - windows
        group = np.zeros(windows.sum(), np.int64)  # of equal strings, over all parts
        strings, earliest = np.zeros(0, f"S{length}"), np.zeros(0, np.int64)
        parts = []
        cuts = np.unique(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + part_bytes, part_bytes)))
        for a, b in zip(cuts, [*cuts[1:], len(segments)]):
            if a == b:
                continue
            text = np.frombuffer(b"".join(segments[a:b]), np.uint8)
            starts = np.cumsum(sizes[a:b]) - sizes[a:b]
            at, owner = ranges(starts, windows[a:b])
            window_at = np.full(len(text), -1)
            window_at[at] = np.arange(len(at))
            order = suffix_array(text, length)
            # Suffixes that leave their segment say nothing; equal strings stay next to each other without them.
            new = common_prefixes(text, order, length) < length
            run_of = np.cumsum(new) - 1
            inside = window_at[order] >= 0
            order, run_of = order[inside], run_of[inside]
            heads = np.flatnonzero(np.concatenate([[True], run_of[1:] != run_of[:-1]]))
            own = np.minimum.reduceat(first_doc[a:b][owner[window_at[order]]], heads)
            found = _strings(text, order[heads], length)
            place = np.searchsorted(strings, found)  # binary search in what the earlier parts hold
            known = place < len(strings)
            known[known] = strings[place[known]] == found[known]
            earliest[place[known]] = np.minimum(earliest[place[known]], own[known])
            strings = np.insert(strings, place[~known], found[~known])
            earliest = np.insert(earliest, place[~known], own[~known])
            parts.append((before[a] + window_at[order], np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order)))), found))
        for window, member, found in parts:
            group[window] = np.searchsorted(strings, found)[member]
        at, runs = ranges(before[number], windows[number])
        marked = earliest[group[at]] < doc[runs]
        return runs[marked], (at - before[number][runs])[marked]

    return run


def remove_earlier_strings(docs: DataFrame, length: int = 50, anchor_rows: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` to documents.

    A byte of the UTF-8 text is removed if it lies in a string of ``length`` bytes that also
    starts in a document with a smaller ``doc_id``; the earliest document keeps its copy.
    Strings are judged on the input and never cross documents.  ``spans`` lists the start
    and end of every maximal removed run, and ``kept`` holds the bytes that stay: a cut may
    fall inside a character.

    Null texts count as empty.  ``doc_id`` must be unique and not null.  Existing columns
    with the names added are replaced; others are kept.

    Strings around bytes that occur more than ``anchor_rows`` times are counted by hash,
    without a suffix array, so that no task gets all their copies.
    """
    base = docs.drop("n_bytes", "n_removed", "spans", "kept")
    spans = repeated_spans(base, _read, _find(length), length, _GRAM, first_stays=True, anchor_rows=anchor_rows)
    joined = base.join(spans, "doc_id", "left").select(*base.columns, "spans")

    def cut(batches):
        for whole in batches:
            for batch in slices(whole):
                texts = texts_of(batch.column("text"))
                sizes, removed, merged, kept = np.diff(texts.offsets), [], [], []
                for i, spans in enumerate(batch.column("spans").to_pylist()):
                    data = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                    gone = covered(spans, len(data))
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    removed.append(int(gone.sum()))
                    merged.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept.append(data[~gone].tobytes())
                columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "spans"]
                names = [name for name in batch.schema.names if name != "spans"]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())],
                    names=[*names, "n_bytes", "n_removed", "spans", "kept"],
                )

    return joined.mapInArrow(cut, schema_with(base, "n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"))


def string_digests(docs: DataFrame, length: int = 50, anchor_rows: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the digest of the bytes that stay."""
    cut = remove_earlier_strings(docs.select("doc_id", "text"), length, anchor_rows)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
