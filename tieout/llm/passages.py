"""Finding where a corpus repeats itself, for windows of a fixed length.

A window is ``length`` consecutive symbols (words or bytes) of one document.  Its anchor is
the k-gram in it with the smallest hash, so equal windows have equal anchors.  Neighbouring
windows mostly share theirs: the runs they form are few and short.  Runs whose anchor occurs
once are done with.  The others are sent by their anchor to a shard, with their symbols.
All copies of a window meet in one shard, where an exact index of the shard's text finds them.

An anchor inside a very common passage would bring a share of the whole corpus to one shard,
and merging equal segments would not help: where the passage ends, each document goes on
differently.  Runs of such crowded anchors stay apart.  Equal ones are counted, first within
parts of the corpus and then over all of them; one of each is cut into windows, and the windows are counted by anchor and hash, 128 bits together.
"""

from __future__ import annotations

from typing import Callable, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import range_hashes, ranges, slices
from tieout.llm.staging import staged, whole_groups

_LOW = np.uint64(0xFFFFFFFF)


class Symbols(NamedTuple):
    """Symbols of several documents, hashed for anchors and packed for the shards."""

    hashes: np.ndarray
    packed: np.ndarray
    first: np.ndarray


class Runs(NamedTuple):
    """Windows ``start`` to ``start + count - 1`` of document ``doc`` share the anchor ``key``."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray


def anchored_runs(symbols: Symbols, length: int, gram: int) -> Runs:
    """All windows of all documents, in runs that share an anchor occurrence."""
    n = len(symbols.hashes)
    if n < length:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64)))
    at = np.arange(n - gram + 1)
    keys = range_hashes(symbols.hashes, at, at + gram)
    # Order by hash, then by place: a running minimum then names the leftmost smallest gram.
    low = (keys & ~_LOW) | at.astype(np.uint64)
    width, covered = length - gram + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    anchor = (low & _LOW).astype(np.int64)
    sizes = np.diff(symbols.first)
    windows = np.maximum(0, sizes - length + 1)
    doc = np.repeat(np.arange(len(sizes)), windows)
    before = np.concatenate([[0], np.cumsum(windows)])[:-1]
    start = np.arange(len(doc)) - np.repeat(before, windows)
    anchor = anchor[start + symbols.first[doc]]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])) if len(doc) else np.zeros(0, int)
    return Runs(keys[anchor[new]].view(np.int64), doc[new], start[new], np.diff(np.append(new, len(doc))))


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching spans of each document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    _, group = np.unique(doc, return_inverse=True)
    reach = np.maximum.accumulate(end + group * (1 << 40)) - group * (1 << 40)
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])])
    first = np.flatnonzero(new)
    return doc[first], start[first], reach[np.append(first[1:], len(doc)) - 1]


def _one_list(columns: dict[str, np.ndarray]) -> pa.Array:
    """A list column of one row, which holds all values of the columns as structs."""
    values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _crowded_spans(texts: DataFrame, keys: DataFrame, read: Callable[[pa.Array], Symbols], length: int, gram: int, first_stays: bool) -> DataFrame:
    """Spans of repeated windows among the runs of the anchors ``keys`` lists for each document.

    Documents are taken in parts of about a megabyte.  A part names each distinct run once, so
    what is exchanged for a common passage grows with the parts that have it, not with its copies.
    """

    def runs_of(batches):
        for whole in batches:
            for batch in slices(whole, most_bytes=1_000_000):
                symbols = read(batch.column("text"))
                runs = anchored_runs(symbols, length, gram)
                wanted = np.isin(runs.key, batch.column("keys").flatten().to_numpy(zero_copy_only=False))
                key, row, start, count = (x[wanted] for x in runs)
                if not len(key):
                    continue
                at = symbols.first[row] + start
                segment = range_hashes(symbols.hashes, at, at + count + length - 1).view(np.int64)
                doc = batch.column("doc_id").to_numpy()[row]
                order = np.lexsort((start, doc, segment, key))
                new = np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(segment[order]) != 0)])
                number, first = np.empty(len(order), np.int64), order[new]
                number[order] = np.cumsum(new) - 1
                segments = {"key": key[first], "segment": segment[first], "doc_id": doc[first], "start": start[first], "windows": count[first], "copies": np.bincount(number)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("doc_id")[0].as_py()]), _one_list({"doc_id": doc, "start": start, "number": number}), _one_list(segments)],
                    names=["part", "runs", "segments"],
                )

    def windows_of(batches):
        for whole in batches:
            for batch in slices(whole):
                symbols = read(batch.column("text"))
                doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("runs")).to_numpy())
                key, segment, start, count, copies = (x.to_numpy() for x in batch.column("runs").flatten().flatten())
                for some in range(0, len(doc), 20_000):
                    cut = slice(some, some + 20_000)
                    first = symbols.first[doc[cut]] + start[cut]
                    at, run = ranges(first, count[cut])
                    window = range_hashes(symbols.hashes, at, at + length).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(x) for x in (key[cut][run], segment[cut][run], at - first[run], window, copies[cut][run])), batch.column("doc_id").take(pa.array(doc[cut][run]))],
                        names=["key", "segment", "place", "window", "copies", "doc_id"],
                    )

    def spans_of(batches):
        for batch in batches:
            for runs, found in zip(batch.column("runs"), batch.column("found")):
                doc, start, number = (x.to_numpy() for x in runs.values.flatten())
                known, marks = found.values.flatten()
                sizes = pc.list_value_length(marks).to_numpy()
                place, earliest = (x.to_numpy() for x in marks.flatten().flatten())
                first, count = np.zeros((2, number.max() + 1), np.int64)
                first[known.to_numpy()], count[known.to_numpy()] = np.cumsum(sizes) - sizes, sizes
                at, run = ranges(first[number], count[number])
                if first_stays:
                    later = earliest[at] < doc[run]
                    at, run = at[later], run[later]
                window = start[run] + place[at]
                spans = _merged(doc[run], window, window + length)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], names=["doc_id", "start", "end"])

    run, segment = "doc_id bigint, start bigint, number bigint", "key bigint, segment bigint, doc_id bigint, start bigint, windows bigint, copies bigint"
    parts = staged(texts.join(keys, "doc_id").mapInArrow(runs_of, f"part bigint, runs array<struct<{run}>>, segments array<struct<{segment}>>"), "crowded")
    segments = parts.select("part", F.posexplode("segments").alias("number", "of")).select("part", "number", "of.*")
    distinct = segments.groupBy("key", "segment").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"), F.min("windows").alias("windows"), F.sum("copies").alias("copies")
    )
    chosen = distinct.groupBy("doc_id").agg(F.collect_list(F.struct("key", "segment", "start", "windows", "copies")).alias("runs"))
    cut = texts.join(chosen, "doc_id").mapInArrow(windows_of, "key bigint, segment bigint, place bigint, window bigint, copies bigint, doc_id bigint")
    windows = staged(cut, "windows")
    again = windows.groupBy("key", "window").agg(F.sum("copies").alias("times"), F.min("doc_id").alias("earliest")).filter("times > 1")
    marks = windows.join(again, ["key", "window"]).groupBy("key", "segment").agg(F.collect_list(F.struct("place", "earliest")).alias("marks"))
    # Written first, so that the join below can split a segment that very many parts have.
    met = segments.select("part", "number", "key", "segment").join(staged(marks, "marks"), ["key", "segment"])
    found = met.groupBy("part").agg(F.collect_list(F.struct(F.col("number").cast("bigint").alias("number"), "marks")).alias("found"))
    return parts.select("part", "runs").join(found, "part").mapInArrow(spans_of, "doc_id bigint, start bigint, end bigint")


def repeated_spans(
    docs: DataFrame,
    read: Callable[[pa.Array], Symbols],
    find: Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    length: int,
    gram: int,
    first_stays: bool,
    anchor_rows: int = 4096,
) -> DataFrame:
    """``doc_id, spans``: what ``find`` marks, as merged (start, end) pairs of symbols.

    ``read`` turns a text column into symbols.  ``find`` gets a shard's distinct segments and,
    for every run, its segment number and document.  It returns the marked windows as two
    arrays: the run and the window's place in it.  With ``first_stays`` these are windows that a
    document with a smaller id has, otherwise all that occur again.  Anchors that occur more
    than ``anchor_rows`` times do not go to shards; their windows are counted.
    """

    def anchors(batches):
        for whole in batches:
            for batch in slices(whole):
                runs = anchored_runs(read(batch.column("text")), length, gram)
                yield pa.RecordBatch.from_arrays([pa.array(runs.key), batch.column("doc_id").take(pa.array(runs.doc))], names=["key", "doc_id"])

    def segments(batches):
        for whole in batches:
            for batch in slices(whole):
                symbols = read(batch.column("text"))
                runs = anchored_runs(symbols, length, gram)
                keys = batch.column("keys")
                wanted = np.flatnonzero(np.isin(runs.key, keys.flatten().to_numpy(zero_copy_only=False)))
                for at in range(0, len(wanted), 20_000):
                    some = wanted[at : at + 20_000]
                    start = symbols.first[runs.doc[some]] + runs.start[some]
                    end = start + runs.count[some] + length - 1
                    text = [symbols.packed[a:b].tobytes() for a, b in zip(start, end)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(runs.key[some]), batch.column("doc_id").take(pa.array(runs.doc[some])), pa.array(runs.start[some]), pa.array(text, pa.binary())],
                        names=["key", "doc_id", "start", "segment"],
                    )

    def marks(batches):
        for table, _ in whole_groups(batches, ["key"]):
            distinct = table.column("segment").combine_chunks().dictionary_encode()
            doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
            run, place = find(distinct.dictionary.to_pylist(), distinct.indices.to_numpy(), doc)
            window = start[run] + place
            spans = _merged(doc[run], window, window + length)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], names=["doc_id", "start", "end"])

    texts = docs.select("doc_id", "text").filter("text is not null")
    found = staged(texts.mapInArrow(anchors, "key bigint, doc_id bigint"), "anchors")
    counts = found.groupBy("key").count()
    crowded = staged(counts.filter(F.col("count") > anchor_rows).select("key"), "crowded-anchors")
    keys_of = lambda rows: rows.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    # Crowded anchors are few, as each stands for many rows; by broadcast, their rows stay where they are.
    few = found.join(F.broadcast(crowded), "key", "left_anti").join(counts.filter(F.col("count").between(2, anchor_rows)).select("key"), "key")
    sent = texts.join(keys_of(few), "doc_id").mapInArrow(segments, "key bigint, doc_id bigint, start bigint, segment binary")
    spans = staged(sent.repartition("key").sortWithinPartitions("key").mapInArrow(marks, "doc_id bigint, start bigint, end bigint"), "spans")
    if not crowded.isEmpty():
        many = keys_of(found.join(F.broadcast(crowded), "key"))
        spans = spans.unionByName(staged(_crowded_spans(texts, many, read, length, gram, first_stays), "crowded-spans"))
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def covered(spans, size: int) -> np.ndarray:
    """A mask over ``size`` symbols: True inside any of the spans."""
    steps = np.zeros(size + 1, np.int32)
    for span in spans or ():
        steps[span["start"]] += 1
        steps[min(size, span["end"])] -= 1
    return np.cumsum(steps[:-1]) > 0
