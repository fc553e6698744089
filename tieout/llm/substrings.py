"""Removing word passages that occur more than once, by suffix automata of reference shards.

The passages that may repeat form shards.  A shard's suffix automaton holds every word
sequence in it and how often it occurs.  Streaming the shard's passages through it gives
matching statistics; where the last ``length`` words occur again, the passage is removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.arrays import ranges, slices, texts_of, word_hashes, words_of
from tieout.llm.passages import Symbols, covered, repeated_spans
from tieout.llm.staging import schema_with

_GRAM = 8
_NOWHERE = np.iinfo(np.int64).max


def _read(column: pa.Array) -> Symbols:
    texts = texts_of(column)
    words = words_of(texts)
    hashes = word_hashes(texts, words)
    return Symbols(hashes, (hashes >> np.uint64(32)).astype(np.uint32), words.first)


class SuffixAutomaton:
    """All substrings of the added texts, with the number of their counted occurrences."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length, self.count, self.earliest = [-1], [0], [0], [_NOWHERE]

    def _new(self, length: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        self.earliest.append(_NOWHERE)
        return len(self.moves) - 1

    def _split(self, p: int, q: int, symbol: int) -> int:
        copy = self._new(self.length[p] + 1, dict(self.moves[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.moves[p].get(symbol) == q:
            self.moves[p][symbol] = copy
            p = self.link[p]
        return copy

    def add(self, text: list[int], counts: list[int], doc: int) -> None:
        """Add a text; ``counts[i]`` occurrences end at its symbol ``i``, the first of them in ``doc``."""
        moves, link, length = self.moves, self.link, self.length
        last = 0
        for symbol, count in zip(text, counts):
            p, q = last, moves[last].get(symbol)
            if q is not None:  # another text has led here before
                last = q if length[q] == length[p] + 1 else self._split(p, q, symbol)
            else:
                new = self._new(length[last] + 1, {}, 0)
                while p >= 0 and symbol not in moves[p]:
                    moves[p][symbol] = new
                    p = link[p]
                if p >= 0:
                    q = moves[p][symbol]
                    link[new] = q if length[q] == length[p] + 1 else self._split(p, q, symbol)
                last = new
            self.count[last] += count
            if count and doc < self.earliest[last]:
                self.earliest[last] = doc

    def finish(self) -> None:
        """Hand counts and earliest documents on from longer strings to their suffixes."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            if link > 0:
                self.count[link] += self.count[state]
                self.earliest[link] = min(self.earliest[link], self.earliest[state])

    def repeated(self, text: list[int], length: int) -> list[tuple[int, int]]:
        """Start and earliest document of every window of ``text`` that occurs twice or more; the text must be known."""
        state, found = 0, []
        for i, symbol in enumerate(text):
            state = self.moves[state][symbol]
            while self.length[self.link[state]] >= length:
                state = self.link[state]  # the match need not be longer than the window
            if i + 1 >= length and self.count[state] > 1:
                found.append((i + 1 - length, self.earliest[state]))
        return found


def _find(length: int, first_stays: bool):
    def run(segments: list[bytes], number: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        automaton = SuffixAutomaton()
        times = np.bincount(number, minlength=len(segments)).tolist()
        texts = [np.frombuffer(segment, np.uint32).tolist() for segment in segments]
        first_doc = np.full(len(segments), _NOWHERE)
        np.minimum.at(first_doc, number, doc)
        for text, n, first in zip(texts, times, first_doc.tolist()):
            # Each window is counted where its own run ends it, and so once per occurrence.
            automaton.add(text, [0] * (length - 1) + [n] * (len(text) - length + 1), first)
        automaton.finish()
        found = [automaton.repeated(text, length) for text in texts]
        counts = np.array([len(x) for x in found], np.int64)
        at, runs = ranges((np.cumsum(counts) - counts)[number], counts[number])
        windows = np.array([window for x in found for window in x], np.int64).reshape(-1, 2)[at]
        marked = windows[:, 1] < doc[runs] if first_stays else slice(None)
        return runs[marked], windows[marked, 0]

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 35, anchor_rows: int = 4096, first_stays: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to documents.

    A word is removed if it lies in a window of ``length`` consecutive words whose sequence
    also starts anywhere else, in another document or the same one.  All copies go, or, with
    ``first_stays``, only those in documents that come after another with the passage by ``doc_id``.
    Windows are judged on the input.  Words are runs of characters other than space and
    0x09-0x0D and compared unchanged.  ``kept_text`` is the text itself where nothing is
    removed, otherwise the words that stay, joined by single spaces.

    Null texts have no words and stay null.  ``doc_id`` must be unique and not null.
    Existing columns with the names added are replaced; others are kept.

    Passages around a word sequence that occurs more than ``anchor_rows`` times are counted
    by hash, without an automaton, so that no task gets all their copies.
    """
    return _removed(docs, length, anchor_rows, first_stays).drop("kept_sha256")


def _removed(docs: DataFrame, length: int, anchor_rows: int, first_stays: bool = False) -> DataFrame:
    base = docs.drop("n_words", "n_removed", "kept_text", "kept_sha256", "spans")
    spans = repeated_spans(base, _read, _find(length, first_stays), length, _GRAM, first_stays=first_stays, anchor_rows=anchor_rows)
    joined = base.join(spans, "doc_id", "left").select(*base.columns, "spans")

    def cut(batches):
        for whole in batches:
            for batch in slices(whole):
                texts = texts_of(batch.column("text"))
                words = words_of(texts)
                data, sizes, removed, kept, digests = texts.data.tobytes(), np.diff(words.first), [], [], []
                for i, (text, spans) in enumerate(zip(batch.column("text"), batch.column("spans").to_pylist())):
                    gone = covered(spans, int(sizes[i]))
                    stay = np.flatnonzero(~gone) + words.first[i]
                    joined = b" ".join([data[a:b] for a, b in zip(words.starts[stay].tolist(), words.ends[stay].tolist())])
                    removed.append(int(gone.sum()))
                    kept.append(joined.decode() if gone.any() else text.as_py())
                    digests.append(hashlib.sha256(joined).hexdigest())
                columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "spans"]
                names = [name for name in batch.schema.names if name != "spans"]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
                    names=[*names, "n_words", "n_removed", "kept_text", "kept_sha256"],
                )

    return joined.mapInArrow(cut, schema_with(base, "n_words bigint, n_removed bigint, kept_text string, kept_sha256 string"))


def passage_digests(docs: DataFrame, length: int = 35, anchor_rows: int = 4096) -> DataFrame:
    """``doc_id, n_words, n_removed`` and the digest of the words that stay, joined by spaces."""
    return _removed(docs.select("doc_id", "text"), length, anchor_rows).select("doc_id", "n_words", "n_removed", "kept_sha256")
