"""Byte-level BPE over rank files, by a segment tree of pair ranks.

A word starts as single bytes.  The leaves of a tree over its byte positions hold the rank of the
pair that begins there, and every node the smallest rank below it, the leftmost on ties.  The root
thus names the next merge; a merge changes the pairs of two live neighbours and shuts one position,
which costs a logarithmic number of steps each, so that very long words stay cheap.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tieout.llm.arrays import ranges, slices
from tieout.llm.staging import schema_with

# The split pattern that belongs to the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space of the split pattern, written out because Python's own \s has four more control characters.
_SPACE = "\t-\r \x85\xa0  -     　"
# Coarser than the pattern and never across its borders: a chunk is split further once, then looked up.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_NONE = 1 << 62
_FAN = 32  # children of a node: the smallest of so many is found in one step
_MARKS = ".,;:!?"
_MOST_KEPT = 600_000  # short entries of about 200 bytes, kept to save time only


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: base64 and a number on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word."""
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    n = len(word)
    find = ranks.get
    end = list(range(1, n + 1))  # where the token that begins at a position ends
    begin = list(range(n))  # where the token that ends just before the next position begins
    leaves = [_NONE] * n
    for at in range(n - 1):
        rank = find(word[at : at + 2])
        if rank is not None:
            leaves[at] = rank << 32 | at
    levels = [leaves]
    while len(levels[-1]) > _FAN:
        below = levels[-1]
        levels.append([min(below[i : i + _FAN]) for i in range(0, len(below), _FAN)])
    top, deep = levels[-1], len(levels) > 1
    while (first := min(top)) < _NONE:
        at = first & 0xFFFFFFFF
        gone = end[at]
        stop = end[at] = end[gone]
        begin[stop - 1] = at
        leaves[gone] = leaves[at] = _NONE
        if stop < n:
            rank = find(word[at : end[stop]])
            if rank is not None:
                leaves[at] = rank << 32 | at
        changed = at
        if at:
            changed = begin[at - 1]
            rank = find(word[changed:stop])
            leaves[changed] = _NONE if rank is None else rank << 32 | changed
        if deep:
            for place in (gone, at, changed):
                for below, level in zip(levels, levels[1:]):
                    place //= _FAN
                    smallest = min(below[place * _FAN : place * _FAN + _FAN])
                    if level[place] == smallest:
                        break
                    level[place] = smallest
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class _Words(dict):
    """Packed ids of words, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        packed = array("i", merge_word(word.encode("utf-8", "replace"), self.ranks)).tobytes()
        if len(word) < 64:
            self[word] = packed
        return packed


class _Chunks(dict):
    """Packed ids of chunks of text, put together from those of their words."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.words, self.pattern = _Words(ranks), regex.compile(SPLIT)

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(_MARKS)
        if stem.isascii() and (stem[1:] if stem[:1] == " " else stem).isalpha():  # a word and the marks after it
            packed = self.words[stem] + self.words[chunk[len(stem) :]] if len(stem) < len(chunk) else self.words[stem]
        else:
            packed = b"".join([self.words[word] for word in self.pattern.findall(chunk)])
        if len(chunk) < 64:
            self[chunk] = packed
        return packed


class Codec:
    """Encodes and decodes whole texts by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.chunks = _Chunks(ranks)
        labels = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            labels[rank] = token
        self.sizes = np.array([len(label) for label in labels], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(labels), np.uint8)

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed little-endian 32-bit numbers."""
        if len(self.chunks) + len(self.chunks.words) > _MOST_KEPT:
            self.chunks.clear()
            self.chunks.words.clear()
        return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        at, _ = ranges(self.starts[ids], self.sizes[ids])
        return self.bytes[at].tobytes()


def _share(df: DataFrame, path: str | None):
    """The ranks as a broadcast; a vocabulary file has a fixed size, whatever the corpus."""
    return df.sparkSession.sparkContext.broadcast(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of every whole ``text``; null and empty texts get none.

    ``ranks`` is a rank file that the calling process can read, by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.  There are no special tokens: their strings are ordinary text.
    A column already named ``ids`` is replaced.
    """
    shared, base = _share(docs, ranks), docs.drop("ids")

    def run(batches):
        codec = Codec(shared.value)
        for whole in batches:
            for batch in slices(whole):
                packed = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return base.mapInArrow(run, schema_with(base, "ids array<int>"))


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give none.

    An existing ``decoded`` is replaced.
    """
    shared, base = _share(encoded, ranks), encoded.drop("decoded")

    def run(batches):
        codec = Codec(shared.value)
        for whole in batches:
            for batch in slices(whole, "ids", 500_000):
                lists = batch.column("ids")
                ids = lists.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
                at = np.concatenate([[0], np.cumsum(codec.sizes[ids])])[ends].tolist()
                data = codec.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([data[a:b] for a, b in zip(at, at[1:])], pa.binary())], names=[*batch.schema.names, "decoded"]
                )

    return base.mapInArrow(run, schema_with(base, "decoded binary"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, number of ids, and digests of the packed ids and of the decoded bytes."""

    def run(batches):
        for batch in batches:
            lists = batch.column("ids")
            packed = lists.flatten().to_numpy().astype("<u4").tobytes()
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            at = (np.concatenate([[0], np.cumsum(sizes)]) * 4).astype(np.int64).tolist()
            ids = [hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(at, at[1:])]
            decoded = [hashlib.sha256(data.as_py() or b"").hexdigest() for data in batch.column("decoded")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids), pa.array(decoded)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    base = encoded.select("doc_id", "ids", "decoded")
    return base.mapInArrow(run, schema_with(base.select("doc_id"), "n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
