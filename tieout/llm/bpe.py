"""Byte-level BPE as a deterministic automaton over tokens.

The automaton starts with one state that loops on every byte, which accepts any text as
single bytes.  Merges are then worked in, best first.  The gadget for the merge of ``a``
and ``b`` into ``ab`` adds an ``ab`` arc wherever ``a`` can be followed by ``b``, and sends
``a`` arcs to a copy of their target that lacks the ``b`` arc.  In the end each text has a
single accepted path: the tokens that applying the merges one by one would give.

Every arc with one label leads to one state, so a state is named by the token just read.
A gadget changes just one entry: the time from which ``b`` is shut out after ``a``.
Whether a later token may follow is read from those entries along the edges of both
tokens, and kept in a transition table once it has been asked for.

Encoding splits texts into words, then follows the table with the longest token first and
steps back where no arc leads on.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tieout.llm.arrays import ranges, slices
from tieout.llm.staging import schema_with

# The split pattern that belongs to the byte-level vocabulary.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NEVER = 1 << 60
_TOKEN = -1  # key of a trie node's own token; other keys are bytes
_MOST_KEPT = 400_000


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character; this maps them back."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> dict:
    """Labels, merges and added tokens of a tokenizer file, as plain values."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    vocabulary = spec["model"]["vocab"]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return {
        "labels": {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()},
        "merges": [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        "added": {token["content"]: token["id"] for token in spec.get("added_tokens", [])},
    }


class TokenAutomaton:
    """The compiled automaton with its transition table."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]], added: dict[str, int]):
        self.labels = labels | {i: text.encode() for text, i in added.items()}
        self.added = added
        listed = [self.labels.get(i, b"") for i in range(max(self.labels, default=-1) + 1)]
        self.label_bytes = np.frombuffer(b"".join(listed), np.uint8)
        self.label_sizes = np.array([len(label) for label in listed], np.int64)
        self.label_starts = np.cumsum(self.label_sizes) - self.label_sizes
        self.shut: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for time, (a, b, ab) in enumerate(merges):
            self._gadget(time, a, b, ab)
        self.table: dict[tuple[int, int], bool] = {}
        self.trie: dict = {_TOKEN: None}
        for token in {*self.parts, *(i for i, label in labels.items() if len(label) == 1)}:
            node = self.trie
            for byte in labels[token]:
                node = node.setdefault(byte, {_TOKEN: None})
            node[_TOKEN] = token
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.pattern = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def _gadget(self, time: int, a: int, b: int, ab: int) -> None:
        self.shut.setdefault((a, b), time)
        self.parts.setdefault(ab, (a, b, time))

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` has an arc from the state reached by ``before``."""
        known = self.table.get((before, token))
        if known is None:
            known = self.table[before, token] = self._follows(before, token)
        return known

    def _follows(self, before: int, token: int) -> bool:
        left, left_until = before, _NEVER
        while True:
            right, right_until = token, _NEVER
            while True:
                # The two edge symbols meet as long as neither is part of a larger token.  The
                # leftmost pair merges first, so on equal times the pair across the border wins.
                time = self.shut.get((left, right), _NEVER)
                if time < left_until and time <= right_until and time != _NEVER:
                    return False
                if right not in self.parts:
                    break
                right, _, right_until = self.parts[right]
            if left not in self.parts:
                return True
            _, left, left_until = self.parts[left]

    def encode_word(self, word: str) -> list[int]:
        """The accepted path of one word."""
        data = word.encode("utf-8", "replace")
        size, table, follows = len(data), self.table, self.follows
        path: list[int] = []
        untried: list[list] = []  # per step, the trie nodes of what could begin there, the longest last
        dead: set[tuple[int, int]] = set()
        before, at = None, 0
        while at < size:
            arcs, node = [], self.trie
            for byte in data[at:] if at else data:
                node = node.get(byte)
                if node is None:
                    break
                arcs.append(node)
            while True:
                while arcs:
                    token = arcs.pop()[_TOKEN]
                    if token is None or dead and (at + len(arcs) + 1, token) in dead:
                        continue
                    if before is None:
                        break
                    allowed = table.get((before, token))
                    if allowed or allowed is None and follows(before, token):
                        break
                else:  # no arc leads on from here: step back
                    token = path.pop()
                    dead.add((at, token))
                    at -= len(self.labels[token])
                    arcs, before = untried.pop(), path[-1] if path else None
                    continue
                break
            untried.append(arcs)
            path.append(token)
            before, at = token, at + len(arcs) + 1
        return path

    def _words(self, text: str) -> bytes:
        """Packed ids of a text without added tokens, word by word."""
        out = []
        kept = self.words
        for word in self.pattern.findall(text):
            ids = kept.get(word)
            if ids is None:
                ids = array("i", self.encode_word(word)).tobytes()
                if len(word) < 64:
                    kept[word] = ids
            out.append(ids)
        return b"".join(out)

    def _chunks(self, text: str) -> bytes:
        """As ``_words``, but what lies between two spaces is looked up whole.

        A word never runs on over a space, unless more white space follows that space.
        """
        first, *rest = text.split(" ")
        out = [self._words(first)]
        kept = self.spaced
        for chunk in rest:
            ids = kept.get(chunk)
            if ids is None:
                if not chunk or chunk[0].isspace():
                    return self._words(text)
                stem = kept.get(chunk[:-1]) if chunk[-1] in ",." and chunk[:-1].isalpha() else None
                ids = self._words(" " + chunk) if stem is None else stem + self._words(chunk[-1])
                if len(chunk) < 64:
                    kept[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of added tokens become those tokens."""
        if len(self.words) > _MOST_KEPT or len(self.spaced) > _MOST_KEPT or len(self.table) > 4 * _MOST_KEPT:
            for kept in (self.words, self.spaced, self.table):
                kept.clear()  # they are only kept to save time
        parts = self.specials.split(text) if self.specials else [text]
        packed = [array("i", [self.added[part]]).tobytes() if part in self.added else self._chunks(part) for part in parts]
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the arcs' labels spell."""
        at, _ = ranges(self.label_starts[ids], self.label_sizes[ids])
        return self.label_bytes[at].tobytes()


def _share(df: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return df.sparkSession.sparkContext.broadcast(read_vocabulary(path))


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of every whole ``text``; null and empty texts get no ids.

    ``vocabulary`` is a tokenizer file that the calling process can read; workers get its
    content.  It defaults to ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.  A column already named ``ids`` is replaced.
    """
    shared = _share(docs, vocabulary)
    base = docs.drop("ids")

    def run(batches):
        automaton = TokenAutomaton(**shared.value)  # ends with the task, as workers live on
        for whole in batches:
            for batch in slices(whole):
                found = [automaton.encode(text or "") for text in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return base.mapInArrow(run, schema_with(base, "ids array<int>"))


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; null ids give an empty text.

    Bytes that are not valid UTF-8 become U+FFFD.  An existing ``decoded`` is replaced.
    """
    shared = _share(encoded, vocabulary)
    base = encoded.drop("decoded")

    def run(batches):
        automaton = TokenAutomaton(**shared.value | {"merges": []})  # labels are all that decoding needs
        for whole in batches:
            for batch in slices(whole, "ids", 500_000):
                lists = batch.column("ids")
                ids = lists.flatten().to_numpy()
                ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
                data = automaton.decode(ids)
                at = np.concatenate([[0], np.cumsum(automaton.label_sizes[ids])])[np.concatenate([[0], ends])].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return base.mapInArrow(run, schema_with(base, "decoded string"))
