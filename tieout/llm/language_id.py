"""Language identification by cross-parsing.

A suffix automaton of sample text per language knows every substring of that text.
A document is read through it greedily: the longest match is one phrase, and the next
phrase begins where the match ended.  Text in the automaton's own language needs few
phrases.  The language with the fewest phrases, each weighted by the bits that point
into its sample, wins.

The automata are dense transition tables over byte classes.  All texts of a batch are cut
into pieces of equal length and advance in step, one vector look-up per byte position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import slices, texts_of
from tieout.llm.staging import labelled_sample, schema_with

UNDETERMINED = "und"
_PIECE = 512
_NEW_PHRASE = 1 << 30


class LanguageModel(NamedTuple):
    """``table[state + byte class]`` holds the next state, plus a flag where a phrase ends."""

    languages: list[str]
    classes: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def _byte_classes(samples: list[bytes]) -> tuple[np.ndarray, int]:
    """Class 0 pads, 1 is anything that is not part of a word, 2 is any byte no sample has."""
    classes = np.full(256, 2, np.uint8)
    present = sorted(set(b"".join(samples)))
    letters = [b for b in present if b >= 0x80 or chr(b).isalpha() and not 0x41 <= b <= 0x5A]
    classes[[b for b in range(0x80) if not chr(b).isalpha()]] = 1
    classes[letters] = np.arange(3, 3 + len(letters))
    classes[0x41:0x5B] = classes[0x61:0x7B]
    return classes, 3 + len(letters)


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def train(samples: dict[str, list[str]], sample_bytes: int = 32_768) -> LanguageModel:
    """Build one automaton per language from at most ``sample_bytes`` of its texts."""
    languages = sorted(samples, key=lambda x: x.encode())
    texts = []
    for language in languages:
        share = max(1, sample_bytes // max(1, len(samples[language])))
        joined = b" ".join(text.encode("utf-8", "replace")[:share] for text in samples[language])
        texts.append(joined[:sample_bytes])
    classes, width = _byte_classes(texts)
    tables, roots, at = [], [], 0
    for text in texts:
        moves = _suffix_automaton(classes[np.frombuffer(text, np.uint8)].tolist())
        table = np.full((len(moves), width), -1, np.int64)
        for state, out in enumerate(moves):
            table[state, list(out)] = list(out.values())
        restart = np.where(table[0] >= 0, table[0], 0)  # a phrase ends; the symbol begins the next one
        table = np.where(table >= 0, table * width + at, restart * width + at + _NEW_PHRASE)
        table[:, 0] = np.arange(len(moves)) * width + at  # padding moves nothing
        tables.append(table.astype(np.int32).ravel())
        roots.append(at)
        at += table.size
    bits = np.array([np.log2(max(2, len(text))) for text in texts])
    return LanguageModel(languages, classes, np.concatenate(tables) if tables else np.zeros(0, np.int32), np.array(roots, np.int32), bits)


def phrase_bits(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Bits per byte of every text under every language: a row per text."""
    texts = texts_of(column)
    sizes = np.diff(texts.offsets)
    lanes = np.maximum(1, -(-sizes // _PIECE))
    first = np.concatenate([[0], np.cumsum(lanes)])
    grid = np.zeros(first[-1] * _PIECE, np.uint8)
    shift = np.repeat(first[:-1] * _PIECE - texts.offsets[:-1], sizes)
    grid[np.arange(len(texts.data)) + shift] = model.classes[texts.data]
    steps = np.ascontiguousarray(grid.reshape(-1, _PIECE).T).astype(np.int32)
    out = np.empty((len(sizes), len(model.languages)))
    for k, root in enumerate(model.roots):
        state = np.full(first[-1], root, np.int32)
        phrases = np.ones(first[-1], np.int32)
        for symbols in steps:
            state = model.table[state + symbols]
            phrases += state >> 30
            state &= _NEW_PHRASE - 1
        out[:, k] = np.add.reduceat(phrases, first[:-1]) * model.bits[k]
    return out / np.maximum(1, sizes)[:, None]


def identify_languages(
    docs: DataFrame,
    learn: Column | None = None,
    sample_rows: int = 128,
    sample_bytes: int = 32_768,
    sharpness: float = 8.0,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from their ``text`` alone.

    The model is fitted on at most ``sample_rows`` documents and ``sample_bytes`` bytes per
    value of ``lang``, among rows where ``learn`` holds (all rows by default) and ``lang``
    and ``text`` are not null.  Every text is then scored whole.  ``score`` lies between 0
    and 1 and falls as a second language comes near.

    A text that is null or has no letter gets ``und`` and score 0, as does every text when
    no row can be learned from.  On a tie the first language by code point wins.  Columns
    named ``lang_pred`` or ``score`` are replaced; others are kept.
    """
    labelled = docs.filter(learn) if learn is not None else docs
    samples: dict[str, list[str]] = {}
    for row in labelled_sample(labelled, "lang", sample_rows, sample_bytes):
        samples.setdefault(row["lang"], []).append(row["text"])
    base = docs.drop("lang_pred", "score")
    if not samples:
        return base.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(train(samples, sample_bytes)))

    def predict(batches):
        model = LanguageModel(*shared.value)
        for whole in batches:
            for batch in slices(whole):
                bits = phrase_bits(model, batch.column("text"))
                best = bits.argmin(axis=1)
                margin = bits - bits.min(axis=1, keepdims=True)
                score = 1 / np.exp(-sharpness * margin).sum(axis=1)
                names = pa.array(model.languages, pa.string()).take(pa.array(best))
                yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"])

    scored = base.mapInArrow(predict, schema_with(base, "lang_pred string, score double"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return scored.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
        }
    )
