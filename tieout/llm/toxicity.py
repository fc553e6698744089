"""Toxicity scores from a learned lexicon, tolerant of misspelling.

Terms are words, or stems that begin words, which labelled toxic documents hold and clean
ones do not.  They form a trie.  Its intersection with the Levenshtein automata of all
terms is one automaton that reads a word and says which terms lie within reach and how many
edits away.  Its states are built when a word first needs them.

Each kind of match (term, number of edits) gets a weight: how often documents with such a
match were toxic among the labelled ones.  A match inside quotation marks counts less,
since quoting an insult is not insulting; more matches close by restore its weight.  A
document's score is that of its worst match.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import slices
from tieout.llm.staging import labelled_sample, schema_with

WORD = re.compile(r"[^\W\d_]+")
_OPENING, _CLOSING = "\"“”«„", "\"“”»"
_MOST_KEPT = 500_000


class LexiconAutomaton:
    """Levenshtein automata of all terms, intersected with their trie.

    A state is a set of (trie node, edits so far) and the open-ended terms met already.
    Terms of fewer than ``exact_below`` letters, one more for open-ended ones, must match
    exactly; others allow one edit.
    """

    def __init__(self, terms: dict[str, bool], exact_below: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[str, bool] | None] = [None]
        self.allowed = [0]
        self.exact_below = exact_below
        for term, open_ended in terms.items():
            node = 0
            self.allowed[0] = max(self.allowed[0], self._edits(term, open_ended))
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], self._edits(term, open_ended))
            self.ends[node] = (term, open_ended)
        self.letters = {letter for out in self.children for letter in out}
        self.moves: dict = {}
        self.start = self._state({(0, 0)}, {})
        self.words: dict[str, tuple] = {}

    def _edits(self, term: str, open_ended: bool) -> int:
        return int(len(term) >= self.exact_below + open_ended)

    def _state(self, items: set, met: dict) -> tuple:
        """Close ``items`` under leaving out letters of a term, and note open-ended terms."""
        items, met = set(items), dict(met)
        for node, edits in list(items):
            if edits < self.allowed[node]:
                items |= {(child, edits + 1) for child in self.children[node].values()}
        for node, edits in items:
            end = self.ends[node]
            if end and end[1] and edits <= self._edits(*end):
                met[end[0]] = min(edits, met.get(end[0], edits))
        return frozenset(items), tuple(sorted(met.items()))

    def _move(self, state: tuple, letter: str) -> tuple:
        after = set()
        for node, edits in state[0]:
            child = self.children[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if edits < self.allowed[node]:
                after.add((node, edits + 1))
                after |= {(other, edits + 1) for other in self.children[node].values()}
        return self._state({(node, edits) for node, edits in after if edits <= self.allowed[node]}, dict(state[1]))

    def matches(self, word: str) -> tuple:
        """(term, edits) for every term within reach of ``word``."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) > _MOST_KEPT:
                self.words.clear()
            state = self.start
            for letter in word:
                step = (state, letter if letter in self.letters else "")
                state = self.moves.get(step) or self.moves.setdefault(step, self._move(state, letter))
                if not state[0]:
                    break
            met = dict(state[1])
            for node, edits in state[0]:
                end = self.ends[node]
                if end and edits <= self._edits(*end):
                    met[end[0]] = min(edits, met.get(end[0], edits))
            found = self.words[word] = tuple(sorted(met.items()))
        return found


def learn_terms(texts: list[str], toxic: list[int], least: int = 4, stem: tuple[int, int] = (4, 8)) -> dict[str, bool]:
    """Terms that mark toxic texts; the value says whether a term is open-ended.

    Terms are chosen one by one, each time one that explains most toxic texts that no
    chosen term explains yet.  A word is preferred to a stem that explains hardly more.
    """

    def terms_of(text: str) -> set:
        words = set(WORD.findall(text.lower()))
        return {(word, False) for word in words if len(word) > 2} | {(word[:n], True) for word in words for n in range(stem[0], min(len(word), stem[1]) + 1)}

    counts = Counter()
    for text, label in zip(texts, toxic):
        if label:
            counts.update(terms_of(text))
    common = {term for term, n in counts.items() if n >= least}
    del counts
    holders, clean = defaultdict(set), Counter()
    for i, (text, label) in enumerate(zip(texts, toxic)):
        for term in terms_of(text) & common:
            if label:
                holders[term].add(i)
            else:
                clean[term] += 1
    share = max(1, sum(toxic)) / max(1, len(texts) - sum(toxic))
    good = {term: docs for term, docs in holders.items() if clean[term] * share < 0.05 * len(docs)}
    chosen: dict[str, bool] = {}
    left = {i for i, label in enumerate(toxic) if label}
    weakest = 0
    while good:
        gains = {term: len(docs & left) for term, docs in good.items()}
        most = max(gains.values())
        if most < least:
            break
        term = max((t for t, n in gains.items() if n >= 0.9 * most), key=lambda t: (not t[1], gains[t], len(t[0]), t))
        chosen[term[0]] = term[1]
        weakest = len(holders[term]) if not weakest else min(weakest, len(holders[term]))
        left -= holders[term]
        good = {t: docs for t, docs in good.items() if not t[1] or gains[t] >= least}
    for (word, open_ended), docs in good.items():  # words as telling as the chosen ones, in texts already explained
        if not open_ended and 2 * len(docs) >= weakest > 0 and len(docs) >= 5 * least and not any(word.startswith(t) for t in chosen):
            chosen[word] = False
    return chosen


def _quoted(text: str, start: int, end: int, window: int) -> bool:
    before, after = text[max(0, start - window) : start], text[end : end + window]
    opened = max(before.rfind(mark) for mark in _OPENING)
    closed = min((at for at in (after.find(mark) for mark in _CLOSING) if at >= 0), default=-1)
    # An opening mark has no space after it, a closing one none before it.
    return 0 <= opened and closed >= 0 and not before[opened + 1 : opened + 2].isspace() and not after[closed - 1 : closed].isspace()


def worst_match(text: str, automaton: LexiconAutomaton, weights: dict, window: int = 80, quoting: float = 0.4) -> float:
    """Score of one whole text: 0 without a match."""
    lowered = text.lower()
    hits = {word: found for word in set(WORD.findall(lowered)) if (found := automaton.matches(word))}
    worth = {word: max(weights.get(match, 0.0) for match in found) for word, found in hits.items()}
    if not worth or max(worth.values()) == 0:
        return 0.0
    if not any(mark in text for mark in _OPENING):
        return max(worth.values())
    places = [(m.start(), m.end(), worth[m.group()]) for m in WORD.finditer(lowered) if m.group() in worth]
    best = 0.0
    for i, (start, end, weight) in enumerate(places):
        if weight <= best:
            continue
        if _quoted(lowered, start, end, window):
            near = sum(1 for other in (*places[max(0, i - 3) : i], *places[i + 1 : i + 4]) if abs(other[0] - start) <= window and other[2] >= 0.5)
            weight *= min(1.0, quoting * (1 + near))
        best = max(best, weight)
    return best


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample_rows: int = 2000, sample_chars: int = 20_000) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to documents, from ``text`` alone.

    The lexicon and its weights are learned from at most ``sample_rows`` documents per value
    of ``labels.toxic`` with ``sample_chars`` characters each, among documents where
    ``learn`` holds.  Every text is then scored whole.  Null and empty texts, texts without
    a match, and all texts when there is nothing to learn from, get the smallest score.
    Columns named ``score`` or ``predicted`` are replaced; others are kept.
    """
    known = (docs.filter(learn) if learn is not None else docs).select("doc_id", "text")
    marks = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = labelled_sample(known.join(marks, "doc_id"), "toxic", sample_rows, sample_chars)
    texts, toxic = [row["text"] for row in rows], [int(row["toxic"] > 0) for row in rows]
    terms = learn_terms(texts, toxic)
    automaton = LexiconAutomaton(terms)
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic):
        kinds = {match for word in set(WORD.findall(text.lower())) for match in automaton.matches(word)}
        if not label or not any(edits == 0 for _, edits in kinds):
            seen.update(kinds)
            bad.update(kinds if label else ())
        else:  # explained by exact matches; these alone are credited
            exact = {match for match in kinds if match[1] == 0}
            seen.update(exact)
            bad.update(exact)
    # A misspelling nobody has labelled yet is trusted nearly as much as its term.
    weights = {(term, edits): (bad[term, edits] + (0.9 - 0.2 * edits)) / (seen[term, edits] + 1) for term in terms for edits in (0, 1)}
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights))
    base = docs.drop("score", "predicted")

    def run(batches):
        terms, weights = shared.value
        reader = LexiconAutomaton(terms)
        for whole in batches:
            for batch in slices(whole):
                scores = [worst_match(text or "", reader, weights) for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    scored = base.mapInArrow(run, schema_with(base, "score double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
