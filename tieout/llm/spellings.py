"""Groups spelling variants: frequent words that differ by one letter, by FM-index search schemes.

Of two words that differ by one inserted, deleted or replaced letter, one half agrees exactly.  A search
therefore matches one half of a word letter by letter and then extends the match across the other half,
allowing one error.  It needs an index that grows matches to the right for the first half and one that
grows them to the left for the second; the latter is the same index over the words read backwards.

An index is the Burrows-Wheeler transform of the delimited words.  A match is an interval of suffix
ranks, and one more letter turns it into another interval by two look-ups, for all searches of a shard at
once.  Words are dealt to shards by their exact halves, so a search finds every word it can match in one shard,
and the size of shards does not grow with the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.staging import staged

_WORD_ENDS = "[^A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SHARD_WORDS = 40_000
_END = 1  # the delimiter; 0 closes the text


class WordIndex:
    """Delimited words that matches can be extended in, letter after letter.

    The text holds the words backwards, so that stepping back in it reads them forwards.
    """

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(letters)
        sizes = np.array([len(w) for w in words], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.codes = np.searchsorted(self.alphabet, letters).astype(np.int64) + _END + 1
        n = len(letters) + len(words) + 2
        text = np.full(n, _END, np.int64)
        text[-1] = 0
        # Word i fills the places before delimiter i + 1, last letter first.
        word = np.repeat(np.arange(len(words)), sizes)
        place = self.starts[word + 1] - 1 - (np.arange(len(letters)) - self.starts[word]) + word + 1
        text[place] = self.codes
        self.delimiters = self.starts + np.arange(len(words) + 1)
        ranks = _suffix_ranks(text)
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[ranks] = np.arange(n)
        self.before = text[self.suffixes - 1]
        self.n = n
        order = np.argsort(self.before.astype(np.uint16), kind="stable")
        self.occurrences = self.before[order] * (n + 1) + order

    def extend(self, letter: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Where an interval's bound moves when its match grows by a letter."""
        return np.searchsorted(self.occurrences, letter * (self.n + 1) + bound)

    def words_at(self, row: np.ndarray) -> np.ndarray:
        """The word whose closing delimiter a whole match begins with."""
        return np.searchsorted(self.delimiters, self.suffixes[row])


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix: by as many letters as fit into one number, then by twice as many in each turn."""
    bits = int(text.max()).bit_length()
    step = 62 // bits
    padded = np.concatenate([text, np.zeros(step, np.int64)])
    packed = np.zeros(len(text), np.int64)
    for ahead in range(step):
        packed = packed << bits | padded[ahead : ahead + len(text)]
    _, ranks = np.unique(packed, return_inverse=True)
    while ranks.max() < len(text) - 1:
        ahead = np.zeros(len(text), np.int64)
        ahead[:-step] = ranks[step:] + 1
        _, ranks = np.unique(ranks * (len(text) + 2) + ahead, return_inverse=True)
        step *= 2
    return ranks


def search(index: WordIndex, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a word that differ by one letter after the first ``exact`` letters of the query.

    ``queries`` are numbers of words of the index.  A pair may come more than once.
    """
    start, size = index.starts[queries], index.starts[queries + 1] - index.starts[queries]

    def letter_of(query: np.ndarray, at: np.ndarray) -> np.ndarray:
        inside = at < size[query]
        return np.where(inside, index.codes[np.minimum(start[query] + at, len(index.codes) - 1)], _END)

    def grow(query, at, low, high, letter):
        low, high = index.extend(letter, low), index.extend(letter, high)
        alive = low < high
        return query[alive], at[alive] + 1, low[alive], high[alive]

    query, at = np.arange(len(queries)), np.full(len(queries), -1, np.int64)
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.n, np.int64)
    query, at, low, high = grow(query, at, low, high, np.full(len(queries), _END))
    found, matched = [], []
    changed = [[] for _ in range(4)]  # states with one error, which must match exactly from here on
    while len(query):
        free = at >= exact[query]
        q, a, lo, hi = query[free], at[free], low[free], high[free]
        letter = letter_of(q, a)
        left = a < size[q]
        parts = [(q[left], a[left] + 1, lo[left], hi[left])]  # the word lacks this letter
        # Letters the matches can go on with: those before each of few suffixes, or else the whole alphabet.
        few = hi - lo <= len(index.alphabet)
        width = np.where(few, hi - lo, len(index.alphabet))
        state = np.repeat(np.arange(len(q)), width)
        offset = np.arange(len(state)) - np.repeat(np.cumsum(width) - width, width)
        other = np.where(few[state], index.before[np.minimum(lo[state] + offset, index.n - 1)], offset + _END + 1)
        other = np.unique(state * (len(index.alphabet) + 2) + other)
        state, other = other // (len(index.alphabet) + 2), other % (len(index.alphabet) + 2)
        kept = (other > _END) & (other != letter[state])
        state, other = state[kept], other[kept]
        new_low, new_high = index.extend(other, lo[state]), index.extend(other, hi[state])
        alive = new_low < new_high
        state, new_low, new_high = state[alive], new_low[alive], new_high[alive]
        parts.append((q[state], a[state], new_low, new_high))  # the word has one more letter
        swap = left[state]
        parts.append((q[state][swap], a[state][swap] + 1, new_low[swap], new_high[swap]))  # another letter
        for part in parts:
            for column, values in zip(changed, part):
                column.append(values)
        more = at < size[query]
        query, at, low, high = grow(query[more], at[more], low[more], high[more], letter_of(query[more], at[more]))
    query, at, low, high = (np.concatenate(column) for column in changed)
    while len(query):
        query, at, low, high = grow(query, at, low, high, letter_of(query, at))
        done = at > size[query]
        found.append(query[done])
        matched.append(index.words_at(low[done]))
        query, at, low, high = query[~done], at[~done], low[~done], high[~done]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *matched])


def _nearest(group: pd.DataFrame) -> pd.DataFrame:
    """Near words of a shard's searches, counted, and the most frequent of them."""
    backwards = bool(group["backwards"].iloc[0])
    group = group.sort_values("word", ignore_index=True)
    words, times = group["word"].tolist(), group["n"].to_numpy()
    index = WordIndex([w[::-1] for w in words] if backwards else words)
    asked = np.flatnonzero(group["asks"].to_numpy())
    count, best = np.zeros(len(words), np.int64), np.full(len(words), -1, np.int64)
    by_place = np.lexsort((np.arange(len(words)), -times))  # most frequent first, then by code points
    place = np.empty(len(words), np.int64)
    place[by_place] = np.arange(len(words))
    for at in range(0, len(asked), 5_000):
        queries = asked[at : at + 5_000]
        size = index.starts[queries + 1] - index.starts[queries]
        found, near = search(index, queries, size - size // 2 if backwards else size // 2)
        pairs = np.unique(queries[found] * len(words) + near)
        word, near = pairs // len(words), pairs % len(words)
        if backwards:  # a pair that shares its first half too is found by the other index
            new = np.array([not words[v].startswith(words[w][: len(words[w]) // 2]) for w, v in zip(word.tolist(), near.tolist())], bool)
            word, near = word[new], near[new]
        np.add.at(count, word, 1)
        first = np.full(len(words), len(words), np.int64)
        np.minimum.at(first, word, place[near])
        best = np.where(first < len(words), by_place[np.minimum(first, len(words) - 1)], best)
    some = best[asked] >= 0
    return pd.DataFrame({
        "word": group["word"].to_numpy()[asked], "n": times[asked], "n_near": count[asked],
        "near": np.where(some, group["word"].to_numpy()[best[asked]], None), "near_n": pd.array(np.where(some, times[best[asked]], 0), "Int64"),
    })


def frequent_words(docs: DataFrame, least: int = 3, shortest: int = 5, slip_every: int = 97) -> DataFrame:
    """word and n: runs of Latin letters, lower-cased (A-Z only), that occur ``least`` times or more.

    One occurrence in ``slip_every``, picked by document and run, loses a letter, as typing errors would have it;
    0 leaves all as they are.  Counting is pre-aggregated on every task, whatever the most common word.
    """
    runs = docs.select("doc_id", F.explode(F.split("text", _WORD_ENDS)).alias("run")).filter(F.char_length("run") >= shortest)
    capital = F.lower("run") != F.col("run")  # few are, and replacing letter by letter is slow
    runs = runs.select("doc_id", F.when(capital, F.translate("run", _UPPER, _LOWER)).otherwise(F.col("run")).alias("run"))
    word = F.col("run")
    if slip_every:
        h = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary"))
        place = (h % F.char_length("run")).cast("int")
        cut = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.char_length("run")))
        word = F.when(h % slip_every == 0, cut).otherwise(word)
    return runs.select(word.alias("word")).filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """Add n_near, near and near_n to distinct words: how many others differ by one letter, and the most frequent."""
    shards = max(1, -(-words.count() * 2 // _SHARD_WORDS))
    size = F.char_length("word")

    def shard(text, length) -> F.Column:
        return F.pmod(F.xxhash64(F.substring(text, F.lit(1), length)), F.lit(shards)).cast("int")

    sides = []
    for backwards in (False, True):
        text = F.reverse("word") if backwards else F.col("word")
        half = (lambda n: n - F.floor(n / 2)) if backwards else (lambda n: F.floor(n / 2))
        # A word answers searches of words that are one letter shorter or longer, and so halved elsewhere.
        places = F.array_distinct(F.array(*[shard(text, half(size + d).cast("int")) for d in (-1, 0, 1)]))
        own = shard(text, half(size).cast("int"))
        sides.append(words.select("word", "n", F.lit(backwards).alias("backwards"), own.alias("_own"), F.explode(places).alias("shard")))
    rows = sides[0].unionByName(sides[1]).withColumn("asks", F.col("shard") == F.col("_own")).drop("_own")
    found = rows.groupBy("backwards", "shard").applyInPandas(_nearest, "word string, n bigint, n_near bigint, near string, near_n bigint")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rarity"), "near"))).alias("b")
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n", "n_near", F.col("b.near").alias("near"), (-F.col("b.rarity")).alias("near_n")
    )


def group_spellings(docs: DataFrame, least: int = 3, shortest: int = 5, slip_every: int = 97) -> DataFrame:
    """Every frequent word with its usual form and the root that the forms lead to.

    Two words are near if they differ by one inserted, deleted or replaced letter.  A word's form is its most
    frequent near word (on ties the first by code points), if that occurs at least twice as often as the word; else null.
    The root follows forms to the last one and is the word itself without any.

    Returns word, form, root, n, n_near and form_n.  Null and empty texts have no words, nor has an empty table.
    """
    near = near_words(staged(frequent_words(docs, least, shortest, slip_every), "spelling-words"))
    usual = F.col("near_n") >= 2 * F.col("n")
    words = staged(near.select("word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n")), "spelling-forms")
    # Each turn doubles the steps taken.  A form is twice as frequent as its word, so few turns reach the last one.
    roots = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling-roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return words.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
