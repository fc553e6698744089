"""Phrases whose words occur together more often than chance, by direct-address pair tiles.

Words get ids in the order of their frequency.  A pair of ids is a cell of a matrix that is cut
into tiles.  Tiles with many occurrences are counted by address (``numpy.bincount``), sparse ones as
sorted coordinates.  Frequent pairs get ids by frequency in turn, and two of them that overlap in all but
their outer words make a phrase one word longer, up to the longest phrase asked for.

Texts are cut into chunks of bounded size, which hold ids instead of words.  A chunk sends one row per
differing pair, whatever the number of its occurrences, and gets back the ids of the pairs that are
frequent in the whole corpus.  So nothing is broadcast that grows with the corpus, and no pair,
however common, brings more rows to a task than there are chunks.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.arrays import range_hashes, slices, texts_of
from tieout.llm.staging import staged
from tieout.operators.ranking import rank_within

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20  # A-Z only
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_TILE = 1024
_CHUNK_WORDS = 1_000_000
_BLOCK = 4096
_CHUNK_COLUMNS = ["chunk", "ids", "key", "lang", "word", "count"]


def _phrase_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and whether it follows the word before it within a piece."""
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = _BLANK[data] | _BREAK[data]
    begins, stops = outside[:-1] & ~outside[1:], ~outside[:-1] & outside[1:]
    joined = offsets[~outside[offsets] & ~outside[offsets + 1]]  # two documents touch inside a word
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    breaks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_BREAK[data], out=breaks[1:])
    follows = np.zeros(len(starts), bool)
    follows[1:] = breaks[starts[1:]] == breaks[ends[:-1]]
    first = np.searchsorted(starts, offsets[:-1])
    follows[first[first < len(starts)]] = False
    return starts, ends, follows


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Differing pairs, packed as left * 2**32 + right, and how often each occurs."""
    tile = (left // _TILE) << 32 | right // _TILE
    cell = (left % _TILE) * _TILE + right % _TILE
    numbers, member, filled = np.unique(tile, return_inverse=True, return_counts=True)
    dense = filled * 8 >= _TILE * _TILE
    pairs, counts = [], []
    for i in np.flatnonzero(dense):
        cells = np.bincount(cell[member == i], minlength=_TILE * _TILE)
        taken = np.flatnonzero(cells)
        row, column = (numbers[i] >> 32) * _TILE + taken // _TILE, (numbers[i] & 0xFFFFFFFF) * _TILE + taken % _TILE
        pairs.append(row << 32 | column)
        counts.append(cells[taken])
    sparse = ~dense[member]
    found, times = np.unique(left[sparse] << 32 | right[sparse], return_counts=True)
    return np.concatenate([*pairs, found]), np.concatenate([*counts, times])


class _Chunk:
    """Words of many documents as numbers, with the dictionary of what they stand for."""

    def __init__(self):
        self.numbers, self.tokens = {}, []

    def add(self, batch: pa.RecordBatch) -> None:
        texts = texts_of(batch.column("text"))
        data = _LOWER[texts.data]
        starts, ends, follows = _phrase_words(data, texts.offsets)
        if not len(starts):
            return
        langs = batch.column("lang").to_pylist()
        codes = {lang: np.uint64(i) for i, lang in enumerate(dict.fromkeys(langs))}
        doc = np.searchsorted(texts.offsets, starts, "right") - 1
        lang = np.array([codes[x] for x in langs], np.uint64)[doc]
        # Words are told apart by 64-bit hashes within a chunk, and by their letters between chunks.
        hashes = range_hashes(_VALUES[data], starts, ends) + lang * np.uint64(0xD6E8FEB86659FD93)
        _, first, member = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        found = np.empty(len(first), np.int64)
        for i, at in enumerate(first.tolist()):
            key = (langs[doc[at]], raw[starts[at] : ends[at]])
            found[i] = self.numbers.setdefault(key, len(self.numbers))
        tokens = np.zeros(len(starts) + int((~follows).sum()), np.int32)  # 0 parts the pieces
        tokens[np.arange(len(starts)) + np.cumsum(~follows)] = found[member] + 1
        self.tokens.append(tokens)

    def rows(self):
        """The dictionary, then the numbers in blocks that end with a piece."""
        name, tokens = uuid.uuid4().hex, np.concatenate(self.tokens)
        counts = np.bincount(tokens, minlength=len(self.numbers) + 1)[1:]
        n = len(counts)
        columns = [
            pa.array([name] * n), pa.nulls(n, pa.binary()), pa.array(np.arange(1, n + 1)),
            pa.array([lang for lang, _ in self.numbers], pa.string()), pa.array([word.decode() for _, word in self.numbers], pa.string()), pa.array(counts, pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=_CHUNK_COLUMNS)
        blocks = _blocks(tokens)
        n = len(blocks)
        columns = [pa.array([name] * n), pa.array(blocks, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=_CHUNK_COLUMNS)


def _blocks(ids: np.ndarray) -> list[bytes]:
    """Ids packed in rows of a few kilobytes, so that no reader has to hold many at once; parted at zeros only."""
    parts = np.flatnonzero(ids == 0)
    at = np.unique(parts[np.minimum(np.searchsorted(parts, np.arange(_BLOCK, len(ids), _BLOCK)), len(parts) - 1)]) if len(parts) else []
    return [block.astype(np.int32).tobytes() for block in np.split(ids, at) if len(block)]


def _unpacked(blocks: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"\0\0\0\0".join(blocks.to_pylist()), np.int32).astype(np.int64)


_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64) | np.uint64(1)


def _read_chunks(batches):
    chunk, size = _Chunk(), 0
    for whole in batches:
        for batch in slices(whole):
            chunk.add(batch)
            size = sum(map(len, chunk.tokens))
            if size >= _CHUNK_WORDS:
                yield from chunk.rows()
                chunk, size = _Chunk(), 0
    if size:
        yield from chunk.rows()


def _pairs_of_chunks(batches):
    """Differing pairs of neighbouring ids per chunk; a chunk may come in several parts."""
    for batch in batches:
        names = batch.column("chunk")
        for name in names.unique():
            ids = _unpacked(batch.column("ids").filter(pc.equal(names, name)))
            both = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            pairs, counts = count_pairs(ids[both], ids[both + 1])
            for at in range(0, len(pairs), 100_000):
                part = pairs[at : at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(part), pa.string()), pa.array(part), pa.array(counts[at : at + 100_000], pa.int64())], names=["chunk", "pair", "count"]
                )


def _from_words(old: np.ndarray, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
    table = np.zeros(int(max(old.max(initial=0), places.max(initial=0))) + 1, np.int64)
    table[places] = ids
    return table[old]


def _from_pairs(old: np.ndarray, pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.argsort(pairs)
    pairs, ids = pairs[order], ids[order]
    codes = old[:-1] << 32 | old[1:]
    at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
    return np.where((pairs[at] == codes) & (old[:-1] > 0) & (old[1:] > 0), ids[at], 0)


def _told(chunks: DataFrame, replies: DataFrame, take) -> DataFrame:
    """Chunks with the ids that ``take`` finds for them in what each chunk was told (key, id)."""

    def renumber(state: pa.Table, told: pa.Table) -> pa.Table:
        if not state.num_rows or not told.num_rows:
            return pa.table({"chunk": pa.array([], pa.string()), "ids": pa.array([], pa.binary())})
        new = take(_unpacked(state.column("ids")), told.column("key").to_numpy(), told.column("id").to_numpy())
        kept = new > 0
        kept[1:] |= new[:-1] > 0  # one 0 is enough to part what is frequent
        blocks = _blocks(new[kept])
        return pa.table({"chunk": pa.array([state.column("chunk")[0].as_py()] * len(blocks), pa.string()), "ids": pa.array(blocks, pa.binary())})

    return chunks.groupBy("chunk").cogroup(replies.select(F.col("chunk").alias("asker"), "key", "id").groupBy("asker")).applyInArrow(renumber, "chunk string, ids binary")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in a language, and each language's size.

    The phrases have lang, words (array) and f, the languages lang and n, the number of all their words.
    """
    base = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = staged(base.mapInArrow(_read_chunks, "chunk string, ids binary, key bigint, lang string, word string, count bigint"), "phrase-chunks")
    entries = chunks.filter("word IS NOT NULL").drop("ids")
    counted = staged(entries.groupBy("lang", "word").agg(F.sum("count").alias("f")), "phrase-words")
    sizes = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = staged(rank_within(counted.filter(F.col("f") >= least), [], [F.col("f").desc(), "lang", "word"], "id"), "phrase-ids")
    phrases = [frequent.select("id", "lang", F.array("word").alias("words"), "f")]
    replies = entries.join(frequent.select("lang", "word", "id"), ["lang", "word"]).select("chunk", "key", "id")
    state = staged(_told(chunks.filter("ids IS NOT NULL").select("chunk", "ids"), replies, _from_words), "phrase-state")
    for length in range(2, longest + 1):
        pairs = staged(state.mapInArrow(_pairs_of_chunks, "chunk string, pair bigint, count bigint"), "phrase-pairs")
        often = pairs.groupBy("pair").agg(F.sum("count").alias("f")).filter(F.col("f") >= least)
        frequent = staged(rank_within(often, [], [F.col("f").desc(), "pair"], "id"), "phrase-ids")
        shorter = phrases[-1]
        head = shorter.select(F.col("id").alias("_left"), "lang", "words")
        tail = shorter.select(F.col("id").alias("_right"), F.element_at("words", -1).alias("_last"))
        longer = frequent.withColumns({"_left": F.shiftright("pair", 32).cast("int"), "_right": F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")})
        named = longer.join(head, "_left").join(tail, "_right").select("id", "lang", F.concat("words", F.array("_last")).alias("words"), "f")
        phrases.append(staged(named, "phrases"))
        if length < longest:
            replies = pairs.join(frequent.select("pair", "id"), "pair").select("chunk", F.col("pair").alias("key"), "id")
            state = staged(_told(state, replies, _from_pairs), "phrase-state")
    return reduce(DataFrame.unionByName, phrases).drop("id"), sizes


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words of every language.

    Texts are lower-cased (A-Z only) and split into pieces at ``. , ; : ! ?`` and line breaks, pieces
    into words at spaces and tabs.  Null texts are empty and a null language is 'und'.  A phrase that occurs
    a times, cut into parts that occur l and r times, scores floor(1000 * a * n / (l * r)) among n words;
    its lowest cut counts.  Phrases that always occur inside one longer frequent phrase are left out.  Ranks
    go by score, then a, then the phrase in byte order.

    Returns lang, rank, phrase, a, l, r, n and score.  Other columns of ``docs`` play no part, and an empty
    table gives no rows.
    """
    phrases, sizes = frequent_phrases(docs, least, longest)
    known = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("k"), "words", "f")
    candidates = known.filter("k > 1")
    ends = F.array(F.array_join(F.slice("words", F.lit(1), F.col("k") - 1), " "), F.array_join(F.slice("words", F.lit(2), F.col("k") - 1), " "))
    # Frequencies only fall as phrases grow, so a longer phrase as frequent as one inside it has such a part one word shorter.
    inside = candidates.filter("k > 2").select("lang", F.explode(ends).alias("phrase"), F.col("f").alias("_longer")).groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    free = candidates.join(inside, ["lang", "phrase"], "left").filter("_longer IS NULL OR _longer < f")
    cuts = free.select("lang", "phrase", "words", "k", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("_head"), F.array_join(F.slice("words", F.col("cut") + 1, F.col("k") - F.col("cut")), " ").alias("_tail"),
    )
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    whole = cuts.join(part("_head", "l"), ["lang", "_head"]).join(part("_tail", "r"), ["lang", "_tail"]).join(sizes, "lang")
    # Products pass 64 bits; decimals of 38 digits hold them exactly.
    exact = F.expr("(1000BD * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    lowest = whole.withColumn("score", exact).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("b"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "b.l", "b.r", "n", "b.score").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
