"""Near-duplicate documents by HyperMinHash.

A document is the set of its distinct five-word shingles.  Shingle hashes fall into buckets,
and each bucket's smallest hash is kept as its number of leading zeros and ten mantissa bits.
Bands of these registers bring similar documents together.  Where two registers agree by
chance only, the Jaccard estimate is corrected for it.  Documents whose estimate leaves the
wanted similarity possible are then compared on their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import mix, range_hashes, slices, texts_of, word_hashes, words_of
from tieout.llm.components import connected_components
from tieout.llm.staging import staged, whole_groups

SHINGLE = 5
_BUCKETS, _BAND = 64, 4
_EMPTY = 0xFFFF
_MANTISSA = 10
# Different minima agree if they have equal leading zeros (sum of 4**-k, a third) and equal mantissas.
_BY_CHANCE = 1 / 3 / (1 << _MANTISSA)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; with fewer words, one hash for all of them."""
    texts = texts_of(column)
    words = words_of(texts)
    hashes = word_hashes(texts, words, lower=True)
    counts = np.diff(words.first)
    own = np.where(counts > 0, np.maximum(1, counts - SHINGLE + 1), 0)
    first = np.concatenate([[0], np.cumsum(own)])
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], own)
    ends = np.minimum(starts + SHINGLE, np.repeat(words.first[1:], own))
    shingles = range_hashes(hashes, starts, ends)
    return [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """A row of compressed registers per set."""
    sizes = np.array([len(s) for s in sets])
    hashes = mix(np.concatenate(sets)) if sizes.sum() else np.zeros(0, np.uint64)
    smallest = np.full(len(sets) * _BUCKETS, np.iinfo(np.uint64).max)
    place = np.repeat(np.arange(len(sets)) * _BUCKETS, sizes) + (hashes % np.uint64(_BUCKETS)).astype(np.int64)
    np.minimum.at(smallest, place, hashes // np.uint64(_BUCKETS))
    used = smallest != np.iinfo(np.uint64).max
    value = np.where(used, smallest, 0) | np.uint64(1 << (_MANTISSA + 1))  # keeps the shifts below in range
    bits = np.frexp(value.astype(np.float64))[1].astype(np.uint64)
    bits -= (value >> (bits - np.uint64(1))) == 0  # rounding may have reached the next power
    mantissa = (value >> (bits - np.uint64(1 + _MANTISSA))) & np.uint64((1 << _MANTISSA) - 1)
    packed = ((np.uint64(58) - bits) << np.uint64(_MANTISSA)) | mantissa
    return np.where(used, packed, _EMPTY).astype(np.uint16).reshape(len(sets), _BUCKETS)


def possible_links(one: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """Which of ``others`` may be as similar to ``one`` as ``least``, by corrected estimate.

    The estimate may fall short of ``least`` by 4.5 standard deviations.
    """
    used = ((one != _EMPTY) | (others != _EMPTY)).sum(axis=-1)
    agree = ((one == others) & (one != _EMPTY)).sum(axis=-1)
    estimate = (agree / np.maximum(1, used) - _BY_CHANCE) / (1 - _BY_CHANCE)
    return estimate >= least - 4.5 * np.sqrt(least * (1 - least) / np.maximum(1, used))


def _join_groups(label: np.ndarray, possible, linked) -> np.ndarray:
    """Join linked groups; ``label`` has each item's group, named by its first item.

    Items that are in one group already are not compared.
    """
    label = label.copy()
    for i in range(1, len(label)):
        others = np.flatnonzero(label[:i] != label[i])
        for j in possible(i, others) if len(others) else ():
            if label[j] != label[i] and linked(i, j):
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
    return label


def _sketch(batches):
    """Sketches of all documents: size and digest of the set, and its registers."""
    for whole in batches:
        for batch in slices(whole):
            sets = shingle_sets(batch.column("text"))
            sums = [np.array([mix(s).sum(dtype=np.uint64), mix(s + np.uint64(99)).sum(dtype=np.uint64)]).tobytes() for s in sets]
            registers = registers_of(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums, pa.binary()), pa.array([r.tobytes() for r in registers], pa.binary())],
                names=["doc_id", "n_shingles", "digest", "registers"],
            )


def _band_keys(batches):
    """A row per document and band that is not empty throughout."""
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, _BUCKETS // _BAND, _BAND)
        keys = mix(registers.copy().view(np.uint64)[:, :, 0] + mix(np.arange(_BUCKETS // _BAND))).view(np.int64)
        row, band = np.nonzero((registers != _EMPTY).any(axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(keys[row, band]), batch.column("id").take(pa.array(row))], names=["key", "id"])


def _candidates(least: float):
    def run(batches):
        """Links that join what may be similar within each band's group."""
        for table, bounds in whole_groups(batches, ["key"]):
            ids = table.column("id").to_numpy()
            registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, _BUCKETS)
            a, b = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = registers[start:end]
                left = np.arange(end - start)
                while len(left) > 1:  # reach out from one member after another until all are placed
                    reached, left = left[:1], left[1:]
                    while len(reached) and len(left):
                        near = possible_links(own[reached[0]], own[left], least)
                        a += [ids[start + reached[0]]] * int(near.sum())
                        b += ids[start + left[near]].tolist()
                        reached, left = np.concatenate([reached[1:], left[near]]), left[~near]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _verified(least: float):
    def similar(one: np.ndarray, other: np.ndarray) -> bool:
        if min(len(one), len(other)) < least * max(len(one), len(other)) - 1e-9:
            return False
        common = len(one) + len(other) - len(np.union1d(one, other))
        return 100 * common >= round(100 * least) * (len(one) + len(other) - common)

    def run(batches):
        """Links that join documents whose full sets are similar enough, beyond the groups ``known``."""
        for table, bounds in whole_groups(batches, ["group", "one", "other"]):
            ids = table.column("id").to_numpy()
            a, b = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                members = pa.RecordBatch.from_arrays([table.column("text").slice(start, end - start).combine_chunks()], names=["text"])
                sets = [s for part in slices(members) for s in shingle_sets(part.column("text"))]
                registers = registers_of(sets)

                def possible(i, others):
                    near = others[possible_links(registers[i], registers[others], least)]
                    return near[np.argsort(-(registers[near] == registers[i]).sum(axis=1), kind="stable")]

                _, first, known = np.unique(table.column("known").to_numpy()[start:end], return_index=True, return_inverse=True)
                label = _join_groups(first[known], possible, lambda i, j: similar(sets[i], sets[j]))
                moved = np.flatnonzero(label != first[known])
                a += ids[start + moved].tolist()
                b += ids[start + label[moved]].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _block(key: str, blocks: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(salt)), blocks).cast("int")


def _compared(texts: DataFrame, dealt: DataFrame, least: float) -> DataFrame:
    """Links found within each ``group, one, other`` that ``dealt`` sends documents to."""
    met = texts.join(dealt, "id").repartition("group", "one", "other").sortWithinPartitions("group", "one", "other", "id")
    return staged(met.select("group", "one", "other", "id", "known", "text").mapInArrow(_verified(least), "a bigint, b bigint"), "links")


def _links_across(texts: DataFrame, large: DataFrame, links: DataFrame, least: float, block_rows: int) -> DataFrame:
    """Links between the blocks of large groups, whose ``links`` within blocks are known.

    Blocks dealt anew join what the first ones found, so that near copies of one text become
    one component although each text is sent only once more.  Any two documents still apart
    are then compared: one of them at least is outside its group's largest component, so
    blocks of all documents meet blocks of those outside only.
    """
    again = _compared(texts, large.select("id", "group", _block("id", "blocks", 1).alias("one"), F.lit(0).alias("other"), F.col("id").alias("known")), least)
    joined = connected_components(links.unionByName(again)).select("id", "component_id")
    members = staged(large.join(joined, "id", "left").select("id", "group", "blocks", F.coalesce("component_id", "id").alias("known")), "members")
    sizes = members.groupBy("group", "known").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("size", "known")).alias("largest"), F.sum("size").alias("all"))
    apart = largest.filter("all > largest.size").select(
        "group", F.col("largest.known").alias("main"), F.ceil((F.col("all") - F.col("largest.size")) / block_rows).cast("int").alias("outside")
    )
    left = members.join(apart, "group")
    everyone = left.select("id", "group", _block("id", "blocks").alias("one"), F.explode(F.sequence(F.lit(0), F.col("outside") - 1)).alias("other"), "known")
    outside = left.filter("known != main").select(
        "id", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("one"), _block("id", "outside", 2).alias("other"), "known"
    )
    return again.unionByName(_compared(texts, everyone.unionByName(outside).distinct(), least))


def group_documents(docs: DataFrame, least: float = 0.85, block_rows: int = 4096) -> DataFrame:
    """Near-duplicate groups: ``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is ``least`` (a
    whole number of hundredths) or more.  ``component_id`` is the smallest ``doc_id`` that
    links lead to and ``kept`` marks that document.  Null texts and texts without words have
    no shingles and stay alone.  ``doc_id`` must not be null; other columns are ignored.

    Documents with equal sets are represented by one of them.  Candidate groups of more than
    ``block_rows`` representatives are compared in blocks, see ``_links_across``.
    """
    sketches = staged(docs.select("doc_id", "text").mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, digest binary, registers binary"), "sketches")
    equal = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers"))
    equal = staged(equal, "representatives")
    keys = staged(equal.select("id", "registers").mapInArrow(_band_keys, "key bigint, id bigint"), "bands")
    shared = keys.groupBy("key").count().filter("count > 1").select("key")
    met = keys.join(shared, "key").join(equal.select("id", "registers"), "id").repartition("key").sortWithinPartitions("key", "id")
    candidates = staged(met.select("key", "id", "registers").mapInArrow(_candidates(least), "a bigint, b bigint").distinct(), "candidates")
    groups = connected_components(candidates).select("id", F.col("component_id").alias("group"))
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = staged(groups.join(blocks, "group"), "groups")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    links = _compared(texts, dealt.select("id", "group", _block("id", "blocks").alias("one"), F.lit(0).alias("other"), F.col("id").alias("known")), least)
    large = dealt.filter("blocks > 1")
    if not large.isEmpty():
        links = links.unionByName(_links_across(texts, large, links, least, block_rows))
    components = connected_components(links)
    found = equal.join(components, "id", "left").select("digest", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return (
        sketches.select("doc_id", "digest", "n_shingles")
        .join(found, ["digest", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
