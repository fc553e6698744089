"""Text operators against brute force, on small rows that are made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tieout.llm import minhash, substrings
from tieout.llm.bpe import decode_ids, encode_texts
from tieout.llm.language_id import identify_languages
from tieout.llm.minhash import group_documents
from tieout.llm.mixing import mix_sources
from tieout.llm.substrings import passage_digests, remove_repeated_passages
from tieout.llm.suffix_arrays import string_digests
from tieout.llm.toxicity import LexiconAutomaton, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _corpus():
    """Random prose with exact and near copies, shared passages, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "ko", "ré", "tun", "Mi"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: [word() for _ in range(n)]
    passage, base = prose(60), prose(220)
    texts = [" ".join(prose(rng.randint(1, 300))) for _ in range(30)]
    texts += [" ".join(prose(40) + passage + prose(40)) for _ in range(4)]
    for edits in (0, 0, 1, 2, 4, 8, 16):
        near = list(base)
        for _ in range(edits):
            near[rng.randrange(len(near))] = "edited"
        texts.append(" ".join(near))
    texts += [None, "", "  \n\t", "one", "ONE", "two words", "123 456", "For " * 400, "z" * 3000, "a\x00b" * 40, "\n".join(passage)]
    return [(i * 7 % 1009, t, "x", None if i % 5 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).withColumn("key", F.lit("an extra column")).repartition(5)


def test_near_duplicate_groups(docs, corpus):
    sets = {}
    for i, text, *_ in corpus:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: r for r in group_documents(docs, block_rows=3).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_copies_in_many_blocks_are_sent_a_few_times(spark, monkeypatch):
    sent = spark.sparkContext.accumulator(0)
    shingle_sets = minhash.shingle_sets

    def counted(column):
        sent.add(len(column))
        return shingle_sets(column)

    monkeypatch.setattr(minhash, "shingle_sets", counted)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], "edited", *words[i + 1 :]])) for i in range(200)]
    found = group_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), block_rows=20).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sent.value <= 5 * len(rows)


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [words, words[:94] + [f"v{i}" for i in range(10)]]  # 90 of 110 shingles are common: 0.82
    rows = [(i, " ".join(text), "x", "s", 1) for i, text in enumerate(texts)]
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()] == [0]


@pytest.mark.parametrize("anchor_rows", [1, 3, 4096])
def test_repeated_passages(docs, corpus, anchor_rows):
    words = {i: WORD.findall(text or "") for i, text, *_ in corpus}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in passage_digests(docs, anchor_rows=anchor_rows).collect()} == expected
    unchanged = remove_repeated_passages(docs).filter("n_removed = 0 AND NOT kept_text <=> text")
    assert unchanged.count() == 0


@pytest.mark.parametrize("anchor_rows", [1, 3, 4096])
def test_strings_of_earlier_documents(docs, corpus, anchor_rows):
    seen, expected = set(), {}
    for i, text, *_ in sorted(corpus, key=lambda row: row[0]):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = sorted({j for k, w in enumerate(windows) if w in seen for j in range(k, k + 50)})
        seen.update(windows)
        kept = bytes(b for j, b in enumerate(data) if j not in set(gone))
        spans = sum(j - 1 not in set(gone) for j in gone)
        expected[i] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in string_digests(docs, anchor_rows=anchor_rows).collect()} == expected


def test_copies_of_a_common_passage_do_not_meet_in_one_task(spark, monkeypatch):
    find = substrings._find

    def bounded(length, first_stays):
        def run(segments, number, doc):
            assert len(number) < 5000
            return find(length)(segments, number, doc)

        return run

    monkeypatch.setattr(substrings, "_find", bounded)
    passage = " ".join(f"w{i}" for i in range(40))
    texts = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a"), "id", F.lit(f" {passage} b"), "id").alias("text"))
    assert passage_digests(texts).filter("n_words = 42 AND n_removed = 40").count() == 5000


def test_tokens_equal_the_tokenizers_library(spark, docs, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["a  b\n\n c", " lead", "trail  ", "it's we'll", "x<|endoftext|>y", "日本語 текст ²³", "  x", "aaaaaaaaa"]
    more = spark.createDataFrame([(2000 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string")
    rows = decode_ids(encode_texts(docs.select("doc_id", "text").unionByName(more))).collect()
    assert len(rows) == len(corpus) + len(odd)
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")


def test_mix_meets_targets_and_repeats(docs):
    first, again = mix_sources(docs).toPandas(), mix_sources(docs.repartition(3)).toPandas()
    assert first.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    by_source = first.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert abs(by_source.target.sum() - by_source["size"].sum()) < 1e-6
    assert ((by_source.taken - by_source.target).abs() <= by_source.largest / 2 + 1).all()
    assert (first.taken <= 3 * first["size"]).all() and (by_source.target <= 3 * by_source["size"]).all()


def test_languages_learned_from_some_documents(spark):
    rng = random.Random(5)
    sounds = {"aa": ["the", "ing", "of", "sh"], "bb": ["que", "ción", "el", "ña"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(90, None, "aa"), (91, "12 34 !", "bb"), (92, text("aa"), None)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), learn=F.col("doc_id") % 4 < 2).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in found}
    assert all(got[i] == lang for i, _, lang in rows[:80]) and got[90] == got[91] == "und" and got[92] == "aa"
    assert all(0 <= r["score"] <= 1 for r in found)


def test_toxicity_of_misspelled_and_quoted_terms(spark):
    rng = random.Random(8)
    filler = lambda: " ".join("".join(rng.choices(["lo", "mi", "ta", "re"], k=3)) for _ in range(15))
    rows = [(i, filler() + (" blockhead " if i % 2 else " ") + filler()) for i in range(80)]
    rows += [(100, filler() + " Blokhead!"), (101, f'{filler()} "blockhead" {filler()}'), (102, None), (103, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), labels).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(80))
    assert got[100] >= 0.5 > got[101] and got[102] == got[103] == 0


def test_lexicon_automaton_knows_edit_distance():
    distance = lambda a, b: len(a) + len(b) if not a or not b else min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))
    automaton = LexiconAutomaton({"abcab": False, "bac": False})
    rng = random.Random(1)
    for _ in range(300):
        word = "".join(rng.choices("abc", k=rng.randint(1, 6)))
        near = distance(word, "abcab") if abs(len(word) - 5) < 2 else 9
        expected = ([("abcab", near)] if near < 2 else []) + ([("bac", 0)] if word == "bac" else [])
        assert list(automaton.matches(word)) == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for result in (group_documents(empty), passage_digests(empty), string_digests(empty), mix_sources(empty), identify_languages(empty), encode_texts(empty), score_toxicity(empty, labels)):
        assert result.count() == 0
