"""Phrases, rank-file tokens and spelling variants against brute force, on rows made up here."""

import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tieout.llm import byte_tokens, collocations, spellings
from tieout.llm.byte_tokens import SPLIT, read_ranks

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " \t\n", "z" * 3000, "x", "a\x00b", "x\x1cy  \u3000 z", "don't 'll <|endoftext|> 123456\r\n\r\n  é ß 漢字 🙂", "   lead", "trail   "]


def _docs(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("word", F.lit("a clashing name")).withColumn("ids", F.lit(1)).repartition(5)


# --- phrases

def _collocations(docs, least, most=2000):
    words, counts = Counter(), {}
    for text, lang in docs:
        lang = lang or "und"
        f = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for k in range(1, 6):
                f.update(tuple(piece[i : i + k]) for i in range(len(piece) - k + 1))
    out = []
    for lang, f in counts.items():
        found, n = [], words[lang]
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_collocations_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    pool = ["New", "york", "city", "of", "ré", "the", "a\x00", "HALL"]
    texts = [" ".join(rng.choice(pool) + rng.choice(["", "", "", ",", ".", "\n", "\t"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += ["In the long run this holds"] * 9 + ODD
    langs = [rng.choice(["en", "fr", None]) for _ in texts]
    docs = _docs(spark, texts, langs)
    for least, most in ((7, 2000), (3, 5)):
        rows = collocations.mine_collocations(docs, least=least, most=most).collect()
        assert sorted(map(tuple, rows)) == _collocations(list(zip(texts, langs)), least, most)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_tiles_count_dense_and_sparse_pairs():
    import numpy as np

    rng = np.random.default_rng(1)
    left, right = rng.zipf(1.3, 400_000) % 5000 + 1, rng.integers(1, 900, 400_000)
    pairs, counts = collocations.count_pairs(left, right)
    assert dict(zip(pairs.tolist(), counts.tolist())) == Counter((left << 32 | right).tolist())


def test_scores_beyond_64_bits(spark):
    sizes = spark.createDataFrame([("en", 4 * 10**12)], "lang string, n bigint")
    phrases = spark.createDataFrame([("en", ["a"], 3 * 10**11), ("en", ["b"], 7 * 10**11), ("en", ["a", "b"], 10**11 + 1)], "lang string, words array<string>, f bigint")
    known, collocations.frequent_phrases = collocations.frequent_phrases, lambda *_: (phrases, sizes)
    try:
        row = collocations.mine_collocations(phrases).first()
    finally:
        collocations.frequent_phrases = known
    assert row["score"] == 1000 * (10**11 + 1) * 4 * 10**12 // (3 * 10**11 * 7 * 10**11)


# --- tokens of a rank file

@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return ranks, tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(library):
    ranks, encoding = library
    codec, rng = byte_tokens.Codec(ranks), random.Random(4)
    letters = "aaeinst THE,.'\n\t \x1c\x85\xa0\u2003é漢🙂09-"
    texts = [t or "" for t in ODD] + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(20_000)]
    for text in texts:
        ids = codec.encode(text)
        assert memoryview(ids).cast("I").tolist() == encoding.encode_ordinary(text), repr(text)
    for _ in range(3_000):
        word = bytes(rng.choices(b"aeinrst", k=rng.randint(1, 40)))
        assert byte_tokens.merge_word(word, ranks) == encoding.encode_ordinary(word.decode())


def test_round_trip_of_a_table(spark, library):
    docs = _docs(spark, ODD)
    rows = byte_tokens.decode_ids(byte_tokens.encode_texts(docs)).collect()
    assert {r["doc_id"]: r["decoded"].decode() for r in rows} == {i: t or "" for i, t in enumerate(ODD)}
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: library[1].encode_ordinary(t or "") for i, t in enumerate(ODD)}
    assert byte_tokens.encode_texts(docs.limit(0)).count() == 0


# --- spelling variants

def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i + (len(a) > len(b)) :] == b[i + (len(b) > len(a)) :]


def _spellings(texts):
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    n = {w: c for w, c in counts.items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def test_spelling_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    bases = ["".join(rng.choices("abÀ÷éxyz", k=rng.randint(5, 9))) for _ in range(25)] + ["aaaaa", "aaaaaa", "ababab", "bababa"]

    def slip(word):
        at = rng.randrange(len(word) + 1)
        return rng.choice([word, word, word[:at] + rng.choice("abÉz") + word[at:], word[:at] + word[at + 1 :], word[:at] + rng.choice("abz") + word[at + 1 :]])

    texts = [" ".join(slip(slip(rng.choice(bases[: rng.randint(1, len(bases))]))) for _ in range(60)) for _ in range(150)] + ODD
    docs = _docs(spark, texts)
    expected = _spellings(texts)
    for words in (spellings._SHARD_WORDS, 40):  # one shard, and many
        monkeypatch.setattr(spellings, "_SHARD_WORDS", words)
        rows = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spellings.group_spellings(docs).collect()}
        assert rows == expected
    assert len(expected) > 200 and any(r not in (w, f) for w, (f, r, *_) in expected.items())
    assert spellings.group_spellings(docs.limit(0)).count() == 0
