"""The stages of the corpus pipeline in turn, on documents made up here."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _rows(labelled):
    rng = random.Random(8)
    words = {"en": ["the", "house", "with", "water", "think", "which"], "de": ["der", "haus", "mit", "wasser", "denken", "welche"]}
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choice(words[lang]) + rng.choice(["", "n", "s", "er"]) for _ in range(120))
        rows.append((i, text, lang if labelled and i % 5 else None, f"s{i % 2}", len(text)))
    passage = " ".join(f"shared{k}" for k in range(45))
    for i in (60, 61, 62):
        text = f"{rows[i - 60][1][::-1]} {passage} {rows[i - 50][1][::-1]}"
        rows.append((i, text, None, "s0", len(text)))
    rows.append((70, rows[3][1], None, "s1", rows[3][4]))  # an exact copy
    return rows + [(80, None, None, None, None), (81, "", "en", "s0", 0), (82, "123 456", "en", "s0", 7)], passage


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_the_corpus(spark, tmp_path, labelled):
    rows, passage = _rows(labelled)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    named = corpus_pipeline.identify(spark, docs, "").collect()
    assert {r["doc_id"] for r in named} == {r[0] for r in rows if r[0] < 80}
    if labelled:
        assert all(r["lang"] == ("en" if r["doc_id"] % 2 else "de") for r in named if r["doc_id"] < 60)
    single = corpus_pipeline.drop_near_copies(spark, docs.filter("doc_id < 80"), "")
    assert {r["doc_id"] for r in single.collect()} == set(range(63))
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, single, "").collect()}
    assert [passage in cut[i] for i in (60, 61, 62)] == [True, False, False]
    assert all(cut[r[0]] == r[1] for r in rows if r[0] < 61)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() > 30 and tokens.filter("NOT exact").isEmpty()
    assert {r["doc_id"] for r in tokens.collect()} <= set(range(63))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert os.listdir(tmp_path) == ["documents.parquet"]
