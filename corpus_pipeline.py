"""Prepares a text corpus for training: from raw documents to token ids in target proportions.

Each stage takes the documents its predecessor kept and returns them with the same columns;
the last one returns token ids.  ``run`` writes every stage's result before the next begins,
so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.bpe import decode_ids, encode_texts
from tieout.llm.language_id import UNDETERMINED, identify_languages
from tieout.llm.minhash import group_documents
from tieout.llm.mixing import mix_sources
from tieout.llm.staging import staged
from tieout.llm.substrings import remove_repeated_passages


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are in some language, and name it where ``lang`` is null.

    Null texts and texts without a letter go.  A corpus without any labelled document keeps its null languages.
    """
    found = identify_languages(docs).filter(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Copies count from a similarity of 0.8 on.  What is missed here loses its shared passages
    in every copy later on, while one document of each group found stays whole.
    """
    return docs.join(group_documents(docs, least=0.8).filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that a document with a smaller id has too; documents of which nothing is left go.

    The first copy of a passage stays, so that no text leaves the corpus altogether.
    """
    cut = remove_repeated_passages(docs, first_stays=True).filter("n_removed < n_words OR n_words = 0")
    changed = F.col("n_removed") > 0
    return cut.withColumns(
        {"n_chars": F.when(changed, F.char_length("kept_text").cast("bigint")).otherwise(F.col("n_chars")), "text": F.col("kept_text")}
    ).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its target; a document taken twice becomes two rows."""
    passes = mix_sources(docs).filter("passes > 0").select("doc_id", "passes")
    return docs.join(passes, "doc_id").withColumn("_pass", F.explode(F.sequence(F.lit(1), "passes"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; ``exact`` tells whether they decode to its text."""
    decoded = decode_ids(encode_texts(docs))
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language identification", identify),
    ("near-duplicate documents", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``; an empty table gives no rows."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
