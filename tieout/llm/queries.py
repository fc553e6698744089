"""Queries that apply each operator to its whole table, with production parameters.

``folder`` holds the tables ``documents``, ``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import bpe, byte_tokens, collocations, cover_tree, hnsw, language_id, minhash, mixing, spellings, substrings, suffix_arrays, toxicity
from tieout.llm.staging import bucket_of
from tieout.llm.vectors import is_finite


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return hnsw.link_vectors(_table(spark, folder, "embeddings"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return minhash.group_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest integer inner product for one in a hundred of them."""
    whole = _table(spark, folder, "embeddings").filter(is_finite(F.col("embedding")))
    scaled = whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("embedding"))
    return cover_tree.search_top_k(scaled, scaled.filter("vec_id % 100 = 0"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    held_out = bucket_of("doc_id", 5) == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _table(spark, folder, "labels"), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix to target weights takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word passages that occur more than once."""
    return substrings.passage_digests(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out from learning."""
    held_out = bucket_of("doc_id", 4) == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs, learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return bpe.decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that an earlier one has."""
    return suffix_arrays.string_digests(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words occur together most above chance."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def rank_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and bytes, by a rank file's vocabulary."""
    encoded = byte_tokens.encode_texts(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return byte_tokens.token_digests(byte_tokens.decode_ids(encoded))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with its usual spelling and the root its spellings lead to."""
    return spellings.group_spellings(_table(spark, folder, "documents"))
