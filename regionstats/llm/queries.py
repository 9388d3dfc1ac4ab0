"""Runnable jobs over a folder of tables: each applies one operator to a whole table.

A job takes ``(spark, data_dir)`` and returns one row per document (or per
query and rank for the vector search). The vocabulary file lies in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm import (
    byte_pairs, decontamination, exact_dedup, language_id, language_model, mixing, near_dedup, token_counts, token_files, toxicity, vector_search,
)

VOCABULARY = "byte_bpe_50k.json"
#: A document with more tokens than this doesn't fit one sequence.
TOKEN_LIMIT = 512
#: Weights of the sources in turn, and the size of the mix as a share of all words.
SOURCE_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5
#: Texts with this score or more are called toxic.
TOXIC_FROM = 0.7


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path() -> str:
    """The vocabulary file, which all workers see under the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def remainder(id_col: str, parts: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, ignoring differences in white space."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every text by a word model that has not seen a tenth of the documents."""
    docs = _documents(spark, data_dir)
    model = language_model.train(docs.where(remainder("doc_id", 10) != 0))
    return language_model.score(docs, model).select(
        "doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every text's token ids and of the text decoded from them."""
    path = tokenizer_path()
    encoded = byte_pairs.encode_documents(_documents(spark, data_dir), path)
    return byte_pairs.decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    mix = mixing.mix_sources(_documents(spark, data_dir), SOURCE_WEIGHTS, MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in files of token sequences, as read back from them."""
    written = token_files.write_token_files(_documents(spark, data_dir), tokenizer_path())
    return token_files.read_documents(spark, written).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from three quarters of the labelled documents."""
    docs = _documents(spark, data_dir)
    model = language_id.train(docs.where(remainder("doc_id", 4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model).select("document.doc_id", "lang_pred", "score", "ambiguous")
    return found.withColumn("held_out", remainder("doc_id", 4) == 2)


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is toxic, learned from two thirds of the labels."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs, labels.where(remainder("doc_id", 3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other vectors for every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85% or more."""
    return near_dedup.near_duplicates(_documents(spark, data_dir))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and which items these are from."""
    found = decontamination.benchmark_passages(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = decontamination.covered_words(F.col("spans"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
