"""Turn a table of documents into encoded training text, stage by stage.

Each stage applies one operator to all that its predecessor kept and returns
the columns of the documents; the last returns their token ids. Stages are
written and read again in between, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm import byte_pairs, exact_dedup, language_id, mixing, near_dedup, queries
from regionstats.sources.store import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled documents teach."""
    return language_id.in_known_language(docs, language_id.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates, texts that share at least 80 percent of their shingles."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with a checksum of the text decoded from them."""
    return byte_pairs.encode_and_decode(docs.select("doc_id", "text"), queries.tokenizer_path()).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("source_mix", weighted_sources),
    ("byte_pairs", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
