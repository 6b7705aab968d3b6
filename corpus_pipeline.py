"""Prepares a corpus for training: language, duplicates, benchmark text, personal data, tokens.

``run`` applies the stages to the table ``documents`` of a folder. Each stage
gets what the one before it kept, as a table written to the shared folder.

Empty tables go through all stages. Documents without a text, or without a
letter in it, have no language and leave in the first stage. Of documents with
equal texts one stays, whatever their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import byte_bpe, decontamination, language, near_duplicates, personal_data
from staylens.llm.tables import read_table
from staylens.session import saved_table


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told, and fills in missing languages.

    Without a single labelled text there is nothing to learn from, and all documents stay as they are.
    """
    dictionaries = language.train_dictionaries(docs)
    if not dictionaries:
        return docs
    found = language.identify_languages(docs, dictionaries)
    return found.where(~F.col("rejected")).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are contaminated with passages of the table ``benchmark``."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    found = personal_data.find_personal_data(docs)
    clean = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.default_ranks())
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("language", identified_language),
    ("near_duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, folder), f"corpus-{name}")
    return docs
