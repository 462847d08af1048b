"""Turns raw documents into token ids for training: run(spark, data_dir) applies all stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their
columns, whatever further ones they have; its output is stored as Parquet and read again by the
next stage. The last stage returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root
from bookflow.llm import byte_bpe, languages, mixing, near_dedup, secret_scan


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters or in a language that the labelled ones do not have.

    Null and empty texts are among those without letters. Where no document has a language label,
    nothing can be judged and all stay.
    """
    models = languages.learn_languages(docs)
    if not models:
        return docs
    return docs.where(languages.identify(F.col("text"), models)["accepted"])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (five-word shingles, 80% alike).

    Of repeated rows one stays; null texts resemble nothing.
    """
    return near_dedup.without_near_duplicates(docs, width=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blanks out secrets in the texts. Null texts stay null."""
    return secret_scan.without_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents as often as its weight asks, three times at most.

    Documents without source are a source of their own.
    """
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text; null has none."""
    return (docs.select("doc_id", "lang", "source", byte_bpe.encode_checked(F.col("text")).alias("found"))
            .select("doc_id", "lang", "source", (F.octet_length("found.ids") / 4).cast("bigint").alias("n_tokens"),
                    "found.ids", F.col("found.exact").alias("round_trip")))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", distinct_documents),
    ("secret scan", without_secrets),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` table.

    A stage's stored output is removed once the next one is complete.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)
    return docs
