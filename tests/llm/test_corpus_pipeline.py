"""The corpus pipeline: what each stage keeps, drops and changes."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
# Columns that callers may have and that the stages use as names for their own values.
OWN = ("target", "source_size", "repetitions", "findings", "digest", "id", "row", "_digest")


@pytest.fixture()
def docs(spark):
    return spark.read.parquet(f"{FOLDER}/documents.parquet")


def test_tokens_decode_and_earlier_outputs_are_removed(spark, docs):
    rows = corpus_pipeline.run(spark, FOLDER)
    folder = os.path.dirname(os.path.dirname(rows.inputFiles()[0].removeprefix("file:")))
    assert os.listdir(folder) == ["4"]
    rows = rows.collect()
    assert len(rows) > 50 and all(r.round_trip and len(r.ids) == 4 * r.n_tokens for r in rows)


def test_stages_keep_values_of_columns_with_their_own_names(spark, docs):
    docs = docs.select("*", *[F.col("doc_id").cast("string").alias(c) for c in OWN])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, FOLDER)
        assert kept.columns == docs.columns
        docs = kept
    rows = docs.collect()
    assert len(rows) > 50 and all(r[c] == str(r.doc_id) for r in rows for c in OWN)


def test_documents_without_any_language_label_stay(spark, docs):
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, FOLDER).count() == docs.count()


def test_stages_drop_and_blank_what_they_are_for(spark):
    # Made-up documents; the secret is invented.
    english = "the people of the town went to the river and sang there all night with their friends "
    other = "then the children of the other town came over the hill with password="
    rows = [(1, english + "one", "en", "a"), (2, english + "two", "en", "a"), (3, other + "abcdef123", "en", "a"),
            (4, "жители города пошли к реке и пели там всю ночь напролёт", None, "a"), (5, None, "en", None), (6, "", None, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("bigint"))
    known = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in known.collect()) == [1, 2, 3]
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()) == [1, 3, 4, 5, 6]
    clean = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, docs, "").collect()}
    assert clean[3].text == other.removesuffix("password=") + "[secret]" and clean[3].n_chars == len(clean[3].text)
    assert all(clean[r[0]].text == r[1] for r in rows if r[0] != 3)


def test_stages_accept_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), FOLDER).collect() == []
