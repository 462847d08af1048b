"""Runnable jobs on the text tables of a data folder: each takes ``(spark, data_dir)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text) as ``<name>.parquet``. Tokenizer
files are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root
from bookflow.llm import (
    byte_bpe,
    decontamination,
    fill_middle,
    hamming_search,
    languages,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    token_counts,
    url_rules,
    whitening,
)

# Listed decisions on hosts and their subdomains.
URL_RULES = (
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
)
# Token count above which a document exceeds the context length.
CONTEXT_TOKENS = 512


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "reason")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from learning."""
    checkpoint_root(spark)
    rows = quality.with_statistics(_table(spark, data_dir, "documents")).withColumn("held_out", _fold(3) == 1).checkpoint()
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    trees = quality.learn_quality(rows.where(~F.col("held_out")).join(labels, "doc_id"))
    return (rows.select("doc_id", "held_out", quality.quality_score(F.col("statistics"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    documents = _table(spark, data_dir, "documents")
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                             token_counts.token_count(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of every document, three times its size at most."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return (mixing.with_repetitions(documents).withColumn("size", mixing.word_count(F.col("text")))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    documents = _table(spark, data_dir, "documents").withColumn("held_out", _fold(5) == 0)
    models = languages.learn_languages(documents.where(~F.col("held_out")))
    return (documents.select("doc_id", "held_out", languages.identify(F.col("text"), models).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=80)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    ids = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text")).alias("ids"))
    return (ids.select("doc_id", "ids", byte_bpe.decode(F.col("ids")).alias("decoded"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest by sign code to every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(vectors, vectors.where("id % 50 = 0"), k=10)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's text holds secrets: counts and spans by kind."""
    checkpoint_root(spark)
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.with_findings(documents, secret_scan.scan_unseen(documents).checkpoint())
    basic = ["assign", "access", "hex"]
    counts = [F.size(secret_scan.of_kinds(F.col("findings"), [kind])).cast("bigint").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(secret_scan.of_kinds(F.col("findings"), basic)), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("findings")).alias("spans"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first four principal components, each scaled to variance one.

    Embeddings are rounded down to 1/256 first; equal ones count once in the fit.
    """
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"))
    return whitening.whitened(vectors, components=4)


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, and the text restored from it, as digests."""
    made = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, ten words or a whole short item."""
    found = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
