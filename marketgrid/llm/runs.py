"""Named runs of the training-data operators over a folder of tables.

Each takes the session and a folder that holds ``<table>.parquet`` and returns one row per
document or page of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrid.llm import (
    alignment,
    compression,
    decontamination,
    extraction,
    languages,
    packing,
    repeats,
    simhash,
    token_store,
    toxicity,
    url_rules,
    vector_codes,
    whitening,
)
from marketgrid.llm.tables import read_table
from marketgrid.llm.tokens import default_tokenizer
from marketgrid.session import run_folder

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def fold(folds: int, doc_id: str = "doc_id"):
    """The fold a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def held_out():
    """Whether a document belongs to the fold that no toxicity model learns from."""
    return fold(5) == 0


def language_held_out():
    """Whether a document belongs to the fold that no language profile learns from."""
    return F.coalesce(fold(3) == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model from the labelled documents outside the held-out fold."""
    return toxicity.train_on(documents, labels.filter(~held_out()))


def compression_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether the compression bands keep it."""
    return compression.judge_compression(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus has twice."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out fold."""
    documents = read_table(spark, folder, "documents")
    model = toxicity_model(documents, read_table(spark, folder, "labels"))
    return toxicity.judge_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(read_table(spark, folder, "pages"))


def copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    cut = alignment.cut_copied_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_cut_words", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document gives away a test item, and which most."""
    return decontamination.judge_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the stored token ids, read back from the store."""
    path = run_folder(spark, "token-store")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, default_tokenizer())
    return token_store.read_tokens(spark, path, with_ids=False)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the url of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The length bucket and batch of every document."""
    return packing.pack(packing.token_counts(read_table(spark, folder, "documents"), default_tokenizer()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles that never saw the held-out fold."""
    documents = read_table(spark, folder, "documents")
    model = languages.learn_languages(documents.filter(~language_held_out()))
    marked = documents.select("doc_id", language_held_out().alias("held_out"), "text")
    return languages.predict_languages(marked, model, keep=("held_out",)).select("doc_id", "held_out", "lang_pred", "score")


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in four bytes, what that loses, and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding.

    ``deviation`` is null where it needs more than 64 bits; ``exact_deviation`` always holds it.
    """
    turned = whitening.whiten(read_table(spark, folder, "embeddings")).withColumnRenamed("deviation", "exact_deviation")
    return turned.select("vec_id", "component", "n", F.expr("try_cast(exact_deviation AS bigint)").alias("deviation"),
                         "whitened", "explained", "identity_error", "exact_deviation")
