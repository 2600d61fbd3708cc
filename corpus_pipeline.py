"""From raw documents to training batches, in five stages.

Each stage takes the documents its predecessor kept and stores its result. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrid.llm import alignment, decontamination, packing, simhash, toxicity
from marketgrid.llm.runs import toxicity_model
from marketgrid.llm.tables import read_table, stored
from marketgrid.llm.tokens import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score_texts("text", model) < 0.5)


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; n_chars follows the text."""
    cut = alignment.cut_copied_lines(docs)
    n_chars = F.when(F.col("n_cut_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that give away no test item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The bucket, batch and place of each document."""
    return packing.pack(packing.token_counts(docs, default_tokenizer()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_copied_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each result stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
