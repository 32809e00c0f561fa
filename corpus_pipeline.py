"""Prepares a text corpus for training: keeps texts in a known language, drops toxic ones and
near-duplicates, mixes the sources to target weights and encodes the result.

``run(spark, folder)`` applies the stages to the folder's ``documents``. Each stage takes the
documents that the one before kept, and its result is saved before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm import byte_bpe, language_id, queries, simhash, toxicity
from stockrecon.sources.stages import save_scratch
from stockrecon.sources.tables import table_path


#: Texts that a Python worker gets at a time. Workers keep several copies of a batch, so the
#: usual ten thousand whole texts take a good part of an executor's memory.
BATCH_TEXTS = 1000


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set(BATCH_SETTING, BATCH_TEXTS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labelled texts of. Other languages, letter
    junk, NULL texts and texts without letters go; texts too short to tell stay."""
    _small_batches(spark)
    learn = docs.where(~queries.held_out())
    filters = language_id.fit_language_filters(learn)
    least = language_id.least_scores(learn, filters)
    return docs.where(language_id.in_known_language(F.col("text"), filters, least))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, by the labels in ``sf_dir``."""
    _small_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    learn = docs.select("doc_id", "text").where(~queries.held_out())
    model = toxicity.fit_toxicity(learn, labels)
    return docs.where(toxicity.score_toxicity(F.col("text"), model) < 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _small_batches(spark)
    return simhash.keep_one_of_each_group(docs, shingle_words=4, distance=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the training mix; one used in several epochs is
    repeated."""
    return queries.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    _small_batches(spark)
    tokens = byte_bpe.round_trip(F.col("text"), queries.rank_file())
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"), tokens.alias("t"))
    return encoded.select("doc_id", "t.ids", F.size("t.ids").cast("long").alias("n_tokens"),
                          (F.col("t.decoded") == F.col("bytes")).alias("restored"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("encode", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``. The session's batch size is as before afterwards."""
    before = spark.conf.get(BATCH_SETTING)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    try:
        for name, stage in STAGES:
            docs = save_scratch(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
