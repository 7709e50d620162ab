"""Prepare a corpus of documents for training: filter, deduplicate and pack it in five stages.

``run(spark, tables_dir)`` applies STAGES to ``documents``.  Each stage is written
as Parquet in the session's shared folder and read again by the next one.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.llm.common import held_out
from spendgauge.llm.languages import UNDETERMINED, fit_language_model, identify_languages
from spendgauge.llm.near_duplicates import link_near_duplicates
from spendgauge.llm.packing import pack_documents
from spendgauge.llm.passages import remove_repeated_passages
from spendgauge.llm.quality import fit_quality_model, score_quality
from spendgauge.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language prevails."""
    found = identify_languages(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.4)).select(*docs.columns)


def keep_good_writing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled as bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality_model(docs.select("doc_id", "text").join(labels.where(~held_out()), "doc_id"))
    return score_quality(docs, model).where("score >= 0.3").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and documents without an id."""
    return docs.join(link_near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; characters that a cut splits go with it."""
    kept = remove_repeated_passages(docs, as_text=True)
    return (kept.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and lay it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_writing),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("sequences", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
