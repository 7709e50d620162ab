"""Text quality by compression: does a text look more like good or like bad writing?

Two zstandard dictionaries are built from labelled text, one from each class.
A text that compresses better with the good one scores high.  The sizes are
taken piece by piece, because a long text soon serves as its own dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.llm.common import bounded_sample, fit_logistic, held_out, logistic, start_stage

LEVEL = 3
PIECE_BYTES = 512
DICTIONARY_BYTES = 110_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes and the weights that turn size differences into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the plain text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


@lru_cache(2)  # one model's dictionaries
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def size_differences(text: str, good: bytes, bad: bytes) -> tuple[float, float]:
    """(bad - good) / (bad + good) compressed size, of the whole text and of its worst piece."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return 0.0, 0.0
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = np.array([[len(_compressor(d).compress(p)) for p in pieces] for d in (good, bad)], float)
    by_piece = (sizes[1] - sizes[0]) / sizes.sum(0)
    return float((sizes[1].sum() - sizes[0].sum()) / sizes.sum()), float(by_piece.min())


def _differences(good: bytes, bad: bytes):
    @F.pandas_udf("struct<whole:double,worst:double>")
    def measure(column: pd.Series) -> pd.DataFrame:
        start_stage()
        return pd.DataFrame([size_differences(t if isinstance(t, str) else "", good, bad) for t in column],
                            columns=["whole", "worst"])
    return measure


def fit_quality_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", documents_per_label: int = 3000,
                      passage_chars: int = 2000) -> QualityModel:
    """Learn from at most about ``documents_per_label`` documents of each label.

    Half of them give a passage of ``passage_chars`` each to the dictionaries;
    the whole texts of the other half calibrate the score.  Rows without text
    or label teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(label_col).cast("int").alias("label")).where("text != '' and label in (0, 1)")
    totals = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    sample = bounded_sample(rows, "id", "label", documents_per_label)
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    start = F.lit(1) + F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - passage_chars, F.lit(1))).cast("int")
    passages = (sample.where(half == 0).select("id", "label", F.substring("text", start, F.lit(passage_chars)).alias("text"))
                .orderBy("id").collect())
    good, bad = (build_dictionary([r["text"].encode("utf-8", "surrogatepass") for r in passages if r["label"] == label])
                 for label in (1, 0))
    seen = (sample.where(half == 1).select("label", _differences(good, bad)("text").alias("d"))
            .select("label", "d.*").toPandas())
    labels = seen["label"].to_numpy(float)
    share = {label: totals.get(label, 0) / max(1, (labels == label).sum()) for label in (0, 1)}
    weights = np.where(labels == 1, share[1], share[0]) * len(labels) / max(1, sum(totals.values()))
    return QualityModel(good, bad, tuple(fit_logistic(seen[["whole", "worst"]].to_numpy(float), labels, weights)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good, to every row.

    An empty or NULL text has no size difference and gets the score of text
    that resembles both classes equally.  An existing ``score`` is replaced.
    """
    difference = _differences(model.good, model.bad)
    whole, worst, constant = model.weights

    @F.pandas_udf("double")
    def score(found: pd.DataFrame) -> pd.Series:
        return pd.Series(logistic(found["whole"] * whole + found["worst"] * worst + constant))

    return docs.withColumn("score", score(difference(F.col(text_col))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality_model(docs.join(labels.where(~held_out()), "doc_id"))
    scored = score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
