"""Language identification as a mixture of languages per document.

Letter trigrams of labelled documents give each language a likelihood for
every word.  Expectation-maximisation then finds the proportions in which the
languages make up a document, and a penalised likelihood decides how many
languages it really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.llm.common import bounded_sample, code_points, held_out, letter_table, runs, start_stage

UNDETERMINED = "und"
BUCKETS = 1 << 16
CHUNK_CHARS = 1 << 18
# A word unlike everything a language was seen to write keeps this relative
# likelihood, so that one odd word cannot decide a document.
FLOOR = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every trigram bucket, one row per language."""

    languages: tuple[str, ...]
    log_probs: np.ndarray


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of every letter, first letter of every word, document of every word."""
    lowered = [text.lower() for text in texts]
    points = code_points("\n".join(lowered) + "\n")
    letters = letter_table()[points]
    at = np.flatnonzero(letters)
    if not len(at):
        return at, at, at
    spaced = np.concatenate([[0], np.where(letters, points, 0), [0]]).astype(np.uint32)
    mixed = (spaced[at] * np.uint32(0x9E3779B1) + spaced[at + 1] * np.uint32(0x85EBCA77)
             + spaced[at + 2] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    buckets = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    return buckets, first, np.searchsorted(ends, at[first], side="right")


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", documents_per_language: int = 2000) -> LanguageModel:
    """Count trigrams over at most about ``documents_per_language`` documents of each language.

    Rows without text or language teach nothing.  What reaches the driver is
    bounded by languages x trigram buckets.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sample = bounded_sample(rows, "id", "lang", documents_per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start_stage()
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                texts = list(group["text"])
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for start, end in runs([len(t) for t in texts], CHUNK_CHARS):
                    total += np.bincount(_words(texts[start:end])[0], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = (sample.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((len(languages), BUCKETS), 0.5)
    for i, lang in enumerate(languages):
        of = counts[counts["lang"] == lang]
        table[i, of["bucket"].to_numpy(int)] += of["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def _proportions(likely: np.ndarray, starts: np.ndarray, doc: np.ndarray, allowed: np.ndarray,
                 rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for all documents at once.

    ``likely`` holds a row per language and a column per word, ``allowed`` the
    languages each document may use.  Returns proportions and log likelihoods.
    """
    sizes = np.diff(np.append(starts, likely.shape[1]))
    share = (allowed / allowed.sum(0)).astype(np.float32)
    for _ in range(rounds):
        joint = likely * share[:, doc]
        total = joint.sum(0)
        joint /= total
        share = np.add.reduceat(joint, starts, axis=1) / sizes
    total = (likely * share[:, doc]).sum(0)
    return share, np.add.reduceat(np.log(total), starts)


def mixtures(texts: list[str], model: LanguageModel, penalty: float = 2.0) -> np.ndarray:
    """Proportion of each language in each text; a row of zeros where there are no letters.

    A further language counts only if it raises the log likelihood by more
    than ``penalty`` times the logarithm of the number of words.
    """
    found = np.zeros((len(texts), len(model.languages)))
    buckets, first, doc_of_word = _words(texts)
    if not len(first) or not model.languages:
        return found
    likely = np.stack([np.add.reduceat(row[buckets], first) for row in model.log_probs])
    likely = np.maximum(np.exp(likely - likely.max(0)), FLOOR)
    docs, starts, doc = np.unique(doc_of_word, return_index=True, return_inverse=True)
    count, price = len(model.languages), penalty * np.log1p(np.diff(np.append(starts, len(doc))))
    alone = np.add.reduceat(np.log(likely), starts, axis=1)
    best, score = np.eye(count)[:, alone.argmax(0)], alone.max(0)
    if count > 1:
        share, full = _proportions(likely, starts, doc, np.ones((count, len(docs))))
        # No set of languages explains a text better than all of them do.
        open_ = np.flatnonzero(full - price > score)
        rank = np.argsort(np.argsort(-share[:, open_], axis=0), axis=0)
        words = np.isin(doc, open_)
        for size in range(2, count + 1) if len(open_) else ():
            of = np.searchsorted(open_, doc[words])
            at = np.flatnonzero(np.diff(of, prepend=-1))
            part, value = _proportions(likely[:, words], at, of, (rank < size).astype(float))
            value = value - price[open_] * (size - 1)
            better = value > score[open_]
            best[:, open_[better]], score[open_[better]] = part[:, better], value[better]
    found[docs] = best.T
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and the mixture (``languages``, ``shares``) to every row.

    ``lang_pred`` is the language with the largest share (the first by name on
    a tie) and ``score`` that share.  Texts that are NULL or hold no letter get
    ``und``, 0 and empty lists, and so does every text if the model knows no language.  Other columns pass through; existing columns
    of the new names are replaced.
    """
    added = "lang_pred string, score double, languages array<string>, shares array<double>"
    names = [part.split()[0] for part in added.split(", ")]
    kept = docs.drop(*[n for n in names if n != text_col])

    @F.pandas_udf(f"struct<{added.replace(' ', ':').replace(',:', ',')}>")
    def predict(column: pd.Series) -> pd.DataFrame:
        start_stage()
        texts = [text if isinstance(text, str) else "" for text in column]
        rows = []
        for start, end in runs([len(t) for t in texts], CHUNK_CHARS):
            for shares in mixtures(texts[start:end], model):
                order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                rows.append((model.languages[order[0]] if order else UNDETERMINED,
                             float(min(1.0, shares[order[0]])) if order else 0.0,
                             [model.languages[i] for i in order], [float(shares[i]) for i in order]))
        return pd.DataFrame(rows, columns=names)

    return kept.withColumn("_found", predict(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in kept.columns], "_found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
