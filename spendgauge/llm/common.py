"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgauge.session import checkpoint_root


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def bounded_sample(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class at most, chosen by a hash of their id.

    Only the class counts reach the driver.  Used to bound what a model is
    fitted on; scoring always covers every row.
    """
    counts = rows.where(F.col(class_col).isNotNull()).groupBy(class_col).count().collect()
    keep = F.lit(False)
    for row in counts:
        share = int(min(1.0, per_class / row["count"]) * 1_000_000)
        keep = keep | ((F.col(class_col) == F.lit(row[class_col]))
                       & (F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < share))
    return rows.where(keep)


def runs(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to ``limit`` at most; a larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


@cache
def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def reliable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (the constant last), fitted by Newton steps.

    Label 1 and 0 each get one made-up observation at the mean, so a sample
    that lacks a label still gives finite weights and scores inside (0, 1).
    """
    middle = features.mean(0) if len(features) else np.zeros(features.shape[1])
    x = np.vstack([features, middle, middle])
    x = np.hstack([x, np.ones((len(x), 1))])
    y, w = np.append(labels, [0, 1]), np.append(weights, [1, 1])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = logistic(x @ beta)
        gradient = x.T @ (w * (y - p)) - ridge * beta
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))


#: Functions whose caches outlive a task, because the next task of the same stage needs them again.
CACHED: list = []


def start_stage() -> None:
    """Free what earlier stages left behind in this Python worker.

    A worker outlives its tasks, so without this the next stage runs next to
    the remembered words and the unused memory of the one before.
    """
    for function in CACHED:
        function.cache_clear()
    free_unused_memory()


def free_unused_memory() -> None:
    """Return to the system what Arrow and the C library keep of freed memory, which can be more than is in use."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``keys`` so that no group is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and (held[0][keys].iloc[0] != batch[keys].iloc[-1]).any():
            first = int((batch[keys] != held[0][keys].iloc[0]).any(axis=1).to_numpy().argmax())
            yield pd.concat([*held, batch.iloc[:first]], ignore_index=True)
            held, batch = [], batch.iloc[first:]
        if not held:
            last = int((batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy().argmax())
            if last:
                yield batch.iloc[:last].reset_index(drop=True)
            batch = batch.iloc[last:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def in_block_pairs(rows: DataFrame, id_col: str, blocks: Column) -> DataFrame:
    """Copy rows so that any two of a group meet in some ``part`` of bounded size.

    A group is dealt into ``blocks`` blocks by id, and there is a part for
    every pair of blocks.  Groups of one block stay as they are.
    """
    block = F.pmod(F.xxhash64(id_col, F.lit("block")), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (rows.withColumn("_blocks", blocks.cast("long")).withColumn("_block", block).withColumn("_other", other)
            .where((F.col("_blocks") == 1) | (F.col("_block") != F.col("_other")))
            .withColumn("part", F.least("_block", "_other") * F.col("_blocks") + F.greatest("_block", "_other"))
            .drop("_blocks", "_block", "_other"))
