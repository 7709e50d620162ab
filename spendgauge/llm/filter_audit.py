"""Audit how filters interact: what each one removes, in every order of application.

A document's failures form a mask with one bit for each filter.  Documents are
counted by part and mask, at most 2^n cells a part, and everything else follows
from the cells.  The survivors of every subset of filters come from one walk in
Gray-code order: each move switches one filter on or off, and every cell keeps
the number of active filters that it fails, so only cells whose number becomes
or leaves zero change the running survivors.  A step of an order is the
difference of two stored subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.llm.common import reliable

WORD = r"[^\x20\x09-\x0D]+"
#: Output rows made at a time.
ROWS_AT_ONCE = 200_000


def subset_survivors(cells: np.ndarray, filters: int) -> np.ndarray:
    """Survivors of every subset of filters, from cells of shape (parts, 2^filters, measures)."""
    masks = np.arange(1 << filters)
    failures = np.zeros(1 << filters, int)
    running = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = running
    active = 0
    for move in range(1, 1 << filters):
        toggled = move & -move
        fails = masks & toggled > 0
        if active & toggled:
            failures[fails] -= 1
            running = running + cells[:, fails & (failures == 0)].sum(axis=1)
        else:
            running = running - cells[:, fails & (failures == 0)].sum(axis=1)
            failures[fails] += 1
        active ^= toggled
        states[:, active] = running
    return states


def audit_filters(docs: DataFrame, part: Column, filters: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step, with counts of documents.

    ``filters`` maps a letter to the condition under which a document fails;
    NULL counts as passing.  ``measures`` maps a name to a condition whose
    documents are also counted where a step removes them, as ``<name>_lost``.
    With n filters there are n! orders of n steps for each part, so n should
    stay below eight.

    Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter but removed
    earlier), ``unique_fails`` (failing no other filter), the lost measures and
    ``shapley``, what its filter removes summed over all orders.  A NULL part
    is a part of its own, repeated rows count again, and an empty table gives
    no rows.
    """
    names, count = list(filters), len(filters)
    mask = sum((F.when(condition, F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(filters.values())), F.lit(0))
    counted = (docs.select(part.cast("string").alias("part"), mask.alias("mask"), *[c.alias(f"m{i}") for i, c in enumerate(measures.values())])
               .groupBy("part", "mask")
               .agg(F.array(F.count("*"), *[F.count_if(f"m{i}") for i in range(len(measures))]).alias("counts")))
    by_part = counted.groupBy("part").agg(F.collect_list("mask").alias("masks"), F.collect_list("counts").alias("counts"))
    lost = [f"{name}_lost" for name in measures]

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = np.array(list(permutations(range(count))))
        bits = 1 << orders
        after = bits.cumsum(axis=1)
        before, after, used = (after - bits).ravel(), after.ravel(), orders.ravel()
        labels = np.repeat(["".join(names[i] for i in order) for order in orders], count)
        step = np.tile(np.arange(1, count + 1), len(orders))
        at_once = max(1, ROWS_AT_ONCE // len(step))
        for batch in batches:
            for first in range(0, len(batch), at_once):
                rows = batch.iloc[first:first + at_once]
                cells = np.zeros((len(rows), 1 << count, 1 + len(lost)), np.int64)
                for cell, masks, counts in zip(cells, rows["masks"], rows["counts"]):
                    cell[masks] = np.stack(counts)
                states = subset_survivors(cells, count)
                removed = states[:, before] - states[:, after]
                fails = np.stack([cells[:, np.arange(1 << count) >> i & 1 > 0, 0].sum(axis=1) for i in range(count)], axis=1)
                shapley = np.stack([removed[:, used == i, 0].sum(axis=1) for i in range(count)], axis=1)
                yield pd.DataFrame({
                    "part": np.repeat(rows["part"].to_numpy(object), len(step)),
                    "filter_order": np.tile(labels, len(rows)), "step": np.tile(step, len(rows)),
                    "kept": states[:, after, 0].ravel(), "removed": removed[:, :, 0].ravel(),
                    "redundant": (fails[:, used] - removed[:, :, 0]).ravel(),
                    "unique_fails": cells[:, 1 << used, 0].ravel(),
                    **{name: removed[:, :, i + 1].ravel() for i, name in enumerate(lost)},
                    "shapley": shapley[:, used].ravel()})

    counts = ", ".join(f"{name} long" for name in ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"])
    return by_part.mapInPandas(steps, f"part string, filter_order string, step int, {counts}")


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, plus the flags short, repetitive, shouting, symbols and copy.

    A NULL text counts as empty.  A copy is a text that a row with a smaller id
    has too.  The first row of each text is found by a grouping and marked by a
    join on text and id together, so that a text with very many copies is
    spread over all tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    read = docs.select(*others, text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    capitals = F.length("_text") - F.length(F.translate("_text", ascii_uppercase, ""))
    facts = reliable(read.select(
        *others, F.unhex(F.sha2("_text", 256)).alias("_digest"),
        (F.size("_words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words")).alias("repetitive"),
        (100 * capitals > 2 * F.length("_text")).alias("shouting"),
        F.col("_text").rlike("[#$%&*|]").alias("symbols")))
    firsts = facts.groupBy(F.col("_digest").alias("_first_digest")).agg(F.min(id_col).alias("_first"))
    same = (F.col("_digest") == F.col("_first_digest")) & F.col(id_col).eqNullSafe(F.col("_first"))
    return facts.join(firsts, same, "left").withColumn("copy", F.col("_first_digest").isNull()).drop("_digest", "_first_digest", "_first")


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five text filters over all documents, for each source, with the good and toxic ones they cost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    flagged = text_failures(docs).join(labels, "doc_id", "left")
    filters = dict(zip("ABCDE", map(F.col, ["short", "repetitive", "shouting", "symbols", "copy"])))
    return audit_filters(flagged, F.coalesce("source", F.lit("")), filters, {"good": F.col("good"), "toxic": F.col("toxic")})
