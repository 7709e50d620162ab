"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles.  One hash function orders all
shingles, and the smallest values of a set are its sketch.  Documents that share
a retained value meet in that value's inverted list, where the sketch of their
union estimates the similarity.  Families of probably similar documents are then
compared on their full sets, and only confirmed links join documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendgauge.llm.common import in_block_pairs, reliable, runs, start_stage, whole_groups
from spendgauge.llm.components import connected_components

SKETCH = 64
# Inverted lists are built over the smallest 32 values.  Sets as similar as 0.8
# share at least 10 of them but for one case in a thousand million, so the 23
# rarest values of each suffice for any two to meet.
INDEXED, SHARED = 32, 10
# Union sketches of 64 values put sets of similarity 0.8 below 0.5 as rarely.
LEAST_ESTIMATE = 0.5
BLOCK_ROWS, BLOCK_SHINGLES = 2000, 2_000_000
CHUNK_BYTES = 1 << 20
_P = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of each text.

    Words end at ASCII white space, and A-Z count as a-z.  A text with fewer
    words is one shingle; a text without words has none.
    """
    found: list[np.ndarray] = []
    data = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    for first, end in runs([len(d) for d in data], CHUNK_BYTES):
        split = [d.split() for d in data[first:end]]
        words = [w for ws in split for w in ws]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        blob = np.frombuffer(b"".join(words), np.uint8)
        powers = np.full(int(sizes.max(initial=1)), _P, np.uint64)
        powers = np.cumprod(powers, dtype=np.uint64)
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(blob)) - np.repeat(starts, sizes)
        terms = _mix(blob.astype(np.uint64) + np.uint64(1)) * powers[place]
        hashes = _mix(np.add.reduceat(terms, starts) + sizes.astype(np.uint64)) if len(words) else np.zeros(0, np.uint64)
        at = 0
        for ws in split:
            own, at = hashes[at:at + len(ws)], at + len(ws)
            span = min(width, len(own))
            if not span:
                found.append(own)
                continue
            total = np.zeros(len(own) - span + 1, np.uint64)
            for i in range(span):
                total = total * np.uint64(_P) + own[i:len(own) - span + 1 + i]
            found.append(np.unique(_mix(total + np.uint64(span))))
    return found


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_stage()
        # Only the texts at hand become Python objects, not the whole batch.
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, len(whole), 1000)):
            sets = shingle_sets([t if isinstance(t, str) else "" for t in batch["text"].to_pylist()], width)
            keys = [np.array([s.sum(dtype=np.uint64), _mix(s * np.uint64(3)).sum(dtype=np.uint64)]).tobytes()
                    if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n": pa.array([len(s) for s in sets], pa.int64()), "key": pa.array(keys, pa.binary()),
                "indexed": pa.array([s[:INDEXED].view(np.int64) for s in sets], pa.list_(pa.int64())),
                "sketch": pa.array([(s[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary())})
    return sketch


class _Groups:
    """Which of the rows 0..n-1 are joined."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> None:
        if len(others):
            joined = np.unique(self.of[np.append(others, i)])
            self.of[np.isin(self.of, joined)] = joined[0]

    def links(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        other = ids[self.of]
        return ids[ids != other], other[ids != other]


def estimates(sketch: np.ndarray, size: int, sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Similarity to each of ``sketches`` (rows padded to SKETCH) by the sketch of the union."""
    own = sketch[:min(size, SKETCH)]
    place = np.searchsorted(own, sketches)
    held = np.arange(SKETCH) < np.minimum(sizes, SKETCH)[:, None]
    shared = held & (own[np.minimum(place, len(own) - 1)] == sketches)
    seen = shared.cumsum(1)
    rank = place + np.arange(1, SKETCH + 1) + 1 - seen
    union = np.minimum(len(own) + held.sum(1) - seen[:, -1], SKETCH)
    return (shared & (rank <= SKETCH)).sum(1) / union


def _likely_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    start_stage()
    for rows in whole_groups(batches, ["value", "part"]):
        keys = rows[["value", "part"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy()
        sketches = np.frombuffer(b"".join(s.ljust(4 * SKETCH, b"\xff") for s in rows["sketch"]), np.uint32).reshape(-1, SKETCH)
        found = []
        for first, end in zip(starts, np.append(starts[1:], len(rows)), strict=True):
            groups = _Groups(end - first)
            for i in range(end - first - 1):
                rest = np.flatnonzero(groups.of[i + 1:] != groups.of[i]) + i + 1
                if len(rest):
                    likely = estimates(sketches[first + i], sizes[first + i], sketches[first + rest], sizes[first + rest])
                    groups.join(i, rest[likely >= LEAST_ESTIMATE])
            found.append(groups.links(ids[first:end]))
        yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all documents whose full sets reach ``percent`` similarity, directly or in a chain."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    groups = _Groups(len(sets))
    for i, own in enumerate(sets):
        if (groups.of == groups.of[i]).all():
            continue
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        count = high - low
        places = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        both = np.bincount(owners[places], minlength=len(sets))
        linked = 100 * both >= percent * (sizes + len(own) - both)
        groups.join(i, np.flatnonzero(linked & (groups.of != groups.of[i])))
    return groups.links(ids)


def _confirm(width: int, percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start_stage()
        for rows in whole_groups(batches, ["family", "part"]):
            for _, group in rows.groupby(["family", "part"], sort=False):
                a, b = confirmed_links(group["id"].to_numpy(), shingle_sets(list(group["text"]), width), percent)
                yield pd.DataFrame({"a": a, "b": b})
    return confirm


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` (80 or more) Jaccard similarity.

    Returns a row per row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for that document).  Texts that are NULL or hold no word have no shingles
    and no links.  Ids are integers; rows that share an id are taken as one
    document.  Equal sets are compared once, however many documents have them.
    """
    if percent < 80:
        raise ValueError("the sketch sizes are chosen for similarities of 80 percent or more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = reliable(texts.mapInArrow(
        _sketches(width), "id long, n long, key binary, indexed array<long>, sketch binary"))

    first = sketched.where("n > 0").groupBy("key").agg(F.min("id").alias("id"))
    distinct = sketched.join(first, ["key", "id"], "left_semi").dropDuplicates(["id"])
    lists = distinct.select("id", F.least("n", F.lit(INDEXED)).alias("k"), F.explode("indexed").alias("value"))
    frequent = lists.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    # Values met in one document only come first in the order from rare to frequent.
    own = Window.partitionBy("id")
    met = (lists.join(frequent, "value").withColumn("met", F.count("*").over(own))
           .withColumn("rank", F.row_number().over(own.orderBy("documents", "value")) + F.col("k") - F.col("met"))
           .withColumn("least", F.greatest(F.lit(1), F.floor(F.col("k") * SHARED / INDEXED)))
           .where("met >= least and rank <= k - least + 1").select("id", "value", "documents"))
    listed = in_block_pairs(met.join(distinct.select("id", "n", "sketch"), "id"), "id", F.ceil(F.col("documents") / BLOCK_ROWS))
    likely = (listed.select("value", "part", "id", "n", "sketch").repartition("value", "part")
              .sortWithinPartitions("value", "part").mapInPandas(_likely_links, "a long, b long"))

    families = connected_components(likely).select(F.col("node").alias("id"), F.col("component").alias("family"))
    members = families.join(distinct.select("id", "n"), "id")
    weight = members.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS),
                                                      F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    compared = in_block_pairs(members.join(weight, "family"), "id", F.col("blocks")).select("id", "family", "part")
    confirmed = (texts.where("text is not null").join(compared, "id").repartition("family", "part")
                 .sortWithinPartitions("family", "part").mapInPandas(_confirm(width, percent), "a long, b long"))

    joined = connected_components(confirmed)
    of_set = (first.join(joined, first["id"] == joined["node"], "left")
              .select("key", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (sketched.select("id", "n", "key").join(of_set, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among ``documents``, by shingles of four words."""
    return link_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4)
