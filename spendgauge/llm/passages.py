"""Remove passages that documents repeat from earlier documents.

Every 50-byte string that also starts in a document with a smaller id is found
with a sparse suffix array.  Only some suffixes are sorted: those that start at
anchors, positions chosen by the text around them so that equal strings have
equal anchors.  Sampled splitters deal the suffixes out by their leading bytes,
each bucket sorts its own by multikey quicksort, and the common prefixes of
neighbours tell which strings are equal.  Documents that equal an earlier one
are gone whole, so nothing of them is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.llm.common import reliable, runs, start_stage, whole_groups

LENGTH = 50
# Each string of LENGTH bytes holds the whole LEAD bytes of an anchor.
LEAD = 16
REACH = LENGTH - LEAD
CHUNK_BYTES = 1 << 25
# Documents are searched for common anchors by 40 bits of each hash; a chance match only means a suffix more to sort.
UNSENT_BITS = np.uint64(24)
OUTSIDE = 0xFF  # occurs in no UTF-8 text
SAMPLED_DOCUMENTS = 2000


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - width + done], values[width - done:]) if done < width else values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, the hash of the LEAD bytes at each, and the smallest hash of every string.

    A position is an anchor if its hash is the smallest in some string of
    LENGTH bytes, so any two equal strings hold an anchor at the same place.
    """
    count = len(data) - LEAD + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    padded = data + bytes(8)
    words = np.empty(len(data), np.uint64)
    for shift in range(8):
        part = words[shift::8]
        part[:] = np.frombuffer(padded, "<u8", len(part), shift)
    hashes = _mix(_mix(words[:count]) ^ words[8:8 + count])
    least = _slide(hashes, REACH + 1, np.minimum)
    around = np.zeros(len(least) + 2 * REACH, np.uint64)
    around[REACH:REACH + len(least)] = least
    at = np.flatnonzero(_slide(around, REACH + 1, np.maximum) == hashes)
    return at, hashes[at], least


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Order of fixed-length byte strings (rows), by multikey quicksort.

    Rows are sorted by their first eight bytes; only rows that tie go on to the
    next eight.
    """
    width = -(-keys.shape[1] // 8) * 8
    columns = np.zeros((len(keys), width), np.uint8)
    columns[:, :keys.shape[1]] = keys
    columns = columns.view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    tied, run = order.copy(), np.zeros(len(keys), np.int64)
    for column in columns.T:
        rows = order[tied]
        inner = np.lexsort((column[rows], run))
        rows = rows[inner]
        order[tied] = rows
        values = column[rows]
        new = np.append(True, (values[1:] != values[:-1]) | (run[1:] != run[:-1]))
        run = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        tied, run = tied[~alone], run[~alone]
        if not len(tied):
            break
    return order


def _depth_classes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order, and how many leading bytes each row shares with the one before it."""
    order = multikey_order(keys)
    lines = keys[order]
    differs = lines[1:] != lines[:-1]
    common = np.where(differs.any(1), differs.argmax(1), keys.shape[1])
    return order, np.append(0, common)


def repeated_around(context: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far strings that an earlier document holds reach around each anchor.

    ``context`` has the REACH bytes before each anchor and the LENGTH bytes from
    it on.  Returns the first and last number of bytes before the anchor at
    which such a string starts; first is over last where there is none.
    """
    ahead, ahead_common = _depth_classes(context[:, REACH:])
    behind, behind_common = _depth_classes(context[:, REACH - 1::-1])
    room_ahead = (context[:, REACH:] != OUTSIDE).sum(1)
    room_behind = (context[:, :REACH] != OUTSIDE).sum(1)
    nearest, farthest = np.full(len(doc), REACH + 1), np.full(len(doc), -1)
    ahead_class, behind_class = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
    for before in range(REACH + 1):
        ahead_class[ahead] = np.cumsum(ahead_common < LENGTH - before)
        behind_class[behind] = np.cumsum(behind_common < before) if before else 0
        whole = np.flatnonzero((room_behind >= before) & (room_ahead >= LENGTH - before))
        if not len(whole):
            continue
        string = ahead_class[whole] * (len(doc) + 1) + behind_class[whole]
        order = np.argsort(string, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(string[order]) != 0))
        earliest = np.minimum.reduceat(doc[whole[order]], starts)
        sizes = np.diff(np.append(starts, len(order)))
        hit = whole[order][np.repeat(earliest, sizes) < doc[whole[order]]]
        nearest[hit] = np.minimum(nearest[hit], before)
        farthest[hit] = before
    return nearest, farthest


def _documents(ids: pd.Series, texts: pd.Series) -> Iterator[tuple[np.ndarray, list[bytes], slice]]:
    """Ids and texts of a batch, a bounded number of bytes at a time."""
    data = [t if isinstance(t, bytes) else t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    for first, end in runs([len(d) for d in data], CHUNK_BYTES):
        yield ids.to_numpy()[first:end], data[first:end], slice(first, end)


def _anchor_hashes(id_col: str, text_col: str):
    """Distinct anchors of each document."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start_stage()
        for batch in batches:
            for ids, data, _ in _documents(batch[id_col], batch[text_col]):
                found = [np.unique(anchors(d)[1] >> UNSENT_BITS) for d in data]
                yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64), "id": np.repeat(ids, [len(f) for f in found])})
    return emit


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def later_copies(texts: DataFrame) -> DataFrame:
    """``id``, ``digest`` and ``end`` (bytes) of texts that equal the text of a smaller id and can hold a repeated string."""
    digests = texts.where(F.length("text") >= LENGTH).select(
        "id", _digest(F.col("text")).alias("digest"), F.length("text").cast("long").alias("end"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return reliable(digests.join(first, "digest").where("id > first").select("id", "digest", "end"))


def _surroundings(data: bytes, at: np.ndarray, hashes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """What each anchor stands for: REACH bytes before and LENGTH bytes from it.

    Bytes are OUTSIDE where the text has none or where every string with them
    has a smaller hash, and so another anchor.
    """
    if not len(at):
        return np.zeros((0, REACH + LENGTH), np.uint8)
    view = np.lib.stride_tricks.sliding_window_view
    padded = np.full(REACH + len(data) + LENGTH, OUTSIDE, np.uint8)
    padded[REACH:REACH + len(data)] = np.frombuffer(data, np.uint8)
    around = np.zeros(len(least) + 2 * REACH + 1, np.uint64)
    around[REACH:REACH + len(least)] = least
    own = view(around, REACH + 1)[at] == hashes[:, None]
    first, last = own.argmax(1), REACH - own[:, ::-1].argmax(1)
    column = np.arange(REACH + LENGTH)
    inside = (column >= first[:, None]) & (column < last[:, None] + LENGTH)
    return np.where(inside, view(padded, REACH + LENGTH)[at], np.uint8(OUTSIDE))


def _shared_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by anchor, those whose neighbour has the same anchor in another document."""
    anchor, owner, waiting = None, None, False
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch["anchor"].to_numpy(), batch["id"].to_numpy()
        same = (keys[1:] == keys[:-1]) & (ids[1:] != ids[:-1])
        joined = anchor is not None and keys[0] == anchor and ids[0] != owner
        if waiting and joined:
            yield pd.DataFrame({"anchor": [anchor], "id": [owner]})
        shared = np.append(joined, same) | np.append(same, False)
        yield batch[shared]
        anchor, owner, waiting = keys[-1], ids[-1], not shared[-1]


def _leading(context: np.ndarray) -> np.ndarray:
    """First eight bytes of each suffix as a number that sorts like them."""
    return np.ascontiguousarray(context[:, REACH:REACH + 8]).view(">u8").ravel().astype(np.uint64)


def _merged(ids: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Spans of each document, joined where they touch."""
    if not len(ids):
        return pd.DataFrame({"id": ids, "begin": begin, "end": end})
    order = np.lexsort((begin, ids))
    ids, begin, end = ids[order], begin[order], end[order]
    new = np.append(True, ids[1:] != ids[:-1])
    # Ends so far within a document: shift documents apart, then take the running maximum.
    shift = np.cumsum(new) * (int(end.max(initial=0)) + 2)
    reached = np.maximum.accumulate(end + shift)
    new |= np.append(True, begin[1:] + shift[1:] > reached[:-1])
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(ids)) - 1
    return pd.DataFrame({"id": ids[starts], "begin": begin[starts], "end": (reached - shift)[last]})


def _suffixes(splitters: np.ndarray, id_col: str, text_col: str):
    """Surroundings of the anchors that several documents share, with the bucket of each suffix.

    Where documents that are read together have equal surroundings, the first
    stands for all: whatever the others repeat, they repeat from it, so they
    are finished here and pass on as spans.
    """
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start_stage()
        for batch in batches:
            batch = batch[batch["_anchors"].notna()]
            for ids, data, rows in _documents(batch[id_col].astype("int64"), batch[text_col]):
                places, contexts = [], []
                for text, shared in zip(data, batch["_anchors"].iloc[rows], strict=True):
                    at, hashes, least = anchors(text)
                    wanted = np.isin(hashes >> UNSENT_BITS, np.asarray(shared, np.int64).view(np.uint64))
                    places.append(at[wanted])
                    contexts.append(_surroundings(text, at[wanted], hashes[wanted], least))
                doc = np.repeat(ids, [len(p) for p in places])
                place, context = np.concatenate(places), np.concatenate(contexts)
                if not len(doc):
                    continue
                words = np.zeros((len(doc), -(-context.shape[1] // 8) * 8), np.uint8)
                words[:, :context.shape[1]] = context
                mixed = np.zeros(len(doc), np.uint64)
                for column in words.view(np.uint64).T:
                    mixed = _mix(mixed ^ column) + np.uint64(1)
                _, same = np.unique(mixed, return_inverse=True)
                earliest = np.full(same.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(earliest, same, doc)
                later = doc > earliest[same]
                before = (context[later, :REACH] != OUTSIDE).sum(1)
                after = (context[later, REACH:] != OUTSIDE).sum(1)
                done = _merged(doc[later], place[later] - before, place[later] + after)
                yield done.assign(bucket=done["id"] % (len(splitters) + 1), context=None)
                # Similar suffixes next to each other take less room on their way.
                leading = _leading(context)
                first = np.flatnonzero(~later)
                first = first[np.argsort(leading[first], kind="stable")]
                yield pd.DataFrame({"id": doc[first], "begin": place[first], "end": 0,
                                    "bucket": np.searchsorted(splitters, leading[first], side="right"),
                                    "context": [c.tobytes() for c in context[first]]})
    return emit


def _repeated_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of each document that an earlier document holds, from whole runs of equal leading bytes."""
    start_stage()
    for rows in whole_groups(batches, ["leading"]):
        open_ = rows["context"].notna()
        yield rows.loc[~open_, ["id", "begin", "end"]]
        if open_.any():
            rows = rows[open_]
            context = np.frombuffer(b"".join(rows["context"]), np.uint8).reshape(len(rows), -1)
            doc, place = rows["id"].to_numpy(), rows["begin"].to_numpy()
            nearest, farthest = repeated_around(context, doc)
            hit = farthest >= 0
            yield _merged(doc[hit], (place - farthest)[hit], (place - nearest)[hit] + LENGTH)


def sample_splitters(texts: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes that deal suffixes into ``buckets`` ranges, from about SAMPLED_DOCUMENTS texts."""
    share = int(min(1.0, SAMPLED_DOCUMENTS / max(1, texts.count())) * 1_000_000)

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, data, _ in _documents(batch["id"], batch["text"]):
                for text in data:
                    at, hashes, least = anchors(text)
                    leading = _leading(_surroundings(text, at[::20], hashes[::20], least))
                    yield pd.DataFrame({"leading": leading.view(np.int64)})

    sample = texts.where(F.pmod(F.xxhash64("id", F.lit("split")), F.lit(1_000_000)) < share)
    leading = np.sort(sample.mapInPandas(lead, "leading long").toPandas()["leading"].to_numpy(np.int64).view(np.uint64))
    return np.unique(leading[np.linspace(0, len(leading) - 1, buckets + 1)[1:-1].astype(int)]) if len(leading) else leading


def _cut(text: pd.Series, spans: pd.Series, as_text: bool = False) -> pd.DataFrame:
    rows = []
    for data, found in zip(text, spans, strict=True):
        data = data if isinstance(data, bytes) else b""
        if found is None or not len(found):
            rows.append((len(data), 0, 0, data))
            continue
        pairs = np.array([(s["begin"], s["end"]) for s in found], np.int64)
        joined = _merged(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
        begin, end = joined["begin"].tolist(), joined["end"].tolist()
        kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True))
        rows.append((len(data), len(data) - len(kept), len(begin), kept))
    found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
    return found.assign(kept=[kept.decode("utf-8", "ignore") for kept in found["kept"]]) if as_text else found


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, NULL as empty; strings never cross
    documents and are judged on the texts as given.  Ids are integers; rows that
    share an id are taken as one document and never repeat each other.  Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (separate cuts) and ``kept`` (the
    remaining bytes) to every row and replaces columns of these names.  With
    ``as_text``, ``kept`` is a string, without the characters that a cut splits.
    """
    spark = docs.sparkSession
    rest = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "_anchors", "_spans", "_copies")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    splitters = sample_splitters(texts, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    copies = later_copies(texts)
    copied = copies.groupBy(F.col("id").alias("_id")).agg(F.collect_set("digest").alias("_copies"))
    fresh = (rest.join(copied, rest[id_col] == copied["_id"], "left")
             .where(F.col("_copies").isNull() | ~F.array_contains("_copies", _digest(F.col(text_col)))).drop("_id", "_copies"))
    shared = (fresh.mapInPandas(_anchor_hashes(id_col, text_col), "anchor long, id long").repartition("anchor")
              .sortWithinPartitions("anchor", "id").mapInPandas(_shared_anchors, "anchor long, id long"))
    anchored = shared.groupBy(F.col("id").alias("_id")).agg(F.collect_list("anchor").alias("_anchors"))
    # All joins take the documents in the same form, so that Spark moves their texts once.
    suffixes = rest.join(anchored, rest[id_col] == anchored["_id"], "left").drop("_id").mapInPandas(
        _suffixes(splitters, id_col, text_col), "id long, begin long, end long, bucket int, context binary")
    leading = F.substring("context", REACH + 1, 8)
    spans = (suffixes.repartition("bucket").withColumn("leading", F.coalesce(F.hex(leading), F.lit(""))).sortWithinPartitions("leading")
             .mapInPandas(_repeated_spans, "id long, begin long, end long")
             .unionByName(copies.select("id", F.lit(0).cast("long").alias("begin"), "end"))
             .groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("begin", "end")).alias("_spans")))

    def cut_spans(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        return _cut(text, found, as_text)

    cut_spans.__annotations__ = {"text": pd.Series, "found": pd.Series, "return": pd.DataFrame}
    cut = F.pandas_udf(cut_spans, f"struct<n_bytes:long,n_removed:long,n_spans:long,kept:{'string' if as_text else 'binary'}>")
    return (rest.join(spans, rest[id_col] == spans["_id"], "left")
            .withColumn("_cut", cut(F.col(text_col).cast("binary"), F.col("_spans")))
            .select(*[rest[f"`{c}`"] for c in rest.columns], "_cut.*"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without passages of earlier ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return (remove_repeated_passages(docs)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
