"""Pack tokenised documents into training sequences with little padding.

Documents keep their order.  Where each sequence ends is chosen by dynamic
programming over the places where a cut hurts least: document ends cost
nothing, sentence ends little, any other place more, and every padded position
costs one.  The cheapest predecessor of a cut is the minimum over a sliding
window of earlier cuts, kept in a monotone queue, so the work is linear.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendgauge.llm.common import CACHED, free_unused_memory

DOCUMENT_END = 1
SENTENCE_CUT, OTHER_CUT = 4, 16
# Without a sentence end, cuts are considered at this distance.
CUT_STEP = 16
BLOCK_TOKENS = 1 << 19
CACHE_WORDS = 500_000
LEARNED_WORDS = 1 << 12
_BETWEEN = "\x01"
_UNSPLIT = _BETWEEN + "\x1c\x1d\x1e\x1f"  # the last four are blank to str.split, but not to tokenizers


class WordEncoder:
    """Token ids of texts, word by word, with each process remembering the words it met.

    The tokenizer drops white space and never joins words, so the ids of a text
    are those of its words in order.  New words are encoded together, with a
    control character between them whose token shows where each one ends.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.removesuffix("</w>")[-1:] in (".", "!", "?")]
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_sentence[ends] = True
        self.between = self._direct([_BETWEEN])[0]

    def _direct(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(e.ids, "<u4") for e in found])

    def _learn(self, words: list[str]) -> None:
        # What the tokenizer returns takes far more room than the ids, so it gets a bounded number of words at a time.
        for first in range(0, len(words), LEARNED_WORDS):
            part = words[first:first + LEARNED_WORDS]
            ids = self._direct([f" {_BETWEEN} ".join(part[i:i + 64]) + f" {_BETWEEN}" for i in range(0, len(part), 64)])
            stops = 4 * np.flatnonzero(ids == self.between)
            starts = np.append(0, stops[:-1] + 4)
            self.known.update(zip(part, map(ids.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        # The tokenizer ignores case; only in ASCII does Python lower it in the same way.
        split = [None if any(c in text for c in _UNSPLIT) else (text.lower() if text.isascii() else text).split()
                 for text in texts]
        self._learn(list(set().union(*filter(None, split)) - self.known.keys()))
        return [self._direct([text]) if words is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
                for text, words in zip(texts, split, strict=True)]


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


CACHED.append(word_encoder)


def choose_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> list[int]:
    """Ends of all full sequences of a stream that starts at 0 and ends at the last place.

    ``places`` ascend and lie at most ``capacity`` apart.  What follows the
    last returned cut is left over: at most ``capacity`` tokens, free of charge.
    """
    at = [0, *places.tolist()]
    last = len(at) - 1
    # The cheapest way to end a sequence at j costs price[j] - at[j]: what the sequences before it
    # cost, the padding up to at[j] and the cut itself.
    price, origin = [0] * last, [0] * last
    window: deque[int] = deque([0])
    for j, cost in enumerate(costs[:-1].tolist(), 1):
        oldest = at[j] - capacity
        while at[window[0]] < oldest:
            window.popleft()
        origin[j] = window[0]
        price[j] = value = price[window[0]] + capacity + cost
        while window and price[window[-1]] >= value:
            window.pop()
        window.append(j)
    best = min((i for i in range(last) if at[last] - at[i] <= capacity), key=lambda i: price[i] - at[i])
    cuts = []
    while best:
        cuts.append(at[best])
        best = origin[best]
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of documents that end at ``ends`` may be cut, and what each cut costs."""
    cost = np.full(len(ids) + 1, -1)
    cost[CUT_STEP::CUT_STEP] = OTHER_CUT
    cost[1:][ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]] = SENTENCE_CUT
    cost[ends] = 0
    places = np.flatnonzero(cost[1:] >= 0) + 1
    return places, cost[places]


def _pieces(segments: list[tuple], cuts: list[int]) -> list[tuple]:
    """(sequence, offset, document, start, ids, document's tokens) of every piece between cuts."""
    found, position, sequence, begin = [], 0, 0, 0
    for doc_id, start, ids, size in segments:
        done = 0
        while done < len(ids):
            if sequence < len(cuts) and position == cuts[sequence]:
                sequence, begin = sequence + 1, position
            room = (cuts[sequence] if sequence < len(cuts) else position + len(ids)) - position
            part = ids[done:done + room]
            found.append((sequence, position - begin, doc_id, start + done, part, size))
            done, position = done + len(part), position + len(part)
    return found


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048) -> DataFrame:
    """Tokenise documents and lay them into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` definition with word ends.
    Every document is followed by the token 1; a NULL or empty text is that
    token alone.  Returns a row per piece: the id column, ``start`` (tokens of
    its document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Each partition is packed where it is read, in its own order, with nothing
    shuffled.  Its last tokens fill sequences whose lengths are powers of two,
    which need no padding.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_unused_memory()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread keeps memory
        encoder = word_encoder(definition.value)
        base, used = TaskContext.get().partitionId() << 33, 0
        segments: list[tuple] = []
        schema = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            found = [(doc, start, len(ids), ids.tobytes(), size, base + used + sequence, offset)
                     for sequence, offset, doc, start, ids, size in pieces]
            columns = zip(*found, strict=True) if found else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        def flush() -> pa.RecordBatch:
            nonlocal segments, used
            ids = np.concatenate([s[2] for s in segments])
            ends = np.cumsum([len(s[2]) for s in segments])
            cuts = choose_cuts(*cut_places(ids, ends, encoder.ends_sentence), capacity)
            pieces = _pieces(segments, cuts)
            done = rows([p for p in pieces if p[0] < len(cuts)])
            segments = [(doc, start, part, size) for sequence, _, doc, start, part, size in pieces if sequence == len(cuts)]
            used += len(cuts)
            return done

        waiting = 0
        for batch in batches:
            schema = pa.schema([(id_col, batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()),
                                ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            # Only the texts at hand become Python objects, not the whole batch.
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [t if isinstance(t, str) else "" for t in part["text"].to_pylist()]
                for doc_id, ids in zip(part["id"].to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(DOCUMENT_END)).astype("<u4")
                    segments.append((doc_id, 0, ids, len(ids)))
                    waiting += len(ids)
                    if waiting >= BLOCK_TOKENS:
                        yield flush()
                        waiting = sum(len(s[2]) for s in segments)
        if segments:
            yield flush()
            left, cuts = sum(len(s[2]) for s in segments), [0]
            while cuts[-1] < left:
                cuts.append(cuts[-1] + min(capacity, 1 << (left - cuts[-1]).bit_length() - 1))
            yield rows(_pieces(segments, cuts[1:]))

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of ``documents`` lies, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
