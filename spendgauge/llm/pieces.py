"""SentencePiece encoding and decoding in numpy, many words at a time.

Texts are cut where no piece can lie, and the ids of the words between are
remembered by a hash.  New words advance together, the longest first, one character per step.  For every
possible last piece the hash of the substring is looked up among the sorted piece
keys, and the best one leaves a backpointer.  For unigram models the best piece
is the one with the highest total score.  Pair-merging (BPE) models have one
right segmentation, and it is the one in which every two neighbours are what
merging would make of their text; such pairs count as 0 and all others are barred.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from spendgauge.llm.common import CACHED, code_points, letter_table, runs

SPACE = "▁"
WORD_BITS = 20
CACHE_IDS = 1 << 23
BATCH_CELLS = 1 << 20
FILTER_BITS = 22
#: Texts are split into words for about so many characters at a time.
TEXT_CHARS = 1 << 20
UNIGRAM, NORMAL, BYTE = 1, 1, 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """Pieces of a SentencePiece model file and the words this process has encoded."""

    def __init__(self, definition: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(definition)
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts as they are can be used")
        self.unigram = model.trainer_spec.model_type == UNIGRAM
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.pieces = [p.piece for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = np.array([p.score for p in model.pieces] + [min(p.score for p in model.pieces) - 10.0])
        self.piece_scores = {piece: float(self.scores[i]) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.unknown = len(self.pieces)
        keys = np.array([self._hash(code_points(p)) for p in self.ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(self.ids.values()))[order]
        # Most substrings are no piece; their keys are told apart here before the search.
        self.possible = np.zeros(1 << FILTER_BITS, bool)
        self.possible[keys >> np.uint64(64 - FILTER_BITS)] = True
        self.line_ends_apart = not any("\n" in p for p in self.ids)
        # Letters count 1 and punctuation marks 2, unless some piece holds both side by side.
        self.kinds = letter_table().astype(np.uint8)
        self.kinds[[ord(c) for c in string.punctuation]] = 2
        if any(self._meets_mark(code_points(p)).any() for p in self.ids):
            self.kinds[:] = 0
        self.pairs: dict[int, bool] = {}
        self._forget_words()

    def _forget_words(self) -> None:
        """Empty the table of words: hash, and where the ids of each begin and how many they are."""
        self.word_hashes = np.zeros(1 << WORD_BITS, np.uint64)
        self.word_begins, self.word_counts = np.zeros((2, 1 << WORD_BITS), np.int64)
        self.word_ids, self.used = np.zeros(1 << 16, "<i4"), 0

    def _meets_mark(self, points: np.ndarray) -> np.ndarray:
        """Where a letter and a punctuation mark meet, for every character but the first."""
        kinds = self.kinds[points]
        return (kinds[1:] | kinds[:-1]) == 3

    @staticmethod
    def _longer(key: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Keys of substrings that begin one character (``points``) earlier than those of ``key``."""
        key = (key + points + np.uint64(1)) * _STEP
        return key ^ (key >> np.uint64(32))

    def _hash(self, points: np.ndarray) -> int:
        key = np.zeros(1, np.uint64)
        for point in points[::-1].astype(np.uint64):
            key = self._longer(key, point)
        return int(key[0])

    def _found(self, key: np.ndarray) -> np.ndarray:
        """The piece of each key, -1 if there is none."""
        piece = np.full(len(key), -1)
        rows = np.flatnonzero(self.possible[key >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
        piece[rows] = np.where(self.keys[place] == key[rows], self.key_ids[place], -1)
        return piece

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours until none are left."""
        parts = list(text)
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                score = self.piece_scores.get(parts[i] + parts[i + 1], -np.inf)
                if score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging keeps each pair of pieces apart and whole; ``before`` is -1 at the start of a word."""
        pair, inverse = np.unique((before + 1) * (self.unknown + 1) + piece, return_inverse=True)
        keys = pair.tolist()
        known = list(map(self.pairs.get, keys))
        for i in [i for i, fits in enumerate(known) if fits is None]:
            first, second = keys[i] // (self.unknown + 1) - 1, keys[i] % (self.unknown + 1)
            texts = [self.pieces[p] for p in (first, second) if 0 <= p < self.unknown]
            known[i] = self.pairs[keys[i]] = self._merged("".join(texts)) == texts if self.unknown not in (first, second) else (
                all(self._merged(t) == [t] for t in texts))
        return np.array(known, bool)[inverse]

    def _segment(self, points: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last piece and its length for every beginning (rows) of words (columns, the longest first)."""
        length, count = points.shape
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        last, size = np.full((length + 1, count), -1), np.zeros((length + 1, count), int)
        for end in range(1, length + 1):
            count = int(np.searchsorted(-lengths, -end, side="right"))
            key, found = np.zeros(count, np.uint64), []
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                key = self._longer(key, points[start, :count])
                found.append(self._found(key))
            found[0][found[0] < 0] = self.unknown
            for width in range(len(found), 0, -1):
                start, piece = end - width, found[width - 1]
                open_ = (piece >= 0) & (best[start, :count] > -np.inf)
                # Merging allows one last piece only, so a row that has it is done.
                rows = np.flatnonzero(open_ if self.unigram else open_ & (last[end, :count] < 0))
                if self.unigram:
                    value = best[start, rows] + self.scores[piece[rows]]
                else:
                    value = np.where(self._fits(last[start, rows], piece[rows]), 0.0, -np.inf) if len(rows) else best[0, rows]
                better = value > best[end, rows]
                rows = rows[better]
                best[end, rows], last[end, rows], size[end, rows] = value[better], piece[rows], width
        return last, size

    def _learn(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of a text; returns where the ids of each begin and how many they are."""
        begins, counts = np.zeros((2, len(starts)), np.int64)
        order, first = np.argsort(-lengths, kind="stable"), 0
        while first < len(order):
            length = int(lengths[order[first]])
            part = order[first:first + max(1, BATCH_CELLS // (length + 1))]
            first += len(part)
            step, size = np.arange(length)[:, None], lengths[part]
            letters = np.where(step < size, points[np.minimum(starts[part] + step, len(points) - 1)], 0).astype(np.uint64)
            flat, counts[part] = self._word_ids(letters, size)
            begins[part] = self.used + np.cumsum(counts[part]) - counts[part]
            if self.used + len(flat) > len(self.word_ids):
                self.word_ids = np.append(self.word_ids, np.zeros(self.used + len(flat), "<i4"))
            self.word_ids[self.used:self.used + len(flat)] = flat
            self.used += len(flat)
        return begins, counts

    def _word_ids(self, points: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words (columns, the longest first) one after another, and how many each has."""
        last, size = self._segment(points, lengths)
        # Pieces are found from the end of each word, so they fill its row from the right.
        length, count = points.shape
        ids, place, end = np.full((count, length), -1), np.full(count, length), lengths.copy()
        rows = np.arange(count)
        while len(rows):
            place[rows] -= 1
            piece = last[end[rows], rows]
            # A character without a piece is kept as a number above all ids.
            ids[rows, place[rows]] = np.where(piece == self.unknown, self.unknown + points[end[rows] - 1, rows].astype(int), piece)
            end[rows] -= size[end[rows], rows]
            rows = rows[end[rows] > 0]
        flat, counts = ids[ids >= 0], length - place
        odd = flat >= self.unknown
        if odd.any():
            data = [chr(c).encode("utf-8", "replace") for c in (flat[odd] - self.unknown).tolist()]
            room = np.ones(len(flat), int)
            room[odd] = [len(d) for d in data]
            counts = np.add.reduceat(room, np.cumsum(counts) - counts)
            flat = np.repeat(flat, room)
            flat[np.repeat(odd, room)] = [self.bytes[b] for b in b"".join(data)]
        return flat, counts

    def _word_starts(self, points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Places that no piece reaches across: before each run of spaces, around line ends, between letters and marks."""
        start = np.zeros(len(points), bool)
        start[text_starts] = True
        space = points == ord(SPACE)
        start[1:] |= (space[1:] & ~space[:-1]) | self._meets_mark(points)
        if self.line_ends_apart:
            line_end = points == ord("\n")
            start |= line_end
            start[1:] |= line_end[:-1]
        return np.flatnonzero(start)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for first, end in runs([len(t) for t in texts], TEXT_CHARS):
            found += self._encode([self.prefix + t.replace(" ", SPACE) if t else "" for t in texts[first:end]])
        return found

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.used > CACHE_IDS:
            self._forget_words()
        points = code_points("".join(texts))
        ends = np.cumsum([len(t) for t in texts])
        if not len(points):
            return [np.zeros(0, "<i4") for _ in texts]
        text_starts = np.append(0, ends[:-1])
        starts = self._word_starts(points, text_starts[text_starts < ends])
        lengths = np.diff(np.append(starts, len(points)))
        letters = (np.arange(len(points)) - np.repeat(starts, lengths)).astype(np.uint64) << np.uint64(21) | points
        letters = (letters + np.uint64(1)) * _STEP
        letters ^= letters >> np.uint64(32)
        letters *= np.uint64(0xBF58476D1CE4E5B9)
        letters ^= letters >> np.uint64(29)
        words = np.add.reduceat(letters, starts)
        place = words >> np.uint64(64 - WORD_BITS)
        begins, counts = self.word_begins[place], self.word_counts[place]
        new = np.flatnonzero((self.word_hashes[place] != words) | (counts == 0))
        if len(new):
            _, one, same = np.unique(words[new], return_index=True, return_inverse=True)
            learnt = self._learn(points, starts[new[one]], lengths[new[one]])
            begins[new], counts[new] = learnt[0][same], learnt[1][same]
            # Of words with the same place in the table, one stays.
            kept = new[one]
            self.word_hashes[place[kept]], self.word_begins[place[kept]], self.word_counts[place[kept]] = (
                words[kept], begins[kept], counts[kept])
        before = np.append(0, np.cumsum(counts))
        ids = self.word_ids[np.arange(before[-1]) + np.repeat(begins - before[:-1], counts)]
        return np.split(ids, before[np.searchsorted(starts, ends[:-1])])

    def decode(self, ids: np.ndarray) -> str:
        data = b"".join(map(self._piece_bytes.__getitem__, ids.tolist()))
        text = data.decode("utf-8", "replace").replace(SPACE, " ")
        return text[len(self.prefix):] if self.prefix and text.startswith(" ") else text

    @property
    def _piece_bytes(self) -> list[bytes]:
        if not hasattr(self, "_as_bytes"):
            values = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.encode() for p, i in self.ids.items()}
            self._as_bytes = [values.get(i, b"") for i in range(self.unknown)]
        return self._as_bytes


@lru_cache(1)
def piece_model(definition: bytes) -> PieceModel:
    return PieceModel(definition)


CACHED.append(piece_model)


def encode_pieces(text: Column, definition: bytes) -> Column:
    """Piece ids of a text, as little-endian 32-bit numbers; NULL stays NULL and empty text has none."""
    def encode(column: pd.Series) -> pd.Series:
        texts = [t if isinstance(t, str) else "" for t in column]
        found = [ids.tobytes() for ids in piece_model(definition).encode(texts)]
        return pd.Series([f if isinstance(t, str) else None for f, t in zip(found, column, strict=True)], dtype=object)
    encode.__annotations__ = {"column": pd.Series, "return": pd.Series}
    return F.pandas_udf(encode, "binary")(text)


def decode_pieces(ids: Column, definition: bytes) -> Column:
    """The text of piece ids as ``encode_pieces`` makes them."""
    def decode(column: pd.Series) -> pd.Series:
        model = piece_model(definition)
        return pd.Series([model.decode(np.frombuffer(x, "<i4")) if isinstance(x, bytes) else None for x in column], dtype=object)
    decode.__annotations__ = {"column": pd.Series, "return": pd.Series}
    return F.pandas_udf(decode, "string")(ids)


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Number and checksum of every document's pieces, and whether they decode to the same text."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = docs.withColumn("ids", encode_pieces(F.col("text"), definition))
    return encoded.withColumn("decoded", decode_pieces(F.col("ids"), definition)).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))
