"""Toxicity scores that see through disguised spelling.

Writers hide abuse as ``1d10t``, ``i d i o t`` or ``idiooooot``.  Such spans are
read as a noisy channel: a digit or sign may stand for a letter it resembles, a
repeated letter may be surplus, and a gap may or may not end a word (``id iot``,
``i-diot``).  A Viterbi search finds the reading that a character model of
ordinary words likes best.  The restored words are scored, and so is the span as
it stands, since ``mp3`` is no disguise.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.llm.common import (bounded_sample, code_points, fit_logistic, held_out, letter_table, logistic, reliable, runs,
                                   start_stage)

# Letters that digits and signs commonly stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTED, SURPLUS, JOINED = -0.5, -0.5, -0.5
PREFIXES = (3, 4, 5, 6)
CACHE_WORDS = 500_000
# Characters counted at a time, and the share of all trigrams below which one is left out of the character model.
PIECE_CHARS = 1_000_000
RAREST_TRIGRAM = 1 / 4_000_000
# Value that a chi-squared variable of one degree of freedom exceeds once in 100,000 times.
CHANCE = 19.5

_EDGES = ".,;:?!\"'()[]{}<>*#%&|~`^=+-_/\\«»¿¡"
_SIGNS_AT_END = re.compile(r"([$@])\1+$|^([$@])\2+")
_SIGN = re.compile(r"[0-9@$!|+]")
_LETTER = re.compile(r"[^\W\d_]")
_GAP = re.compile(r"[.\-_*]")
_DOUBTFUL = re.compile(r"([^\W\d_])\1|\w[.\-_*]+\w|^[0-9@$!|+]{2,}$")
_SPACED = re.compile(r"(?<!\w)\w(?:[ .\-_*]\w){2,}(?!\w)")


class CharacterModel:
    """Log probability of a character after the two before it; a space ends a word."""

    def __init__(self, trigrams: dict[str, int]):
        pairs = Counter()
        for gram, n in trigrams.items():
            pairs[gram[:2]] += n
        self.known = {gram: math.log((n + 0.05) / (pairs[gram[:2]] + 5)) for gram, n in trigrams.items()}
        self.unseen = {pair: math.log(0.05 / (n + 5)) for pair, n in pairs.items()}

    def __call__(self, before: str, char: str) -> float:
        return self.known.get(before + char) or self.unseen.get(before, -7.0)


def restore(span: str, model: CharacterModel) -> str:
    """The most likely plain reading of a disguised span, in lower case.

    Spans of any length are read in one pass; states keep the last two letters
    and a link to the reading before them, so the work grows with the length.
    """
    states: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
    last = ""
    for char in span:
        if char in " .-_*":
            options = [("", JOINED), (" ", 0.0)]
        else:
            options = [(c, SUBSTITUTED) for c in LOOKALIKES.get(char, "")] or [(char, 0.0)]
            if char == last:
                options.append(("", SURPLUS))
            last = char
        reached: dict[str, tuple[float, tuple | None]] = {}
        for before, (score, path) in states.items():
            for letter, cost in options:
                after = before if not letter or letter == before[1] == " " else before[1] + letter
                value = score + cost + (model(before, letter) if letter else 0.0)
                if after not in reached or value > reached[after][0]:
                    reached[after] = (value, (path, letter) if letter else path)
        states = reached
    path = max(states.items(), key=lambda state: state[1][0] + model(state[0], " "))[1][1]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def trimmed(chunk: str) -> str:
    """A piece of text without the punctuation around it."""
    return _SIGNS_AT_END.sub("", chunk.strip(_EDGES)).strip(_EDGES)


def plain_words(chunk: str, model: CharacterModel) -> list[str]:
    """The words a piece of text between blanks may stand for: itself, and what a disguise hides."""
    core = trimmed(chunk)
    if _DOUBTFUL.search(core) or (_SIGN.search(core) and _LETTER.search(core)):
        return list(dict.fromkeys([core, *restore(core, model).split()]))
    return [core] if core else []


_ALIKE = str.maketrans({sign: letters[0] for sign, letters in LOOKALIKES.items()} | {"l": "i"})
_REPEATED = re.compile(r"(.)\1+", re.DOTALL)


def outline(word: str) -> str:
    """What all readings of a piece without gaps share: one sign for letters that look alike, and no repeats."""
    return _REPEATED.sub(r"\1", word.translate(_ALIKE))


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


class WordScores(dict):
    """Weight of the most telling feature of a piece of text, remembered per process."""

    def __init__(self, weights: dict[str, float], model: CharacterModel):
        super().__init__()
        self.weights, self.model = weights, model
        self.beginnings = {f[:n] for f in weights for n in range(1, len(f.rstrip("*")))}
        self.fragments: dict[str, str] = {}
        self.openings = Openings(model)
        self.outlines = {outline(f) for f in [*weights, *self.beginnings] if not f.endswith("*")}
        self.starting_outlines = {outline(f[:-1]) for f in weights if f.endswith("*")}
        self.lengths = sorted({len(f) for f in self.starting_outlines})

    def can_tell(self, core: str) -> bool:
        """False if no reading of a piece has, or begins, a telling word; this spares most words the search."""
        if _GAP.search(core):
            return True
        shape = outline(core)
        if shape in self.outlines:
            return True
        for length in self.lengths:
            if shape[:length] in self.starting_outlines:
                return True
        return False

    def __missing__(self, chunk: str) -> float:
        if not self.can_tell(trimmed(chunk)):
            self[chunk] = 0.0
            return 0.0
        words = plain_words(chunk, self.model)
        value = max((self.weights.get(f, 0.0) for w in words for f in word_features(w)), default=0.0)
        self[chunk] = value
        for word in words:
            if word in self.beginnings:
                self.fragments[chunk] = word
        return value

    def trim(self) -> None:
        """Forget everything once too much is remembered; not while a text is being read."""
        if len(self) + len(self.openings) >= CACHE_WORDS:
            self.clear()
            self.fragments.clear()
            self.openings.clear()

    def tells(self, word: str, known: int) -> bool:
        """Whether more than the first ``known`` letters of a word are telling."""
        return len(word) > known and (word in self.weights or known < PREFIXES[-1] and word[:PREFIXES[-1]] + "*" in self.weights)

    def split_words(self, chunks: list[str]) -> set[str]:
        """Telling words that are split over neighbouring pieces and read better as one word."""
        found = set()
        fragments, openings, beginnings = self.fragments, self.openings, self.beginnings
        for i, (chunk, after) in enumerate(zip(chunks, chunks[1:], strict=False)):
            if chunk not in fragments:
                continue
            word, parts = fragments[chunk], 1
            # What the first parts tell alone is no sign of a split word.
            while word in beginnings and (following := openings[after]):
                joined, parts = word + following, parts + 1
                if self.tells(joined, len(word)):
                    pieces = [fragments[chunk], *(openings[c] for c in chunks[i + 1:i + parts])]
                    if joined in restore(" ".join(pieces), self.model).split():
                        found.add(joined)
                if i + parts >= len(chunks):
                    break
                word, after = joined, chunks[i + parts]
        return found


class Openings(dict):
    """How each piece of text would continue a word begun before it, remembered per process."""

    def __init__(self, model: CharacterModel):
        super().__init__()
        self.model = model

    def __missing__(self, chunk: str) -> str:
        core = trimmed(chunk)
        if _SIGN.search(core) and _LETTER.search(core):
            core = (restore(core, self.model).split() or [""])[0]
        self[chunk] = core
        return core


@dataclass(frozen=True)
class ToxicityModel:
    trigrams: dict[str, int]
    weights: dict[str, float]
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0)

    def scorer(self) -> WordScores:
        return WordScores(self.weights, CharacterModel(self.trigrams))


def evidence(text: str, scores: WordScores) -> tuple[float, float]:
    """Weights of the two most telling different words of a text, disguised or not."""
    lowered = text.lower()
    chunks = lowered.split()
    scores.trim()
    found = sorted(map(scores.__getitem__, set(chunks)))[-2:]
    found += [scores[w] for w in scores.split_words(chunks)]
    for span in _SPACED.finditer(lowered):
        found += [scores[w] for w in restore(span[0], scores.model).split()]
    found = [0.0, 0.0, *sorted(found)]
    return found[-1], found[-2]


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, set[str]]]:
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"], strict=True):
            yield label, set(text.lower().split())


def count_trigrams(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """How often each trigram occurs in the words of all texts; two spaces stand before a word, one after it.

    Every text counts.  Trigrams seen once, or less often than one in
    ``1 / RAREST_TRIGRAM``, are left out, which bounds the result at any input size.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start_stage()
        for batch in batches:
            texts = [t.lower() for t in batch["text"]]
            for first, end in runs([len(t) for t in texts], PIECE_CHARS):
                codes = code_points(" ".join(["", *texts[first:end], ""]))
                codes = np.where(letter_table()[codes], codes, ord(" ")).astype(np.int64)
                before, char = codes[:-1], codes[1:]
                inside = (before != ord(" ")) | (char != ord(" "))
                earlier = np.where(before == ord(" "), ord(" "), np.append(ord(" "), codes[:-2]))
                grams, n = np.unique((earlier << 42 | before << 21 | char)[inside], return_counts=True)
                yield pd.DataFrame({"gram": grams, "n": n})

    counted = reliable(docs.select(F.col(text_col).alias("text")).where("text is not null")
                       .mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    least = max(2.0, (counted.agg(F.sum("n")).first()[0] or 0) * RAREST_TRIGRAM)
    found = counted.where(F.col("n") >= least).toPandas()
    letters = [found["gram"].to_numpy(np.int64) >> shift & 0x1FFFFF for shift in (42, 21, 0)]
    return {"".join(map(chr, gram)): int(n) for *gram, n in zip(*letters, found["n"], strict=True)}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", documents_per_label: int = 4000) -> ToxicityModel:
    """Learn the character model from all of ``docs``, and toxic words from those that ``labels`` marks.

    At most about ``documents_per_label`` documents of each label are read
    for the words: half of them for the weights, half for the calibration.
    A word or beginning is telling if it is at least e times as frequent in
    toxic documents and a likelihood-ratio test gives chance one in 100,000.  Documents without text,
    label or id teach no words; one labelled twice counts as toxic if either says so.
    """
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    totals = {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    # One row per id, and a bounded share of them: small enough for every task at any input size.
    chosen = F.broadcast(bounded_sample(marked, "id", "label", documents_per_label))
    sample = reliable(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(chosen, "id"))
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    learning = sample.where(half == 0).select("label", "text")
    trigrams = count_trigrams(docs, text_col)

    def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter(), Counter()
        read = lru_cache(CACHE_WORDS)(partial(plain_words, model=CharacterModel(trigrams)))
        for label, chunks in _texts(batches):
            counts[label].update({f for c in chunks for w in read(c) for f in word_features(w)})
        for label in (0, 1):
            yield pd.DataFrame({"feature": list(counts[label]), "label": label, "n": list(counts[label].values())})

    seen = (learning.mapInPandas(count_features, "feature string, label int, n long").groupBy("feature")
            .agg(F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic"), F.sum(F.expr("if(label = 0, n, 0)")).alias("clean")))
    documents = {row["label"]: row["count"] for row in learning.groupBy("label").count().collect()}
    toxic, clean = documents.get(1, 0), documents.get(0, 0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    share = (toxic + 0.5) / (toxic + clean + 1)
    surprise = sum((F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / ((F.col("toxic") + F.col("clean")) * expected))).otherwise(0.0)
                    for c, expected in (("toxic", share), ("clean", 1 - share))), F.lit(0.0))
    telling = (seen.withColumn("weight", weight)
               .where((F.col("weight") > 1) & (2 * surprise > CHANCE)).toPandas())
    model = ToxicityModel(trigrams, dict(zip(telling["feature"], telling["weight"], strict=True)))

    measured = (sample.where(half == 1).select("label", _evidence(model)("text").alias("e"))
                .select("label", "e.*").toPandas())
    labels = measured["label"].to_numpy(float)
    share = {label: totals.get(label, 0) / max(1, (labels == label).sum()) for label in (0, 1)}
    weights = np.where(labels == 1, share[1], share[0]) * len(labels) / max(1, sum(totals.values()))
    calibration = fit_logistic(measured[["first", "second"]].to_numpy(float), labels, weights)
    return ToxicityModel(trigrams, model.weights, tuple(map(float, calibration)))


_SCORERS: dict[int, WordScores] = {}


def _evidence(model: ToxicityModel):
    key = hash((len(model.trigrams), tuple(sorted(model.weights.items()))))

    @F.pandas_udf("struct<first:double,second:double>")
    def measure(column: pd.Series) -> pd.DataFrame:
        if key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[key] = model.scorer()
        return pd.DataFrame([evidence(t if isinstance(t, str) else "", _SCORERS[key]) for t in column],
                            columns=["first", "second"])
    return measure


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row.

    Empty and NULL texts hold no evidence and get the score of harmless text.
    An existing ``score`` is replaced.
    """
    first, second, constant = model.calibration

    @F.pandas_udf("double")
    def score(found: pd.DataFrame) -> pd.Series:
        return pd.Series(logistic(found["first"] * first + found["second"] * second + constant))

    return docs.withColumn("score", score(_evidence(model)(F.col(text_col))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.where(~held_out()), labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
