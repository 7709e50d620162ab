"""Document fingerprints by consistent weighted sampling.

Every word of a text has a weight.  A sample picks one word such that two texts
pick the same with a probability equal to the generalised Jaccard similarity of
their weights: the sum of the smaller weights over the sum of the larger.  A
fingerprint is SAMPLES such picks, so the share of equal ones estimates the
similarity.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLES = 40


def _uniforms(draw: int) -> tuple[str, str]:
    """Two numbers between 0 and 1 that a word's 64-bit hash determines."""
    mixed = f"xxhash64(word ^ {draw}L)"
    return tuple(f"(({half} + 0.5D) / 4294967296D)" for half in (f"shiftrightunsigned({mixed}, 32)", f"({mixed} & 4294967295L)"))


def _pick(k: int) -> Column:
    """The smallest offer in sample ``k``; its value tells which word made it at which weight level.

    With r and c from Gamma(2, 1) and b uniform, a word of weight w offers
    log(c) - r * (t - b + 1), where t = floor(log(w) / r + b).
    """
    r, c = ("(-ln({} * {}))".format(*_uniforms(3 * k + i)) for i in (0, 1))
    b, _ = _uniforms(3 * k + 2)
    return F.min(F.expr(f"ln({c}) - {r} * (floor(log_weight / {r} + {b}) - {b} + 1)")).alias(f"pick{k}")


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``picks`` (SAMPLES numbers below 65536) of every text.

    ``keys`` tell the rows apart.  Words end at blanks; the weight of a word
    is the logarithm of one more than its count.  A NULL text counts as empty,
    and all empty texts share a fingerprint.  No shuffle is added if the rows
    are partitioned by some of the keys already.
    """
    words = F.explode(F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), "\n\t\r", "   "), " "))
    counted = (texts.select(*keys, words.alias("word")).select(*keys, F.xxhash64("word").alias("word"))
               .groupBy(*keys, "word").agg(F.coalesce(F.log(F.log(F.count("*") + F.lit(1.0))), F.lit(0.0)).alias("log_weight")))
    picked = counted.groupBy(*keys).agg(*[_pick(k) for k in range(SAMPLES)])
    short = [F.pmod(F.hash(f"pick{k}"), F.lit(65536)) for k in range(SAMPLES)]
    return picked.select(*keys, F.array(*short).alias("picks"))


def likeness(a: str, b: str) -> Column:
    """Estimated similarity of two texts: the share of samples in which they agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def as_text(picks: str) -> Column:
    return F.array_join(F.transform(picks, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pair each text with that of the next larger id; the last is followed by the first.

    Ids are cut into ranges at quantiles.  A range also gets the first document
    of the next one (``extra``), so that each range finds its pairs alone.
    Returns ``range``, ``row``, ``extra``, ``id``, ``text`` and ``next_text``.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    found = docs.agg(F.min(id_col).alias("first"), F.percentile_approx(id_col, shares, 100 * parts).alias("cuts")).first()
    cuts = sorted(set(found["cuts"] or []))
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    cut_list = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    # Binary search: how many cuts are not above the id.
    range_ = F.aggregate(F.array(*[F.lit(s) for s in steps]).cast("array<int>"), F.lit(0), lambda at, step: F.when(
        (at + step <= len(cuts)) & (F.get(cut_list, at + step - 1) <= F.col("id")), at + step).otherwise(at))
    copies = F.array(
        F.struct(F.col("range"), F.lit(0).alias("extra")),
        F.when((F.col("range") > 0) & (F.get(cut_list, F.col("range") - 1) == F.col("id")),
               F.struct((F.col("range") - 1).alias("range"), F.lit(1).alias("extra"))),
        F.when(F.col("id") == F.lit(found["first"]), F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("extra"))))
    dealt = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .withColumn("range", range_).select("id", "text", F.explode(F.array_compact(copies)).alias("copy"))
             .select("copy.*", "id", "text"))
    order = Window.partitionBy("range").orderBy("extra", "id", "text")
    return dealt.select("*", F.row_number().over(order).alias("row"), F.lead("text").over(order).alias("next_text"))


def edited_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for every document.

    The edited text has the last quarter of its characters replaced by the
    beginning of the next document.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    quarter = F.floor(F.length("text") / 4).cast("int")
    pairs = with_next_text(docs, "doc_id", "text").select(
        "range", "row", "extra", "id", "text", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - quarter),
                 F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter)).alias("edited"))
    versions = pairs.select("range", "row", "extra", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    order = Window.partitionBy("range").orderBy("row", "version")
    printed = fingerprints(versions, ["range", "row", "extra", "version"]).select(
        "*", F.lead("picks", 1).over(order).alias("edited"), F.lead("picks", 2).over(order).alias("next"))
    results = printed.where("version = 0 and extra = 0").select(
        "range", "row", as_text("picks").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("picks", "edited").alias("near_edited"), likeness("picks", "next").alias("near_next"))
    facts = pairs.where("extra = 0").select("range", "row", F.col("id").alias("doc_id"), "n_chars",
                                            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    return facts.join(results, ["range", "row"]).drop("range", "row")
