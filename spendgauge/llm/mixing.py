"""Mix documents so that groups of them reach given numbers of words.

Entropy balancing: of all rates at which documents could be repeated, take those
that meet the targets and stay closest to one copy of every word, measured by
entropy.  These rates are exponentially tilted: the odds of a document's rate
against the limit on copies are those of a single copy times exp(t), where t adds
up one number for each group that the document belongs to.  The numbers solve a
convex dual problem, whose Newton steps need only sums over groups.  Rates are
then rounded to whole copies.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendgauge.llm.common import reliable
from spendgauge.operators.ordering import number_rows

#: Newton steps between two tests of the remaining gap, and the most there can be.
STEPS, MOST_STEPS = 6, 120
#: Largest gap to a target that counts as met, as a share of the words at hand.
GAP = 1e-6
#: Documents that are rounded together, on average.
TOGETHER = 200
#: Keys that a group is dealt over where rates are looked up.
SALTS = 32


def _rate(limit: float) -> Column:
    return F.lit(limit) / (1 + (limit - 1) * F.exp(-F.col("tilt")))


def balance(cells: DataFrame, groups: list[str], limit: float) -> DataFrame:
    """``cells`` plus the ``rate`` at which each is repeated and, as ``<group>_words``, the words at hand for each value.

    A cell has ``words``, its value in every column of ``groups`` and, as
    ``<group>_target``, the words that all cells with this value should have
    together; NULL sets no target.  Groups take turns.  The values of one group
    share no cells, so its Newton step is a division for each value, and the
    windows over one group follow each other without a shuffle.
    """
    state = cells.withColumn("tilt", F.lit(0.0))
    for group in groups:
        state = state.withColumn(f"{group}_words", F.sum("words").over(Window.partitionBy(group)))
    gaps = [F.max(F.abs(F.col(f"{g}_target") - F.col(f"{g}_now")) / F.greatest(F.col(f"{g}_words"), F.lit(1))) for g in groups]
    for _ in range(MOST_STEPS // STEPS):
        for _ in range(STEPS):
            for group in groups:
                alike = Window.partitionBy(group)
                rate = _rate(limit)
                state = state.withColumn("_now", F.sum(F.col("words") * rate).over(alike)).withColumn(
                    "_slope", F.sum(F.col("words") * rate * (1 - rate / limit)).over(alike))
                step = (F.col(f"{group}_target") - F.col("_now")) / F.when(F.col("_slope") > 0, F.col("_slope"))
                # A longer step could jump over the bend of the curve and back for ever.
                step = F.coalesce(F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step)), F.lit(0.0))
                state = state.withColumn("tilt", F.col("tilt") + step).drop("_now", "_slope")
        state = reliable(state)
        met = state
        for group in groups:
            met = met.withColumn(f"{group}_now", F.sum(F.col("words") * _rate(limit)).over(Window.partitionBy(group)))
        if max((gap or 0.0 for gap in met.agg(*gaps).first()), default=0.0) <= GAP:
            break
    return state.withColumn("rate", F.round(_rate(limit), 9)).drop("tilt")


def whole_copies(sizes: str, rate: str) -> Column:
    """Copies of each document of a list of sizes, the largest first: the rate rounded up or down.

    Each choice brings the words taken so far closest to the words due, so
    smaller documents make up for what larger ones took too much or too little.
    """
    start = F.struct(F.lit(0.0).alias("due"), F.lit(0).cast("long").alias("taken"), F.array().cast("array<int>").alias("copies"))

    def choose(so_far: Column, size: Column) -> Column:
        due = so_far["due"] + size * F.col(rate)
        least = F.floor(rate)
        copies = least + F.when(due - so_far["taken"] - size * least > size / 2, 1).otherwise(0)
        return F.struct(due.alias("due"), (so_far["taken"] + size * copies).alias("taken"),
                        F.concat(so_far["copies"], F.array(copies.cast("int"))).alias("copies"))

    return F.aggregate(sizes, start, choose)["copies"]


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame], id_col: str, size_col: str, limit: int = 3) -> DataFrame:
    """How often to repeat each document.

    Returns ``id_col``, ``size_col``, ``rate``, ``copies`` and, for each group
    column, its value, ``<group>_words`` at hand and ``<group>_target``.

    ``targets`` maps a column of ``docs`` to a table of its values and their
    ``target`` in words, for example one for sources and one for languages.  A
    value without a target is not steered by that column; NULL is a value.  No
    document gets more than ``limit`` copies, so a target above ``limit`` times
    the words at hand is met as far as possible.  NULL or zero sizes count as
    zero and get the rate of their group, rounded down.  Repeated rows are
    documents of their own.  An empty table gives no rows.  Equal input gives
    equal copies.  ``docs`` is read more than once.
    """
    groups = list(targets)
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("_id"), size.alias("_size"), *groups)
    cells = sized.groupBy(*groups).agg(F.sum("_size").alias("words"), F.count("*").alias("_docs"))
    for group, table in targets.items():
        wanted = table.select(F.col(group).alias("_value"), F.col("target").cast("double").alias(f"{group}_target"))
        cells = cells.join(wanted, F.col(group).eqNullSafe(F.col("_value")), "left").drop("_value")
    facts = ["rate", *[f"{g}_{fact}" for g in groups for fact in ("words", "target")]]
    rates = balance(cells, groups, limit).select(
        *[F.col(g).alias(f"_{g}") for g in groups], *facts, F.ceil(F.col("_docs") / TOGETHER).alias("_bins"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    order = F.xxhash64("_id")
    same = F.pmod(order, F.lit(SALTS)) == F.col("_salt")
    for group in groups:
        same &= F.col(group).eqNullSafe(F.col(f"_{group}"))
    dealt = sized.join(rates, same).withColumn("_bin", F.pmod(F.xxhash64("_id", F.lit("bin")), F.col("_bins")))
    entry = F.struct((-F.col("_size")).alias("less"), order.alias("order"), F.col("_id").alias("id"))
    bins = (dealt.groupBy(*groups, *facts, "_bin").agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
            .withColumn("_sizes", F.transform("_entries", lambda e: -e["less"])))
    copied = bins.select(*groups, *facts, F.explode(F.arrays_zip("_entries", whole_copies("_sizes", "rate").alias("copies"))).alias("_e"))
    return copied.select(F.col("_e._entries.id").alias(id_col), (-F.col("_e._entries.less")).alias(size_col), *groups, *facts,
                         F.col("_e.copies").alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix`` says.  Ids must be distinct."""
    copies = mix.where("copies > 0").select(id_col, F.array_repeat(F.lit(0), F.col("copies")).alias("_copies"))
    return docs.join(copies, id_col).withColumn("_copies", F.explode("_copies")).drop("_copies")


def share_out(groups: DataFrame, limit: float) -> DataFrame:
    """Add ``target``: all words of ``groups`` shared by ``weight``, at most ``limit`` times a group's ``words``.

    What a group cannot take is shared by weight among the others.
    """
    level, total = 0.0, None
    while True:
        full = F.col("weight") * F.lit(level) > F.col("words") * F.lit(limit)
        row = groups.agg(F.sum("words").alias("all"), F.sum(F.when(full, F.col("words") * F.lit(limit))).alias("full"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        total = row["all"] or 0
        above = (total - (row["full"] or 0)) / row["open"] if row["open"] else level
        if above <= level:
            return groups.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("words") * F.lit(limit)).cast("double"))
        level = above


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that sources, in order of their names, weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = reliable(docs.select("doc_id", "source", words.alias("size")))
    sources = number_rows(sized.groupBy("source").agg(F.sum("size").alias("words")), [F.col("source").asc_nulls_last()], "place")
    shared = reliable(share_out(sources.withColumn("weight", (F.col("place") - 1) % 3 + 1), 3.0))
    mix = mix_documents(sized, {"source": shared}, "doc_id", "size", 3)
    return mix.select("doc_id", "size", F.col("source_words").alias("source_size"), F.col("source_target").alias("target"),
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")
