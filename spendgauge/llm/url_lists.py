"""Judge web captures by the block list as it stood when each page was fetched.

A list changes: entries are added, removed and added again.  Each change holds
until the next one of the same entry, which makes validity intervals, and a
capture is joined with the intervals that contain its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ADDRESS = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry``, ``valid_from`` and ``valid_to`` (NULL: still listed) of every stay on the list.

    ``changes`` has ``entry``, ``listed`` (true: added, false: removed) and
    ``changed_at``.  Entries count in lower case without a slash at the end.
    Changes with a NULL are ignored; of several at one time the removal holds.
    """
    clean = (changes.where("entry is not null and listed is not null and changed_at is not null")
             .groupBy(F.regexp_replace(F.lower(F.trim("entry")), "/+$", "").alias("entry"), "changed_at")
             .agg(F.min("listed").alias("listed")).where("entry != ''"))
    order = Window.partitionBy("entry").orderBy("changed_at")
    return (clean.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def with_entries(requests: DataFrame) -> DataFrame:
    """A row per list entry that would cover a URL: its host, the domains above it, and the host with leading folders."""
    parts = requests.select(
        "*", F.split(F.regexp_replace(F.lower(F.regexp_extract("url", ADDRESS, 1)), r"\.$", ""), r"\.").alias("labels"),
        F.array_remove(F.split(F.lower(F.regexp_extract("url", ADDRESS, 2)), "/"), "").alias("folders"))
    domains = F.transform(F.sequence(F.lit(1), F.size("labels")),
                          lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size("folders")), lambda i: F.array_join(
        F.concat(F.array(F.array_join("labels", ".")), F.slice("folders", F.lit(1), i)), "/"))
    return (parts.where("labels[0] != ''").withColumn("entry", F.explode(F.array_union(domains, paths)))
            .drop("labels", "folders"))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Add ``blocked``, ``entry`` and ``valid_from`` to every capture (``url``, ``fetched_at``).

    An entry covers a host with everything below it, or a folder of a host.  The
    longest entry that is active at ``fetched_at`` is reported.  An interval
    includes its start and excludes its end.  Captures without a readable URL or
    a fetch time are not blocked.
    """
    rest = captures.drop("blocked", "entry", "valid_from")
    # Equal requests are judged once, which also thins out busy hosts.
    asked = rest.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    active = (with_entries(asked).join(validity_intervals(changes), "entry")
              .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
              .groupBy("url", "fetched_at")
              .agg(F.max(F.struct(F.length("entry"), "entry", "valid_from")).alias("match")))
    return (rest.join(active, ["url", "fetched_at"], "left")
            .select(*[F.col(f"`{c}`") for c in rest.columns], F.col("match").isNotNull().alias("blocked"),
                    "match.entry", "match.valid_from"))
