"""A query pack kept up to date by a stream of report deliveries.

Each micro-batch loads its new deliveries (as the refresh streams do) and then
refreshes once for every delivery, in order: the recency aliases name the reports
loaded by then, and the pack runs over them, up to the first query that fails.
The series are upserted into the series state (series missing from a run keep
their value), and the Prometheus exposition of the whole state is rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgauge.functions.labels import labels_text
from spendgauge.operators.exports import exposition_lines, write_exposition
from spendgauge.operators.samples import DEFAULT_PREFIX, last_write
from spendgauge.operators.series_state import read_state
from spendgauge.plans.packs import analyse, pack_queries, referenced_aliases, run_plans
from spendgauge.plans.periods import alias_of
from spendgauge.sources.report_table import read_reports_table
from spendgauge.streaming.refresh import RefreshPaths, apply_refreshed, load_batch, loaded_before, record_batch

#: Refreshes of one micro-batch that run at the same time.
CONCURRENT_REFRESHES = 6


def aliased_periods(periods: list[str], queries: list[tuple[str, str]]) -> dict[str, str]:
    """The period behind each alias that the pack names, when ``periods`` are loaded."""
    named = {alias_of(rank): period for rank, period in enumerate(sorted(periods, reverse=True))}
    return {alias: named[alias] for alias in referenced_aliases(queries) if alias in named}


def plan_pack(loaded: DataFrame, views: dict[str, str], queries: list[tuple[str, str]], prefix: str) -> tuple[list, DataFrame]:
    """Plan the pack over ``views`` of ``loaded``, up to the first query that cannot be planned."""
    spark = loaded.sparkSession
    for alias in referenced_aliases(queries):
        spark.catalog.dropTempView(f"`{alias}`")
    for alias, period in views.items():
        loaded.where(F.col("period_id") == period).drop("period_id", "delivered_at").createOrReplaceTempView(f"`{alias}`")
    try:
        return analyse(spark, queries, prefix)
    except AnalysisException:
        return analyse(spark, working_queries(queries, spark.sql, AnalysisException), prefix)


def working_queries(queries: list[tuple[str, str]], run: Callable[[str], object], failure: type[Exception]) -> list[tuple[str, str]]:
    """The queries before the first one that fails."""
    working = []
    for query in queries:
        try:
            run(query[1])
        except failure:
            break
        working.append(query)
    return working


def write_outputs(spark: SparkSession, plans: list, conflicts: DataFrame, prefix: str, path: str, conflicts_path: str) -> None:
    """Run a planned pack; its samples and rejects go to ``path``."""
    run_plans(spark, plans, conflicts, prefix).outputs.write.mode("overwrite").parquet(path)
    conflicts.write.mode("overwrite").parquet(conflicts_path)


def run_refreshes(loaded: DataFrame, refreshes: list[dict[str, str]], queries: list[tuple[str, str]], prefix: str,
                  outputs_path: str, conflicts_path: str) -> None:
    """Run the pack for each of ``refreshes``, the periods behind its aliases, several at a time.

    Only planning needs the aliases, so a refresh runs while the next ones are planned.
    If a query fails as it runs, the outputs of the files before it are written.
    """
    spark = loaded.sparkSession

    def places(number: int) -> tuple[str, str]:
        return f"{outputs_path}/refresh={number:06d}", f"{conflicts_path}/refresh={number:06d}"

    with ThreadPoolExecutor(CONCURRENT_REFRESHES) as pool:
        runs = [pool.submit(write_outputs, spark, *plan_pack(loaded, views, queries, prefix), prefix, *places(number))
                for number, views in enumerate(refreshes)]
    for number, run in enumerate(runs):
        if isinstance(run.exception(), PySparkException):
            plans, _ = plan_pack(loaded, refreshes[number], queries, prefix)
            working = working_queries(queries[:len(plans)], lambda text: spark.sql(text).write.format("noop").mode("overwrite").save(),
                                      PySparkException)
            if len(working) == len(plans):
                run.result()
            write_outputs(spark, *analyse(spark, working, prefix), prefix, *places(number))
        else:
            run.result()


def pack_batch(batch: DataFrame, batch_id: int, paths: RefreshPaths, queries: list[tuple[str, str]],
               prefix: str, exposition_path: str) -> None:
    """Load a micro-batch, run the pack after each delivery and publish its series."""
    spark = batch.sparkSession
    periods = list(loaded_before(spark, paths.catalog, batch_id))
    views = aliased_periods(periods, queries)
    kept, currents = load_batch(batch, batch_id, paths)
    refreshes = []
    for period, _ in kept:
        periods = sorted({*periods, period})
        before, views = views, aliased_periods(periods, queries)
        if views == before and period not in views.values():
            continue  # an old report, which no query reads: the series stay as they are
        refreshes.append(views)
    outputs_path = f"{paths.snapshots}-outputs/batch_id={batch_id}"
    if refreshes:
        run_refreshes(read_reports_table(spark, paths.reports).drop("batch_id"), refreshes, queries, prefix, outputs_path,
                      f"{paths.snapshots}-conflicts/batch_id={batch_id}")
        samples = spark.read.parquet(outputs_path).where("kind = 'sample'")
        series = (last_write(samples, order=["refresh", "_seq"]).withColumn("series_key", labels_text("metric", "labels"))
                  .withColumn("refresh_period", F.lit(max(currents))))
        apply_refreshed(series, batch_id, paths, ["series_key"])
        state = read_state(spark, paths.state).select("metric", "labels", "value")
        write_exposition(exposition_lines(state), exposition_path)
    record_batch(spark, batch_id, paths, kept, currents)


def run_pack_refresh(spark: SparkSession, source_dir: str, schema, checkpoint_dir: str, output_dir: str,
                     pack: DataFrame, prefix: str = DEFAULT_PREFIX,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery available now with a pack; returns every series published so far.

    ``pack`` is a pack table (``file_name, is_dir, sql_text``, e.g. from
    ``plans.packs.read_pack_folder``).  The exposition of the state is kept
    at ``<output_dir>/metrics.prom``.
    """
    paths = RefreshPaths.under(output_dir)
    queries = pack_queries(pack)
    exposition_path = f"{output_dir.rstrip('/')}/metrics.prom"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir)
             .foreachBatch(lambda df, bid: pack_batch(df, bid, paths, queries, prefix, exposition_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state = read_state(spark, paths.state)
    if state is None:
        return spark.createDataFrame([], "metric string, labels array<struct<name:string,value:string>>, "
                                         "value double")
    return state.select("metric", "labels", "value")
