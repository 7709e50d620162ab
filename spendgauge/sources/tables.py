"""Tables at rest: a folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOCATION_ROWS = "allocation_rows"
CUR_LINE_ITEMS = "cur_line_items"
BUCKET_OBJECTS = "bucket_objects"
REPORT_MANIFESTS = "report_manifests"
INGEST_LEDGER = "ingest_ledger"
QUERY_FILES = "query_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the warehouse folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str] | str,
                      mode: str = "overwrite", files_per_partition: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun for the same partitions
    idempotent and leaves every other partition alone.

    Raw report rows are written as they are: one period may hold a third of
    all rows, and a repartition by period would put it in a single task, so
    each task writes the partitions it holds.  Aggregated outputs, whose
    rows are spread over all reduce tasks, pass ``files_per_partition``: rows
    are then shuffled by partition value and a hash salt, so each partition
    gets about that many files and a large partition is still written by
    several tasks.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in cols], salt)
    (df.write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    _, hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str | None]:
    """Values of partition ``column`` present in a partitioned table, from its folder names.

    Only the top-level directory listing is read (no data files), so this
    stays cheap however large the partitions are.  The default partition
    (NULL) is returned as None.
    """
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    prefix = column + "="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            value = unescape(name[len(prefix):])
            values.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return values


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder (``v-<number>`` holding ``_SUCCESS``) under ``root``."""
    jvm, hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker) and (best is None or int(name[2:]) > int(best[2:])):
                best = name
    return f"{root.rstrip('/')}/{best}" if best else None


def write_new_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path.

    Readers take the newest folder whose write committed (``_SUCCESS``), so a
    table is replaced atomically: a failed write leaves the previous version
    current, and no version is ever modified in place.  Numbers of failed
    writes are not used again.
    """
    jvm, hpath, fs = _fs(df.sparkSession, root)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    number = 1 + max((int(n[2:]) for n in names if n.startswith("v-") and n[2:].isdigit()), default=0)
    path = f"{root.rstrip('/')}/v-{number:010d}"
    df.write.mode("errorifexists").parquet(path)
    return path
