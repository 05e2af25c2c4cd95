"""Session helpers: checkpoint folder lookup and a local session for tests and tools."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Paths of the tables that :func:`materialize` has written and :func:`temporary_tables` has not removed.
_written: list[str] = []
#: Bytes of files that a task reads at most after :func:`read_in_small_splits`.
SPLIT_BYTES = 16 << 20
#: Bytes of shuffled rows, as compressed, up to which Spark merges partitions after :func:`merge_few_partitions`.
MERGED_BYTES = 8 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder where reliable checkpoints go.

    On a cluster this must be a shared folder named by ``spark.checkpoint.dir``
    (or already set on the SparkContext). Only a local-mode session without
    any setting gets a fresh private folder, so tests and laptops work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabsift-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input once
    (an eager checkpoint of an uncached plan runs it twice) and keeps the
    columnar layout, so later reads prune columns and push filters. A lost
    executor costs only a re-read of the files.

    The table stays until the folder is cleared, or is removed by
    :func:`temporary_tables`.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _written.append(path)
    return spark.read.parquet(path)


def avoid_interpreted_methods(spark: SparkSession) -> None:
    """Have this session split the code of wide projections, unless it has a smaller limit.

    The JVM never compiles a method of over 8,000 bytes of bytecode but
    interprets it, which takes several times as long a row.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(setting)) > 8_000:
        spark.conf.set(setting, 8_000)


def read_in_small_splits(spark: SparkSession) -> None:
    """Have this session give a task at most 16 MB of files to read, unless it has a smaller limit.

    A task that looks for equal rows holds the different ones it has read. In a
    well compressed table, the usual 128 MB are many millions of rows.
    """
    _lower_to(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES)


def merge_few_partitions(spark: SparkSession) -> None:
    """Have this session merge shuffled partitions to at most 8 MB for a task, unless it has a smaller limit.

    Rows of few different texts take several times the memory that they take compressed,
    and a task that looks for equal rows holds all of them.
    """
    _lower_to(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", MERGED_BYTES)


def _lower_to(spark: SparkSession, setting: str, most: int) -> None:
    """Set a number of bytes to ``most`` if it is larger."""
    size, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)i?b?", spark.conf.get(setting).strip().lower()).groups()
    if int(size) * 1024 ** " kmgtp".index(unit or " ") > most:
        spark.conf.set(setting, str(most))


def list_folders_in_few_tasks(spark: SparkSession) -> None:
    """Have this session list many folders with a few tasks a core, unless it has a smaller limit.

    Spark otherwise starts a task for each of up to 10,000 folders, which takes
    far longer than looking into the folder.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(setting)) > tasks:
        spark.conf.set(setting, tasks)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the ``with`` block when it ends.

    Results that read these tables must be written or collected before. Not for
    sessions that run other jobs at the same time, whose tables would go too.
    """
    before = len(_written)
    try:
        yield
    finally:
        for name in _written[before:]:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del _written[before:]


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabsift") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark
