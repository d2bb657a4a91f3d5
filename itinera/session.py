"""Session helpers: a tuned local session and the shared folders jobs write to.

On a cluster the folder named by ``spark.checkpoint.dir`` is shared storage
that every executor and the driver can reach. Jobs put their outputs, lineage
cuts and streaming checkpoints below it, so nothing lands on a machine-local
temporary folder. ``spark.itinera.outputDir`` overrides the output location.
"""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.itinera.outputDir"
# Tables that cut_lineage wrote inside the innermost temporary_tables block.
_passing: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("passing_tables", default=None)


def local_session(app_name: str = "itinera", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Build a local session with AQE on and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the context.

    Read from ``spark.checkpoint.dir``; when a local session has none, the folder
    falls back to the SQL warehouse. A cluster needs the setting, because its
    machines share no other folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's durable outputs, below the shared root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark) + "/itinera"
    return "/".join([root.rstrip("/"), *parts])


def job_dir(spark: SparkSession, data_dir: str, params: object, *parts: str) -> str:
    """Output folder of one job for one input folder and one set of parameters.

    Runs on other inputs or with other parameters never replace its files.
    """
    tag = hashlib.sha1(f"{data_dir}|{params!r}".encode()).hexdigest()[:12]
    return output_dir(spark, *parts, tag)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh staging folder for one run of a job, never reused."""
    return output_dir(spark, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The table survives the loss of the executors that computed it, unlike a
    cached or locally checkpointed copy. Unlike an RDD checkpoint, which runs
    the plan once to count and again to save, the plan runs once; the copy is
    columnar and carries file sizes, so later size checks and join planning see
    its real size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/itinera-tables/{uuid.uuid4().hex}"
    passing = _passing.get()
    if passing is not None:
        passing.append((spark, path))
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables():
    """Delete, at the end of the block, the tables that :func:`cut_lineage` wrote inside it.

    For jobs that write their results elsewhere and return what they read back;
    a DataFrame that still reads such a table must not leave the block. Also
    works as a decorator.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for spark, path in made:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the given files or folders, read from the file system's own summary."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def tune_for_input(spark: SparkSession, paths: list[str], target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Size shuffles and scan splits for the input, and return the settings applied.

    The initial shuffle partition count is chosen so a shuffle of the whole
    input gives partitions near ``target_partition_bytes``; AQE then merges small
    ones and splits skewed ones at run time. Scan splits use the same size, and
    streaming state goes to RocksDB so large state stays off the JVM heap.
    """
    size = input_bytes(spark, paths)
    partitions = max(200, -(-size // target_partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def source_signature(spark: SparkSession, paths: list[str]) -> str:
    """A short fingerprint of the given inputs (path, size and modification time of every file).

    Derived results stored under this fingerprint are reused only while the
    inputs are unchanged; adding, replacing or removing a file changes it.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
