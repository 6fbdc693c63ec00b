"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "streamlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs; clusters bring their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  A
    local session without the setting gets a fresh folder of its own, which
    Spark's context then remembers, so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not root and not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        # DataFrame.checkpoint writes below the context's folder.
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="streamlens-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system, as Spark sees them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root for one job run.

    The result names its storage, so that readers outside Spark find the same place.
    """
    path, system = _hadoop(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    system.mkdirs(path)
    return qualified(spark, path.toString())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the storage that Spark takes it to lie in, as readers outside Spark need it."""
    found, system = _hadoop(spark, path)
    return re.sub("^file:/+", "file:///", system.makeQualified(found).toString())


def written_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written ``batch_id=N`` folders in ``folder``, ascending."""
    path, system = _hadoop(spark, folder)
    if not system.exists(path):
        return []
    names = [f.getPath() for f in system.listStatus(path) if f.getPath().getName().startswith("batch_id=")]
    done = [n for n in names if system.exists(spark._jvm.org.apache.hadoop.fs.Path(n, "_SUCCESS"))]
    return sorted(int(n.getName().split("=")[1]) for n in done)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written in this run."""
    found, system = _hadoop(spark, path)
    system.delete(found, True)
