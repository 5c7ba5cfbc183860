"""Shared working storage: lineage cuts and run folders.

Iterative operators (PageRank, label propagation) and multi-pass operators
(global positions) write their intermediate state as Parquet into the folder
the cluster names in ``spark.checkpoint.dir``. A written table survives the
loss of any executor, resets Catalyst's size estimates (which otherwise
multiply through every round of joins) and keeps recomputation from
re-running the whole lineage.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "cograph.output.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be set (``spark.checkpoint.dir``). A local
    session, whose executors all share one machine, gets a fresh scratch
    folder when none is set.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_KEY} is not set: iterative jobs need a shared folder "
                "to cut lineage; set it on the session"
            )
        root = tempfile.mkdtemp(prefix="cograph-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/cograph/{purpose}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job writes its text outputs when the caller gives no path.

    ``cograph.output.dir`` names the folder; otherwise a fresh folder under the
    checkpoint root is used, so repeated runs never collide.
    """
    root = spark.conf.get(OUTPUT_KEY, None)
    if root:
        return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
    return new_run_dir(spark, f"out/{job}")


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    The result has no lineage beyond the written files and a size estimate
    taken from them. ``path``, when given, must be a folder this library
    created in the same run (a :class:`StateRing` slot); it is replaced.
    """
    spark = df.sparkSession
    target = path or new_run_dir(spark, "state")
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark removes the shuffle files of each query as soon as it ends.

    For jobs of several written steps, which would otherwise keep the shuffles
    of all steps on disk until the session's next garbage collection.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files and folders that match a glob pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [str(f.getPath()) for f in found or []]


class StateRing:
    """Keeps the last few materialised states of a loop and removes older ones.

    Each round's state is written into a folder owned by this object; folders
    more than ``keep`` rounds old are deleted, since nothing reads them.
    ``keep=None`` keeps every round (for histories that read them all).
    """

    def __init__(self, spark: SparkSession, purpose: str, keep: int | None = 3):
        self.spark = spark
        self.base = new_run_dir(spark, purpose)
        self.keep = keep
        self.written: list[str] = []

    def put(self, df: DataFrame, tag: str) -> DataFrame:
        path = f"{self.base}/{tag}"
        out = materialize(df, path)
        self.written.append(path)
        while self.keep is not None and len(self.written) > self.keep:
            remove_own_dir(self.spark, self.written.pop(0))
        return out


# Largest and smallest size, as written, of one partition of a persisted loop table.
BYTES_PER_PARTITION = 128 * 1024 * 1024
LEAST_BYTES_PER_PARTITION = 2 * 1024 * 1024


def co_partitioned(written: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    """Hash-partition a table of :func:`materialize` on ``keys`` once and keep it persisted.

    Also returns the number of partitions: a join leaves this table where it is
    if the other side is dealt on the same keys over as many.

    The partition count follows the written size: one for each core while
    partitions hold ``LEAST_BYTES_PER_PARTITION``, and as many as it takes to
    keep each under ``BYTES_PER_PARTITION``. Each partition is sorted on ``keys``.

    Loops that join this table on ``keys`` every round then move only the
    other (vertex-sized) side; a lost cached block is rebuilt from the
    written files, not from the lineage. Call ``unpersist()`` when done.
    """
    size = int(str(written._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = written.sparkSession.sparkContext.defaultParallelism
    n = max(1, min(cores, size // LEAST_BYTES_PER_PARTITION), -(-size // BYTES_PER_PARTITION))
    return written.repartition(n, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK), n
