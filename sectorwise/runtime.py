"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sectorwise.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries never drop late rows, so state grows with the number of keys. Use RocksDB to keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
NARROW_TASK_BYTES = 16 * 2**20
# Below this table size, shuffle files use too little disk space to justify forcing a garbage collection.
MIN_BYTES_TO_FREE_SHUFFLES = 16 * 2**20
# Parquet options for internal tables. Vectors share long sequences of term ids, which the compression codec can only
# exploit if dictionary encoding has not bit-packed them.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#vector.terms.list.element": "false",
    "parquet.enable.dictionary#char_vector.terms.list.element": "false",
    "parquet.enable.dictionary#members.list.element.vector.terms.list.element": "false",
}

_CLEANER_WAIT_SECONDS = 0.4


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the library defaults. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("sectorwise").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which is accessible to all executors and survives executor loss.

    Uses ``spark.checkpoint.dir``. Only local sessions may leave it unset; they fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sectorwise-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def clean_up_shuffle_files(spark: SparkSession, written: str) -> None:
    """Trigger shuffle file cleanup if the newly written table at path ``written`` is large.

    Spark only deletes unreferenced shuffle files after a garbage collection on the driver. A mostly idle driver can
    go half an hour without one, so a multi-step job would accumulate the shuffle files of every step.
    """
    if files.size(spark, written) >= MIN_BYTES_TO_FREE_SHUFFLES:
        # Run GC twice, because the write's query plan survives the first collection.
        spark._jvm.System.gc()
        time.sleep(_CLEANER_WAIT_SECONDS)
        spark._jvm.System.gc()


class ScratchFolder:
    """A temporary subfolder of the shared folder, deleted by ``remove()`` or when the application exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = files.join_path(
            shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}"
        )
        self.remove = files.make_temporary_folder(spark, self.path)

    def stage(self, frame: DataFrame) -> DataFrame:
        """Write a DataFrame to this folder as Parquet and read it back. See :func:`stage`."""
        path = files.join_path(self.path, f"rows-{uuid.uuid4().hex}")
        frame.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
        staged_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
        clean_up_shuffle_files(frame.sparkSession, path)
        return staged_df


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary subfolder of the shared folder that is deleted when the application exits."""
    return ScratchFolder(spark, purpose).path


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that downstream steps can tolerate executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so that the planner has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and each join multiplies the estimates. In iterative jobs they
    become so large that query planning stalls, so those jobs stage each iteration instead.
    """
    return ScratchFolder(frame.sparkSession, "stage").stage(frame)


def stage_narrow(frame: DataFrame) -> DataFrame:
    """Coalesce a DataFrame of a few numeric columns based on its input size in bytes, then :func:`stage` it."""
    input_bytes = sum(int(node.stats().sizeInBytes()) for node in _leaves(frame))
    num_partitions = max(
        frame.sparkSession.sparkContext.defaultParallelism,
        input_bytes // NARROW_TASK_BYTES,
    )
    return stage(frame.coalesce(min(num_partitions, 2**31 - 1)))


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame. The estimate is far too high after a join."""
    return int(frame._jdf.queryExecution().analyzed().stats().sizeInBytes())


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _leaves(frame: DataFrame) -> list:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _count_input_partitions(frame: DataFrame) -> int:
    """Count the input files and checkpointed partitions that a DataFrame reads."""
    checkpoints = [
        node.rdd() for node in _leaves(frame) if node.nodeName() == "LogicalRDD"
    ]
    return len(frame.inputFiles()) + sum(rdd.getNumPartitions() for rdd in checkpoints)


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, unless the input already has at least one partition per core."""
    spark = frame.sparkSession
    if _count_input_partitions(frame) >= spark.sparkContext.defaultParallelism:
        return frame
    return frame.repartition(get_task_count(spark))


def content_id(frame: DataFrame) -> str:
    """Fingerprint a DataFrame's schema and rows, ignoring row order, so that a rerun can detect unchanged input."""
    row_count, checksum = frame.selectExpr(
        "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0)))"
    ).first()
    return f"{frame.schema.simpleString()}: {row_count} rows, {checksum}"


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``at_once`` if set, and return their results in order."""
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
