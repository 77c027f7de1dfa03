"""Session settings the jobs are designed for.

``configure`` turns on adaptive execution (runtime partition coalescing,
skew-join splitting and broadcast conversion from measured sizes) on an
existing session, and ``checkpoint_dir`` returns the shared folder that
iterative jobs cut lineage into.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the adaptive-execution settings the plans rely on."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    Raises when it is not set: iterative jobs must write their checkpoints to
    storage every executor can reach, so the caller has to name it.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return folder


#: Most shuffled bytes that one task reads, and how many partitions a shuffle is first dealt into.
TASK_BYTES = "16m"
FIRST_PARTITIONS = 400


def small_tasks(spark: SparkSession) -> None:
    """Deal shuffles of this session into many small partitions, so that a task's memory doesn't grow with the tables.

    Order lines shrink to a few bytes when shuffled but take some hundred each
    while they are sorted and grouped: Spark's usual 64 MB a task become
    gigabytes of memory. Small shuffles are still read by few tasks. Settings
    the session was given stay as they are.
    """
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(FIRST_PARTITIONS),
    }
    given = spark.conf.getAll
    for key, value in settings.items():
        if key not in given:
            spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it from several branches.

    Column pruning gives each branch its own projection of ``df``, so Spark
    would otherwise recompute it (and rescan its inputs) once per branch. The
    result is written to the session's checkpoint folder and read back, so
    every later branch reads that copy; a fresh copy is written on each call,
    so changed inputs are never served from an old one. Meant for
    dimension-sized aggregates (one row per product or customer). Without a
    checkpoint folder ``df`` is returned unchanged.
    """
    if not (df.sparkSession.sparkContext.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None)):
        return df
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` exactly once, for plans that need the very same rows twice.

    It is written as parquet to the shared checkpoint folder, or kept by the
    executors if the session has none.
    """
    spark = df.sparkSession
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        return df.localCheckpoint()
    folder = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
