"""Each order's current status, kept up to date while status changes arrive in any order.

Changes come late, repeated and out of order, in parquet files that arrive in a
landing folder. Repeated changes are dropped by their id; per order the state
holds the latest change and the number of changes, so an older change that
arrives later is counted but replaces nothing. The latest change is a maximum
over time and id, which does not depend on the order of arrival.

After each batch only the orders that it touched are written, to a folder of the
batch's own: a batch that is repeated after a restart replaces what it wrote
before. An order's row in the latest batch that has one is its current row. Both
states lie in RocksDB on the executors' disks and in the checkpoint folder, so
their size is not bound by memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.streaming.jobs import arrivals, state_on_disk


def latest_change(changes: DataFrame) -> DataFrame:
    """``order_id, latest, changes`` from distinct changes; ties in time go to the greatest id."""
    return changes.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "change_id", "status")).alias("latest"), F.count(F.lit(1)).alias("changes")
    )


def stream_current_order_status(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Take in all changes that have arrived in ``landing`` and return the status of every order.

    Changes without a status or a time are ignored. Call it again when more has
    arrived, or after a stop, with the same ``out`` and ``checkpoint``.
    """
    arrived = arrivals(spark, landing, "status_history", files_per_batch)
    known = arrived.where(F.col("status").isNotNull() & F.col("changed_at").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    with state_on_disk(spark):
        query = (
            latest_change(known.dropDuplicates(["change_id"]))
            .writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return current_order_status(spark, out)


_ROWS = "order_id bigint, latest struct<changed_at:timestamp_ntz,change_id:bigint,status:string>, changes bigint, batch_id bigint"


def current_order_status(spark: SparkSession, out: str) -> DataFrame:
    """``order_id, status, changed_at, changes`` as of the last batch written to ``out``."""
    rows = spark.read.schema(_ROWS).parquet(out)
    current = rows.groupBy("order_id").agg(F.max_by(F.struct("latest", "changes"), "batch_id").alias("row"))
    return current.select("order_id", "row.latest.status", "row.latest.changed_at", "row.changes")
