"""Alerts for orders that have not left within the promised days, while status changes arrive in any order.

The clock is the latest change of any order that has arrived. Three things lie
under the output folder, each in a folder per batch, so that a batch repeated
after a restart replaces what it wrote before:

- ``touched``: the orders that the batch had changes of, with all that is known
  of them. Both times are minima, so repeated and late changes do no harm.
- ``waiting``: orders that have not left and whose deadline the clock has yet to
  pass, with the clock. Only these can become overdue without a change of their
  own, and they span no more than the promised days.
- ``alerts``: orders that became overdue, and touched ones, overdue or not. An
  order's row in its latest batch holds; one that isn't overdue withdraws an
  earlier alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.streaming.jobs import arrivals
from tillroll.streaming.status import state_on_disk

LEFT = ("shipped", "delivered", "cancelled", "returned")
_ORDER = "order_id bigint, placed_at timestamp_ntz, left_at timestamp_ntz"
_TOUCHED = f"{_ORDER}, seen_at timestamp_ntz"
_WAITING = f"{_ORDER}, clock timestamp_ntz"
_ALERTS = "order_id bigint, placed_at timestamp_ntz, deadline timestamp_ntz, left_at timestamp_ntz, overdue boolean"


def order_times(changes: DataFrame) -> DataFrame:
    """``order_id, placed_at, left_at, seen_at``: first placed, first left, and last heard of."""
    status = F.lower(F.trim("status"))
    return changes.groupBy("order_id").agg(
        F.min(F.when(status == "pending", F.col("changed_at"))).alias("placed_at"),
        F.min(F.when(status.isin(*LEFT), F.col("changed_at"))).alias("left_at"),
        F.max("changed_at").alias("seen_at"),
    )


def _write_batch(touched: DataFrame, batch_id: int, out: str, max_days: int) -> None:
    spark = touched.sparkSession
    at = lambda name, batch: f"{out}/{name}/batch_id={batch}"
    touched.write.mode("overwrite").parquet(at("touched", batch_id))
    touched = spark.read.schema(_TOUCHED).parquet(at("touched", batch_id))
    if batch_id:
        before = spark.read.schema(_WAITING).parquet(at("waiting", batch_id - 1))
    else:
        before = spark.createDataFrame([], _WAITING)
    clocks = touched.select(F.max("seen_at").alias("clock")).unionByName(before.select(F.max("clock").alias("clock")))
    clock = clocks.agg(F.max("clock").alias("clock"))  # one row

    untouched = before.where("order_id is not null").drop("clock").join(touched.select("order_id"), "order_id", "left_anti")
    orders = touched.drop("seen_at").withColumn("touched", F.lit(True)).unionByName(untouched.withColumn("touched", F.lit(False)))
    deadline = F.col("placed_at") + F.make_dt_interval(F.lit(max_days))
    late = (F.col("clock") > F.col("deadline")) & (F.col("left_at").isNull() | (F.col("left_at") > F.col("deadline")))
    judged = orders.withColumn("deadline", deadline).join(F.broadcast(clock)).withColumn("overdue", F.coalesce(late, F.lit(False)))

    alerts = judged.where("touched or overdue").select("order_id", "placed_at", "deadline", "left_at", "overdue")
    alerts.write.mode("overwrite").parquet(at("alerts", batch_id))
    open_orders = judged.where("left_at is null and clock <= deadline").select("order_id", "placed_at", "left_at", "clock")
    # A row without an order keeps the clock when nothing waits.
    kept = open_orders.unionByName(clock, allowMissingColumns=True)
    kept.write.mode("overwrite").parquet(at("waiting", batch_id))


def stream_overdue_orders(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_days: int = 14, files_per_batch: int | None = None
) -> DataFrame:
    """Take in all changes that have arrived in ``landing`` and return the orders that are overdue now.

    Changes without a status or a time are ignored. Call it again when more has
    arrived, or after a stop, with the same ``out``, ``checkpoint`` and ``max_days``.
    """
    arrived = arrivals(spark, landing, "status_history", files_per_batch)
    known = arrived.where("status is not null and changed_at is not null")
    with state_on_disk(spark):
        query = (
            order_times(known)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: _write_batch(batch, batch_id, out, max_days))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return overdue_orders(spark, out)


def overdue_orders(spark: SparkSession, out: str) -> DataFrame:
    """``order_id, placed_at, deadline, left_at`` of the orders whose alert holds as of the last batch."""
    alerts = spark.read.schema(f"{_ALERTS}, batch_id bigint").parquet(f"{out}/alerts")
    latest = alerts.groupBy("order_id").agg(F.max_by(F.struct("placed_at", "deadline", "left_at", "overdue"), "batch_id").alias("row"))
    return latest.where("row.overdue").select("order_id", "row.placed_at", "row.deadline", "row.left_at")
