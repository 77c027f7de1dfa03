"""Structured Streaming jobs over arriving order lines and order headers.

Rows arrive as parquet files in a landing folder. Each job:

* drops repeated keys across batches with ``dropDuplicates`` (kept in the
  checkpointed state store, so a restart neither loses nor re-counts rows; the
  store is RocksDB, so the keys seen so far need not fit in memory);
* looks up the other tables as they stand (stream-static joins);
* includes late rows: no watermark is set, nothing is dropped for lateness;
* writes its result through ``foreachBatch``. Aggregates run in complete mode
  and replace a small result table on each batch; per-line outputs are written
  to a folder per batch id, replaced when a batch is replayed after a restart,
  so every line lands exactly once.

Distinct counts are not streaming aggregates in Spark; they are computed as a
second query that deduplicates on the counted key (an order, or an order and
category pair) and then counts, and the two small results are joined.
``trigger(availableNow=True)`` processes what has arrived and stops, which is
how a scheduled refresh runs; a continuous deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import as_money, floored_ratio, month_label, round_to
from tillroll.operators.lines import unique_orders
from tillroll.plans import quality
from tillroll.schema import LOGS, SPECS
from tillroll.sources import Source, as_tables

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB; the session's setting is put back after."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def arrivals(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of ``table`` rows from parquet files arriving in ``landing``, all waiting files at once by default."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema((SPECS | LOGS)[table].struct).options(**limit).parquet(landing)


def _replace_each_batch(df: DataFrame, target: str, checkpoint: str, mode: str = "complete") -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    with state_on_disk(df.sparkSession):
        query = (
            df.writeStream.outputMode(mode)
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def stream_monthly_revenue(
    spark: SparkSession, landing: str, source: Source, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Live revenue, profit and distinct orders per order month, kept current as lines arrive."""
    t = as_tables(spark, source)
    months = unique_orders(t["order_headers"], ["order_date"]).select(
        "order_id", month_label("order_date").alias("year_month")
    )
    lines = arrivals(spark, landing, "order_items", files_per_batch)
    money = (
        lines.dropDuplicates(["item_id"])
        .join(months, "order_id")
        .groupBy("year_month")
        .agg(F.sum("line_total").alias("rev"), F.sum("line_cost").alias("cost"))
    )
    orders = lines.select("order_id").dropDuplicates(["order_id"]).join(months, "order_id").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders")
    )
    _replace_each_batch(money, f"{out}/money", f"{checkpoint}/money")
    _replace_each_batch(orders, f"{out}/orders", f"{checkpoint}/orders")
    return monthly_result(spark, out)


def monthly_result(spark: SparkSession, out: str) -> DataFrame:
    """The current result of ``stream_monthly_revenue`` from its stored parts."""
    money = spark.read.parquet(f"{out}/money")
    orders = spark.read.parquet(f"{out}/orders")
    joined = money.join(orders, money["year_month"].eqNullSafe(orders["year_month"])).drop(orders["year_month"])
    return joined.select(
        "year_month",
        as_money(F.col("rev")).alias("revenue"),
        as_money(F.col("rev") - F.col("cost")).alias("profit"),
        F.col("orders").cast("bigint").alias("orders_count"),
    ).orderBy(F.col("year_month").asc_nulls_first())


def stream_category_revenue(
    spark: SparkSession, landing: str, source: Source, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Live revenue, profit, floored margin, orders and units per category, kept current."""
    t = as_tables(spark, source)
    live = unique_orders(t["order_headers"]).select("order_id")
    categories = (
        t["products"]
        .select("product_id", "category_id")
        .join(t["categories"].select("category_id", F.col("name").alias("category")), "category_id")
        .select("product_id", "category")
    )
    lines = arrivals(spark, landing, "order_items", files_per_batch)
    money = (
        lines.dropDuplicates(["item_id"])
        .join(live, "order_id")
        .join(categories, "product_id")
        .groupBy("category")
        .agg(
            F.sum("line_total").alias("rev"),
            F.sum("line_cost").alias("cost"),
            F.sum("quantity").alias("units"),
        )
    )
    orders = (
        lines.select("order_id", "product_id")
        .join(live, "order_id")
        .join(categories, "product_id")
        .dropDuplicates(["order_id", "category"])
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    _replace_each_batch(money, f"{out}/money", f"{checkpoint}/money")
    _replace_each_batch(orders, f"{out}/orders", f"{checkpoint}/orders")
    return category_result(spark, out)


def category_result(spark: SparkSession, out: str) -> DataFrame:
    """The current result of ``stream_category_revenue`` from its stored parts."""
    joined = spark.read.parquet(f"{out}/money").join(spark.read.parquet(f"{out}/orders"), "category")
    profit = F.col("rev") - F.col("cost")
    return joined.select(
        "category",
        as_money(F.col("rev")).alias("revenue"),
        as_money(profit).alias("profit"),
        round_to(floored_ratio(profit, F.col("rev"), 100), 1).alias("margin_pct"),
        F.col("orders").cast("bigint").alias("num_orders"),
        F.col("units").cast("bigint").alias("units_sold"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "category")


def stream_line_quarantine(
    spark: SparkSession, landing: str, source: Source, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Route each arriving line once to the clean or the quarantine table with its reasons."""
    t = as_tables(spark, source)
    lines = arrivals(spark, landing, "order_items", files_per_batch).dropDuplicates(["item_id"])
    classified = quality.classify_lines(lines, t["order_headers"], t["products"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        batch.where(F.col("state") == "clean").write.mode("overwrite").parquet(f"{out}/clean/batch_id={batch_id}")
        batch.where(F.col("state") != "clean").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )
        batch.unpersist()

    with state_on_disk(spark):
        query = (
            classified.writeStream.outputMode("append")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return quarantine_result(spark, out)


def quarantine_result(spark: SparkSession, out: str) -> DataFrame:
    """Every line routed so far, from the clean and quarantine tables."""
    columns = ["item_id", "order_id", "product_id", "state", "reasons"]
    clean = spark.read.parquet(f"{out}/clean").select(*columns)
    held = spark.read.parquet(f"{out}/quarantine").select(*columns)
    return clean.unionByName(held)


def stream_status_counts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Distinct orders and shipped orders per status as order headers arrive."""
    headers = arrivals(spark, landing, "order_headers", files_per_batch).dropDuplicates(["order_id"])
    counts = headers.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped_date").alias("shipped")
    )
    _replace_each_batch(counts, f"{out}/status_counts", checkpoint)
    return spark.read.parquet(f"{out}/status_counts").select(
        "status", F.col("orders").cast("bigint"), F.col("shipped").cast("bigint")
    )
