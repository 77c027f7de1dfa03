"""A stored daily sales table that is refreshed day by day.

``upsert_daily_sales`` recomputes the given order dates and replaces exactly
their rows: the table is partitioned by ``order_date`` and written with
dynamic partition overwrite, so only the partitions present in the recomputed
rows are replaced and every other day stays as stored. Rerunning a day
replaces it with the same rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import as_money
from tillroll.operators.lines import order_lines
from tillroll.session import materialize
from tillroll.sources import Source, as_tables
from tillroll.sources.files import path_exists

DAILY_SCHEMA = "product_id bigint, lines bigint, units bigint, revenue decimal(38,2), profit decimal(38,2), order_date date"
DAILY_COLUMNS = ["order_date", "product_id", "lines", "units", "revenue", "profit"]
#: Spark's folder name for the partition of NULL.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def daily_sales(spark: SparkSession, source: Source, days: Iterable[datetime.date | str] | None = None) -> DataFrame:
    """Live lines, units, revenue and profit per order date and product (all days when ``days`` is None)."""
    t = as_tables(spark, source)
    headers = t["order_headers"]
    if days is not None:
        wanted = [F.lit(d).cast("date") for d in days]
        headers = headers.where(F.col("order_date").isin(*wanted)) if wanted else headers.where(F.lit(False))
    lines = order_lines(t.with_table("order_headers", headers), ("product_id", "quantity", "line_total", "line_cost"), ("order_date",))
    g = lines.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("rev"),
        F.sum("line_cost").alias("cost"),
    )
    return g.select(
        "order_date",
        "product_id",
        F.col("lines").cast("bigint"),
        F.col("units").cast("bigint"),
        as_money(F.col("rev")).alias("revenue"),
        as_money(F.col("rev") - F.col("cost")).alias("profit"),
    )


def upsert_daily_sales(
    spark: SparkSession, source: Source, store: str, days: Iterable[datetime.date | str] | None = None
) -> DataFrame:
    """Recompute ``days`` (all when None) and replace their partitions in ``store``.

    A day that has no sales any more is left with an empty partition. Orders
    without a date are a day of their own, recomputed when ``days`` is None.
    """
    days = None if days is None else list(days)
    fresh = materialize(daily_sales(spark, source, days))
    sold = {str(r[0]) for r in fresh.select("order_date").distinct().collect()}
    stored = set()
    if path_exists(spark, store):
        stored = {str(r[0]) for r in read_daily_sales(spark, store).select("order_date").distinct().collect()}
    emptied = (stored if days is None else stored & {str(d) for d in days}) - sold
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        fresh.repartition("order_date").write.mode("overwrite").partitionBy("order_date").parquet(store)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for day in sorted(emptied):
        folder = NO_DATE if day == "None" else day
        fresh.drop("order_date").limit(0).write.mode("overwrite").parquet(f"{store.rstrip('/')}/order_date={folder}")
    return read_daily_sales(spark, store)


def read_daily_sales(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily table with its declared column order."""
    return spark.read.schema(DAILY_SCHEMA).parquet(store).select(*DAILY_COLUMNS)
