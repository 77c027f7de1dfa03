"""Shared sales aggregates behind the analytical and export reports.

Each function returns unrounded sums at one grain; reports round, rank and
name the columns last. Grouping happens on ids before any descriptive
attribute is joined, so the joins to customers, products and employees see one
row per entity instead of one row per line, and hot entities (the best-selling
product, the house account) are collapsed by the map-side partial aggregation
before anything is shuffled on their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import full_name, month_label
from tillroll.operators.lines import order_lines, per_order
from tillroll.sources import Tables

LINE_COLUMNS = ("product_id", "quantity", "line_total", "line_cost")


def _sums(*extra):
    return [
        F.sum("line_total").alias("rev"),
        F.sum("line_cost").alias("cost"),
        F.sum("quantity").alias("units"),
        *extra,
    ]


def product_totals(t: Tables, live_only: bool = True) -> DataFrame:
    """Per ``product_id``: ``rev``, ``cost``, ``units``, ``lines``."""
    lines = order_lines(t, LINE_COLUMNS, live_only=live_only)
    return lines.groupBy("product_id").agg(*_sums(F.count(F.lit(1)).alias("lines")))


def products_with_category(t: Tables) -> DataFrame:
    """``product_id``, ``product_name``, ``category_id``, ``category`` (inner joins)."""
    products = t["products"].select("product_id", F.col("name").alias("product_name"), "category_id")
    categories = t["categories"].select("category_id", F.col("name").alias("category"))
    return products.join(categories, "category_id")


def category_totals(t: Tables) -> DataFrame:
    """Per category name: ``rev``, ``cost``, ``units``, ``orders`` (distinct)."""
    lines = order_lines(t, LINE_COLUMNS)
    products = t["products"].select("product_id", "category_id")
    categories = t["categories"].select("category_id", F.col("name").alias("category"))
    return (
        lines.join(products, "product_id")
        .join(categories, "category_id")
        .groupBy("category")
        .agg(*_sums(F.count_distinct("order_id").alias("orders")))
    )


def month_totals(t: Tables) -> DataFrame:
    """Per order month label: ``rev``, ``cost``, ``units``, ``orders``."""
    lines = order_lines(t, LINE_COLUMNS, order_columns=("order_date",))
    orders = per_order(lines.withColumn("year_month", month_label("order_date")), ["year_month"])
    return orders.groupBy("year_month").agg(
        F.sum("rev").alias("rev"),
        F.sum("cost").alias("cost"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def customer_totals(t: Tables) -> DataFrame:
    """Per order ``customer_id`` (customers table not joined): rev, cost, orders, dates."""
    lines = order_lines(t, LINE_COLUMNS, order_columns=("customer_id", "order_date"))
    orders = per_order(lines, ["customer_id", "order_date"])
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("rev").alias("rev"),
            F.sum("cost").alias("cost"),
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def customer_profiles(t: Tables) -> DataFrame:
    """Customer attributes under report names (one row per customer)."""
    return t["customers"].select(
        "customer_id",
        full_name().alias("customer_name"),
        "region",
        "loyalty_tier",
        "channel",
    )


def customer_month_totals(t: Tables) -> DataFrame:
    """Per order ``customer_id`` and month label: ``rev``, ``cost``, ``orders``."""
    lines = order_lines(t, LINE_COLUMNS, order_columns=("customer_id", "order_date"))
    orders = per_order(lines.withColumn("year_month", month_label("order_date")), ["customer_id", "year_month"])
    return orders.groupBy("customer_id", "year_month").agg(
        F.sum("rev").alias("rev"), F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("orders")
    )


def region_month_totals(t: Tables) -> DataFrame:
    """Per customer region (as stored) and month: ``rev``, ``orders``."""
    regions = t["customers"].select("customer_id", "region")
    return (
        customer_month_totals(t)
        .join(regions, "customer_id")
        .groupBy("region", "year_month")
        .agg(F.sum("rev").alias("rev"), F.sum("orders").alias("orders"))
    )
