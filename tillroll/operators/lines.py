"""Deduplicated order lines joined to their orders.

The raw exports repeat some header rows and some line rows verbatim. Every
sales report counts each ``order_id`` and each ``item_id`` once, and joins a
line to its order (lines of unknown orders drop out).

Plan shape: order headers are filtered (the status predicate reaches the
parquet scan) and collapsed on ``order_id``; that aggregation hash-partitions
them by ``order_id``, which is the same partitioning the join with the lines
needs. The line copies are collapsed after the join on ``(order_id, item_id)``;
copies of a line share their order, and a grouping on ``(order_id, item_id)``
is already satisfied by the join's ``order_id`` partitioning, so it adds no
shuffle. ``per_order`` then rolls lines up to one row per order on the same
partitioning, again without a shuffle, so reports at order grain (month,
customer, employee, payment type) count orders with ``count(*)`` instead of a
distinct aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_live
from tillroll.sources import Tables

#: Lines that `with_joined_lines` stores in one bucket, so that a task's memory stays the same for any number.
BUCKET_LINES = 250_000


def unique_orders(order_headers: DataFrame, columns: Sequence[str] = (), live_only: bool = True) -> DataFrame:
    """One row per ``order_id`` with the given header columns."""
    orders = order_headers.where(is_live()) if live_only else order_headers
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def unique_items(order_items: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per ``item_id`` with the given line columns."""
    extra = [c for c in columns if c not in ("item_id", "order_id")]
    return order_items.select("item_id", "order_id", *extra).dropDuplicates(["order_id", "item_id"])


def order_lines(
    tables: Tables,
    item_columns: Sequence[str] = ("product_id", "quantity", "line_total", "line_cost"),
    order_columns: Sequence[str] = (),
    live_only: bool = True,
) -> DataFrame:
    """Each line once, joined (inner) to its order; live orders only by default.

    Tables that hold ``order_lines`` (see `with_joined_lines`) are not joined again.
    """
    if "order_lines" in list(tables):
        lines = tables["order_lines"]
        columns = dict.fromkeys(["item_id", "order_id", *item_columns, *order_columns])
        if set(columns) <= set(lines.columns):
            return (lines.where(is_live()) if live_only else lines).select(*columns)
    orders = unique_orders(tables["order_headers"], order_columns, live_only)
    extra = [c for c in item_columns if c not in ("item_id", "order_id")]
    items = tables["order_items"].select("item_id", "order_id", *extra)
    return items.join(orders, "order_id").dropDuplicates(["order_id", "item_id"])


def with_joined_lines(tables: Tables, name: str, path: str) -> Tables:
    """``tables`` with their order lines joined once, for jobs that make many reports of them.

    The join is stored under ``path`` as the table ``name``, in buckets by
    order: reports group by order without shuffling the lines again. The caller
    drops the table when its reports are done.
    """
    items, headers = tables["order_items"], tables["order_headers"]
    buckets = items.count() // BUCKET_LINES + 1
    dealt = Tables(tables.spark, None, {
        "order_items": items.repartition(buckets, "order_id"),
        "order_headers": headers.repartition(buckets, "order_id"),
    })
    lines = order_lines(
        dealt,
        ("product_id", "quantity", "line_total", "line_cost"),
        ("order_date", "status", "channel", "customer_id", "employee_id"),
        live_only=False,
    )
    lines.write.bucketBy(buckets, "order_id").sortBy("order_id").mode("overwrite").option("path", path).saveAsTable(name)
    return tables.with_table("order_lines", tables.spark.table(name))


def per_order(lines: DataFrame, order_columns: Sequence[str] = ()) -> DataFrame:
    """Roll lines up to one row per order.

    Returns ``order_id``, the order columns, ``lines`` and, for the line
    columns present, ``rev`` and ``priced_lines`` (lines with a non-NULL
    total, so a mean of line totals is ``rev / priced_lines``), ``cost`` and
    ``units``.
    """
    present = set(lines.columns)
    aggs = [F.count(F.lit(1)).alias("lines")]
    if "line_total" in present:
        aggs += [F.sum("line_total").alias("rev"), F.count("line_total").alias("priced_lines")]
    if "line_cost" in present:
        aggs.append(F.sum("line_cost").alias("cost"))
    if "quantity" in present:
        aggs.append(F.sum("quantity").alias("units"))
    return lines.groupBy("order_id", *order_columns).agg(*aggs)
