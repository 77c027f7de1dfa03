"""How orders move: the times of their steps, late shipments, and records that contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import month_label, round_fraction, safe_ratio
from tillroll.operators.lines import unique_orders
from tillroll.sources import Source, as_tables


def _hours(start: str, end: str) -> Column:
    """Hours from one time to another, with fractions; times carry no zone."""
    since = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return (since(end) - since(start)) / F.lit(3_600_000_000.0)


def order_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """One row per order in the status log with when it was placed, shipped, delivered and returned.

    The log folds into these rows in one aggregation: each time is the earliest
    of its status, so repeated, unordered and differently written changes do not
    matter. Orders whose changes have no usable time keep a row of NULLs.
    """
    log = as_tables(spark, source)["status_history"]
    status = F.lower(F.trim("status"))
    first = lambda name: F.min(F.when(status == name, F.col("changed_at")))
    steps = log.groupBy("order_id").agg(
        first("pending").alias("placed_at"),
        first("shipped").alias("shipped_at"),
        first("delivered").alias("delivered_at"),
        first("returned").alias("returned_at"),
    )
    return steps.select(
        "*",
        _hours("placed_at", "delivered_at").alias("hours_to_deliver"),
        _hours("delivered_at", "returned_at").alias("hours_to_return"),
    )


def late_shipment_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Share of shipped orders that took longer than the supplier's lead time, per supplier, customer region and month.

    An order counts once for each supplier that it has products of.
    """
    t = as_tables(spark, source)
    shipped = t["order_headers"].where(F.col("shipped_date").isNotNull() & F.col("order_date").isNotNull())
    orders = unique_orders(shipped, ["customer_id", "order_date", "shipped_date"], live_only=False)
    lead = t["suppliers"].where(F.col("lead_time_days").isNotNull()).select("supplier_id", "lead_time_days")
    supplied = t["products"].select("product_id", "supplier_id").join(lead, "supplier_id")
    lines = t["order_items"].select("order_id", "product_id").join(supplied, "product_id")
    # Distinct on the order's partitioning: joining the orders afterwards shuffles nothing again.
    pairs = lines.select("order_id", "supplier_id", "lead_time_days").repartition("order_id").distinct().join(orders, "order_id")
    late = F.datediff("shipped_date", "order_date") > F.col("lead_time_days")
    g = (
        pairs.join(t["customers"].select("customer_id", "region"), "customer_id")
        .groupBy("supplier_id", "region", month_label("order_date").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"))
    )
    return g.select("*", round_fraction(safe_ratio(F.col("late_orders"), F.col("orders"))).alias("late_rate"))


def status_step_times(spark: SparkSession, source: Source) -> DataFrame:
    """How often orders go from one status to another, and the median and 90th percentile of the hours it takes.

    Steps are counted by their length before the percentiles are taken, so the
    most common step costs no more than its number of different lengths.
    """
    log = as_tables(spark, source)["status_history"].where("status is not null and changed_at is not null")
    changes = log.select("order_id", "change_id", F.lower(F.trim("status")).alias("from_status"), "changed_at")
    # By order from the start: copies, steps and first steps then need no other shuffle.
    changes = changes.repartition("order_id").dropDuplicates(["order_id", "change_id"])
    order = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    steps = changes.select(
        "*", F.lead("from_status").over(order).alias("to_status"), F.lead("changed_at").over(order).alias("next_at")
    ).where("to_status is not null")
    same = Window.partitionBy("order_id", "from_status", "to_status").orderBy("changed_at", "change_id")
    lengths = (
        steps.select("from_status", "to_status", _hours("changed_at", "next_at").alias("hours"), (F.row_number().over(same) == 1).alias("first"))
        .groupBy("from_status", "to_status", "hours")
        .agg(F.count(F.lit(1)).alias("steps"), F.count_if("first").alias("orders"))
    )
    g = lengths.groupBy("from_status", "to_status").agg(
        F.sum("steps").alias("steps"),
        F.sum("orders").alias("orders"),
        F.percentile("hours", F.array(F.lit(0.5), F.lit(0.9)), F.col("steps")).alias("hours"),
    )
    out_of = F.sum("steps").over(Window.partitionBy("from_status"))
    return g.select(
        "from_status",
        "to_status",
        "steps",
        "orders",
        round_fraction(safe_ratio(F.col("steps"), out_of)).alias("share"),
        F.col("hours")[0].alias("median_hours"),
        F.col("hours")[1].alias("p90_hours"),
    )


def reconcile_order_records(spark: SparkSession, source: Source) -> DataFrame:
    """``order_id, issue`` where an order's header, lines, status log and returns contradict each other.

    Issues: ``status_differs`` (from the latest change in the log),
    ``shipped_date_differs`` (no logged shipment on that day), ``no_lines``,
    ``over_returned`` (more units of a line came back than were sold) and
    ``returned_undelivered`` (a return on a day before any delivery). Log and
    lines fold into one row per order; none of these facts depends on how often
    a row is repeated.
    """
    t = as_tables(spark, source)
    status, day = F.lower(F.trim("status")), F.col("changed_at").cast("date")
    log = (
        t["status_history"]
        .where("status is not null and changed_at is not null")
        .groupBy("order_id")
        .agg(
            F.max(F.struct("changed_at", "change_id", status.alias("status")))["status"].alias("latest"),
            F.collect_set(F.when(status == "shipped", day)).alias("shipped_on"),
            F.min(F.when(status == "delivered", day)).alias("delivered_on"),
        )
    )
    returns = t["item_returns"].groupBy("item_id").agg(F.sum("quantity").alias("sent_back"), F.min("returned_at").alias("returned_on"))
    lines = (
        t["order_items"]
        .select("order_id", "item_id", "quantity")
        .join(returns, "item_id", "left")
        .groupBy("order_id")
        .agg(F.max(F.col("sent_back") > F.col("quantity")).alias("over"), F.min("returned_on").alias("returned_on"), F.lit(True).alias("has_lines"))
    )
    orders = unique_orders(t["order_headers"], ["status", "shipped_date"], live_only=False)
    joined = orders.join(log, "order_id", "left").join(lines, "order_id", "left")
    issues = {
        "status_differs": status != F.col("latest"),
        "shipped_date_differs": (F.size("shipped_on") > 0) & ~F.array_contains("shipped_on", F.col("shipped_date")),
        "no_lines": F.col("has_lines").isNull(),
        "over_returned": F.col("over"),
        "returned_undelivered": F.col("returned_on").isNotNull() & F.coalesce(F.col("delivered_on") > F.col("returned_on"), F.lit(True)),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return joined.select("order_id", F.explode(found).alias("issue"))
