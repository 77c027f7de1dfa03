"""The wide sales table, the dashboard filter and the eleven dashboard datasets.

``sales_wide`` joins each line to its order, customer, employee, product,
category and the product's own supplier. ``filter_sales`` applies the four
dashboard filters; because it is a plain ``where`` over the join, Catalyst
pushes each predicate below the joins into the scan of the table that owns the
column (order date and status into ``order_headers``, region into
``customers``, category into ``categories``), so the filter runs before any
join or aggregate.

Each dataset has two forms: ``<name>_of(sales)`` computes it from a filtered
sales DataFrame (used by ``refresh_dashboards`` to share one filtered input),
and ``<name>(spark, source, **filters)`` builds that input itself.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import as_money, full_name, is_live, mean_of, month_label, round_fraction, safe_ratio
from tillroll.operators.lines import order_lines
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources import Source, as_tables

SALES_COLUMNS = [
    "item_id",
    "order_id",
    "order_date",
    "status",
    "order_channel",
    "customer_id",
    "customer_name",
    "customer_region",
    "customer_channel",
    "loyalty_tier",
    "employee_id",
    "employee_name",
    "employee_region",
    "product_id",
    "product_name",
    "category",
    "supplier",
    "quantity",
    "line_total",
    "line_cost",
    "profit",
]


def sales_wide(spark: SparkSession, source: Source) -> DataFrame:
    """One row per line with its order, customer, employee, product, category and supplier.

    All joins are inner: lines of guest orders, of orders without employee,
    or of products without category or supplier drop out. Every status is kept.
    """
    t = as_tables(spark, source)
    # Lines join their (deduplicated) order first and are deduplicated after,
    # on the order_id partitioning the join already produced.
    lines = order_lines(
        t,
        ("product_id", "quantity", "line_total", "line_cost"),
        order_columns=("order_date", "status", "channel", "customer_id", "employee_id"),
        live_only=False,
    ).withColumnRenamed("channel", "order_channel")
    customers = t["customers"].select(
        "customer_id",
        full_name().alias("customer_name"),
        F.col("region").alias("customer_region"),
        F.col("channel").alias("customer_channel"),
        "loyalty_tier",
    )
    employees = t["employees"].select(
        "employee_id", F.col("name").alias("employee_name"), F.col("region").alias("employee_region")
    )
    products = t["products"].select(
        "product_id", F.col("name").alias("product_name"), "category_id", "supplier_id"
    )
    categories = t["categories"].select("category_id", F.col("name").alias("category"))
    suppliers = t["suppliers"].select("supplier_id", F.col("name").alias("supplier"))
    wide = (
        lines.join(customers, "customer_id")
        .join(employees, "employee_id")
        .join(products, "product_id")
        .join(categories, "category_id")
        .join(suppliers, "supplier_id")
    )
    return wide.select(
        *SALES_COLUMNS[:-1],
        (F.col("line_total") - F.col("line_cost")).cast("decimal(13,2)").alias("profit"),
    )


def sales_filter(
    start: datetime.date | str | None = None,
    end: datetime.date | str | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> Column:
    """The dashboard filter as one predicate over ``sales_wide`` columns.

    Dates are inclusive and a NULL date fails any given bound; lists match
    exactly; an absent list keeps everything, except ``statuses`` whose
    default keeps live orders only.
    """
    cond = is_live("status") if statuses is None else F.col("status").isin(list(statuses))
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(end).cast("date"))
    if regions is not None:
        cond = cond & F.col("customer_region").isin(list(regions))
    if categories is not None:
        cond = cond & F.col("category").isin(list(categories))
    return cond


def filter_sales(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """The ``sales_wide`` rows that pass the dashboard filters."""
    return sales_wide(spark, source).where(sales_filter(**filters))


CUBE_DIMENSIONS = ["year_month", "region", "category"]


def sales_cube(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Revenue, profit and orders for every combination of month, customer region and category, with all subtotals.

    ``totalled`` names the dimensions that a row sums over. The lines are read
    once and summed per order and category. An order has one month and one
    region, so where the category is kept each such row is an order of its own;
    where it is totalled, only one row of each order is counted. That way orders
    are counted anew on every level without a distinct count over copied rows.
    """
    lines = filter_sales(spark, source, **filters).select(
        "order_id", month_label("order_date").alias("year_month"), F.col("customer_region").alias("region"), "category", "line_total", "line_cost"
    )
    parts = lines.groupBy("order_id", *CUBE_DIMENSIONS).agg(F.sum("line_total").alias("rev"), F.sum("line_cost").alias("cost"))
    nth = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    cube = parts.withColumn("first", (nth == 1).cast("int")).cube(*CUBE_DIMENSIONS).agg(
        *[F.grouping(d).alias(f"no_{d}") for d in CUBE_DIMENSIONS],
        F.sum("rev").alias("rev"),
        F.sum("cost").alias("cost"),
        F.count(F.lit(1)).alias("parts"),
        F.sum("first").alias("firsts"),
    )
    return cube.select(
        F.concat_ws(",", *[F.when(F.col(f"no_{d}") == 1, F.lit(d)) for d in CUBE_DIMENSIONS]).alias("totalled"),
        *CUBE_DIMENSIONS,
        as_money(F.col("rev")).alias("revenue"),
        as_money(F.col("rev") - F.col("cost")).alias("profit"),
        F.when(F.col("no_category") == 1, F.col("firsts")).otherwise(F.col("parts")).cast("bigint").alias("orders"),
    )


def _money(name: str) -> Column:
    return as_money(F.col(name))


def category_revenue_of(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("category").agg(F.sum("line_total").alias("rev"), F.sum("line_cost").alias("cost"))
    return g.select("category", _money("rev").alias("revenue"), as_money(F.col("rev") - F.col("cost")).alias("profit"))


def category_margin_of(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("category").agg(F.sum("line_total").alias("rev"), F.sum("line_cost").alias("cost"))
    everything = Window.partitionBy()
    total_rev = F.sum("rev").over(everything)
    total_profit = total_rev - F.sum("cost").over(everything)
    return g.select(
        "category",
        round_fraction(safe_ratio(F.col("rev") - F.col("cost"), F.col("rev"))).alias("margin"),
        round_fraction(safe_ratio(total_profit, total_rev)).alias("overall_margin"),
    )


def product_revenue_cost_of(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("product_name").agg(F.sum("line_total").alias("rev"), F.sum("line_cost").alias("cost"))
    return g.select("product_name", _money("rev").alias("revenue"), _money("cost").alias("cost"))


def kpis_of(sales: DataFrame) -> DataFrame:
    g = sales.agg(F.sum("line_total").alias("rev"), F.sum("line_cost").alias("cost"))
    profit = F.col("rev") - F.col("cost")
    return g.select(
        _money("rev").alias("revenue"),
        as_money(profit).alias("profit"),
        round_fraction(safe_ratio(profit, F.col("rev"))).alias("margin"),
    )


def _monthly(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_label("order_date").alias("year_month")).agg(F.sum("line_total").alias("rev"))


def monthly_trend_of(sales: DataFrame) -> DataFrame:
    last3 = Window.orderBy(F.col("year_month").asc_nulls_first()).rowsBetween(-2, 0)
    return _monthly(sales).select(
        "year_month",
        _money("rev").alias("revenue"),
        as_money(mean_of(F.sum("rev").over(last3), F.count("rev").over(last3))).alias("rolling_3m_avg"),
    )


def status_funnel_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_distinct("order_id").cast("bigint").alias("order_count"),
    )


def region_revenue_of(sales: DataFrame) -> DataFrame:
    g = sales.groupBy(F.col("customer_region").alias("region")).agg(F.sum("line_total").alias("rev"))
    return g.select("region", _money("rev").alias("revenue"))


def mom_growth_of(sales: DataFrame) -> DataFrame:
    prev = F.lag("rev").over(Window.orderBy(F.col("year_month").asc_nulls_first()))
    return _monthly(sales).select(
        "year_month",
        _money("rev").alias("revenue"),
        as_money(prev).alias("prev_revenue"),
        round_fraction(safe_ratio(F.col("rev") - prev, prev)).alias("mom_growth"),
    )


def ltv_by_tier_of(sales: DataFrame) -> DataFrame:
    per_customer = sales.groupBy("customer_id", "loyalty_tier").agg(F.sum("line_total").alias("ltv"))
    q = exact_quantiles(
        per_customer,
        "ltv",
        [0.0, 0.25, 0.5, 0.75, 1.0],
        ["min_ltv", "q1", "median", "q3", "max_ltv"],
        by=["loyalty_tier"],
    )
    # Customers without a priced line have no quantile value but count.
    tiers = per_customer.groupBy(F.col("loyalty_tier").alias("_tier")).agg(F.count(F.lit(1)).alias("customers"))
    return tiers.join(q, F.col("_tier").eqNullSafe(F.col("loyalty_tier")), "left").select(
        F.col("_tier").alias("loyalty_tier"),
        F.col("customers").cast("bigint"),
        *[as_money(F.col(c)).alias(c) for c in ["min_ltv", "q1", "median", "q3", "max_ltv"]],
    )


def channel_revenue_of(sales: DataFrame, which: str = "customer") -> DataFrame:
    if which not in ("customer", "order"):
        raise ValueError("which must be 'customer' or 'order'")
    column = "customer_channel" if which == "customer" else "order_channel"
    g = sales.groupBy(F.col(column).alias("channel")).agg(F.sum("line_total").alias("rev"))
    return g.select("channel", _money("rev").alias("revenue"))


def top_customers_of(sales: DataFrame, n: int = 20) -> DataFrame:
    per_customer = sales.groupBy("customer_id", "customer_name").agg(
        F.sum("line_total").alias("rev"), F.count_distinct("order_id").alias("orders")
    )
    order = [F.col("rev").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    # Every customer ranked above a top row is itself a top row, so ranking
    # the n kept rows gives their rank among all customers.
    rank = F.rank().over(Window.orderBy(F.col("rev").desc_nulls_last()))
    return top.select(
        rank.cast("int").alias("ltv_rank"),
        F.col("customer_name").alias("customer"),
        _money("rev").alias("ltv"),
        F.col("orders").cast("bigint").alias("orders"),
        as_money(mean_of(F.col("rev"), F.col("orders"))).alias("aov"),
        "customer_id",
        "rev",
    ).orderBy(*order).drop("customer_id", "rev")


def dash_category_revenue(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Revenue and profit per category for the filtered sales."""
    return category_revenue_of(filter_sales(spark, source, **filters))


def dash_category_margin(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Margin fraction per category with the overall margin as a reference line."""
    return category_margin_of(filter_sales(spark, source, **filters))


def dash_product_revenue_cost(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Revenue and cost per product name for the filtered sales."""
    return product_revenue_cost_of(filter_sales(spark, source, **filters))


def dash_kpis(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """One row: revenue, profit and margin fraction of the filtered sales."""
    return kpis_of(filter_sales(spark, source, **filters))


def dash_monthly_trend(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Monthly revenue with a three-row moving average."""
    return monthly_trend_of(filter_sales(spark, source, **filters))


def dash_status_funnel(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Lines and distinct orders per order status."""
    return status_funnel_of(filter_sales(spark, source, **filters))


def dash_region_revenue(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Revenue per customer region."""
    return region_revenue_of(filter_sales(spark, source, **filters))


def dash_mom_growth(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Month-over-month revenue growth fraction over all selected regions."""
    return mom_growth_of(filter_sales(spark, source, **filters))


def dash_ltv_by_tier(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Distribution of per-customer revenue within each loyalty tier."""
    return ltv_by_tier_of(filter_sales(spark, source, **filters))


def dash_channel_revenue(spark: SparkSession, source: Source, which: str = "customer", **filters) -> DataFrame:
    """Revenue per channel: the customer's (default) or the order's."""
    return channel_revenue_of(filter_sales(spark, source, **filters), which)


def dash_top_customers(spark: SparkSession, source: Source, n: int = 20, **filters) -> DataFrame:
    """The customers with the highest revenue in the filtered sales, ranked."""
    return top_customers_of(filter_sales(spark, source, **filters), n)


DATASETS = {
    "dash_category_revenue": category_revenue_of,
    "dash_category_margin": category_margin_of,
    "dash_product_revenue_cost": product_revenue_cost_of,
    "dash_kpis": kpis_of,
    "dash_monthly_trend": monthly_trend_of,
    "dash_status_funnel": status_funnel_of,
    "dash_region_revenue": region_revenue_of,
    "dash_mom_growth": mom_growth_of,
    "dash_ltv_by_tier": ltv_by_tier_of,
    "dash_channel_revenue": channel_revenue_of,
    "dash_top_customers": top_customers_of,
}
