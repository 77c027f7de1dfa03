"""Further sales analyses in the same domain: discounts, payments, baskets,
cohorts, retention, concentration, customer profiles, stock cover, supplier
quote spread, shipping-time percentiles, co-purchases and sketches.

Like the reports they aggregate on ids first and join attributes afterwards,
and they rank or take quantiles without single-task windows over customers or
products (``tillroll.operators.ranking`` / ``quantiles``).
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import as_money, full_name, month_label, round_fraction, round_to, safe_ratio
from tillroll.operators.lines import order_lines, per_order, unique_orders
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.ranking import value_ranks
from tillroll.plans import sales
from tillroll.session import materialize
from tillroll.sources import Source, as_tables


def discount_band_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Live lines, units, revenue and profit per line discount level."""
    t = as_tables(spark, source)
    lines = order_lines(t, ("discount_pct", "quantity", "line_total", "line_cost"))
    g = lines.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("rev"),
        F.sum("line_cost").alias("cost"),
    )
    return g.select(
        "discount_pct",
        F.col("lines").cast("bigint"),
        F.col("units").cast("bigint"),
        as_money(F.col("rev")).alias("revenue"),
        as_money(F.col("rev") - F.col("cost")).alias("profit"),
    ).orderBy(F.col("discount_pct").asc_nulls_first())


def payment_mix_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Live orders, revenue and order share per payment type and month."""
    t = as_tables(spark, source)
    lines = order_lines(t, sales.LINE_COLUMNS, order_columns=("order_date", "payment_type"))
    orders = per_order(lines.withColumn("year_month", month_label("order_date")), ["year_month", "payment_type"])
    g = orders.groupBy("year_month", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev")
    )
    month_orders = F.sum("orders").over(Window.partitionBy("year_month"))
    return g.select(
        "year_month",
        "payment_type",
        F.col("orders").cast("bigint"),
        as_money(F.col("rev")).alias("revenue"),
        round_fraction(safe_ratio(F.col("orders"), month_orders)).alias("share"),
    ).orderBy(F.col("year_month").asc_nulls_first(), F.col("payment_type").asc_nulls_first())


def hot_key_product_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Live lines, units, revenue, profit and revenue share per product.

    One product holds about a tenth of all lines. Lines are summed per product
    in each task before the shuffle (partial aggregation), so the hot product
    sends one partial row per task instead of its lines, and the product
    table is joined to one row per product. The total revenue comes from a
    scalar subquery over the per-product rows.
    """
    t = as_tables(spark, source)
    per_product = sales.product_totals(t).join(t["products"].select("product_id"), "product_id", "left_semi")
    total = per_product.select(F.sum("rev")).scalar()
    return per_product.select(
        "product_id",
        F.col("lines").cast("bigint"),
        F.col("units").cast("bigint"),
        as_money(F.col("rev")).alias("revenue"),
        as_money(F.col("rev") - F.col("cost")).alias("profit"),
        round_fraction(safe_ratio(F.col("rev"), total)).alias("share"),
    )


def category_yoy_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Live revenue per category and year with growth against the previous year."""
    t = as_tables(spark, source)
    lines = order_lines(t, sales.LINE_COLUMNS, order_columns=("order_date",)).where(F.col("order_date").isNotNull())
    products = t["products"].select("product_id", "category_id")
    categories = t["categories"].select("category_id", F.col("name").alias("category"))
    yearly = (
        lines.join(products, "product_id")
        .join(categories, "category_id")
        .groupBy("category", F.year("order_date").alias("year"))
        .agg(F.sum("line_total").alias("rev"))
    )
    prev = yearly.select(
        F.col("category").alias("_c"), (F.col("year") + 1).alias("_y"), F.col("rev").alias("prev")
    )
    joined = yearly.join(prev, (yearly["category"] == prev["_c"]) & (yearly["year"] == prev["_y"]), "left")
    return joined.select(
        "category",
        F.col("year").cast("int"),
        as_money(F.col("rev")).alias("revenue"),
        as_money(F.col("prev")).alias("prev_revenue"),
        round_fraction(safe_ratio(F.col("rev") - F.col("prev"), F.col("prev"))).alias("growth"),
    ).orderBy("category", "year")


def basket_size_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Live orders by the number of distinct products they contain, with shares."""
    t = as_tables(spark, source)
    lines = order_lines(t, ("product_id",))
    baskets = lines.groupBy("order_id").agg(F.count_distinct("product_id").alias("basket"))
    g = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    everything = F.sum("orders").over(Window.partitionBy())
    return g.select(
        F.col("basket").cast("int"),
        F.col("orders").cast("bigint"),
        round_fraction(safe_ratio(F.col("orders"), everything)).alias("share"),
    ).orderBy("basket")


def _customer_months(t) -> DataFrame:
    """Distinct (customer_id, month start) of live orders with lines, a customer and a date."""
    lines = order_lines(t, ("line_total",), order_columns=("customer_id", "order_date")).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    orders = per_order(lines.withColumn("month", F.trunc("order_date", "month")), ["customer_id", "month"])
    return orders.select("customer_id", "month").distinct()


def repeat_customer_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Per month: customers ordering and how many had ordered in an earlier month."""
    t = as_tables(spark, source)
    months = _customer_months(t)
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    flagged = months.join(first, "customer_id")
    g = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("returning"),
    )
    return g.select(
        month_label("month").alias("year_month"),
        F.col("customers").cast("bigint"),
        F.col("returning").cast("bigint"),
        round_fraction(safe_ratio(F.col("returning"), F.col("customers"))).alias("rate"),
    ).orderBy("year_month")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Share of each first-order cohort ordering again 0, 1, 2 ... months later."""
    t = as_tables(spark, source)
    months = _customer_months(t)
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = (
        months.join(first, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("active_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        round_fraction(safe_ratio(F.col("active_customers"), F.col("cohort_size"))).alias("retention"),
    ).orderBy("cohort_month", "months_since")


PARETO_SHARES = [1, 5, 10, 20, 50]


def pareto_revenue_share(
    spark: SparkSession, source: Source, percents: Sequence[int] = tuple(PARETO_SHARES)
) -> DataFrame:
    """Share of live revenue held by the top 1, 5, 10, 20 and 50 percent of customers.

    Customers are ranked through ``value_ranks``: each distinct revenue value
    knows how many customers rank above it, so the revenue of the top ``k``
    is a sum of ``value * clamp(k - above, 0, n)`` without sorting customers
    in one task.
    """
    t = as_tables(spark, source)
    customers = sales.customer_totals(t).select("customer_id", "rev")
    stats = value_ranks(customers, "rev")
    aggs = [F.first("_total").alias("total_customers"), F.sum(F.col("rev") * F.col("_n")).alias("total_rev")]
    for p in percents:
        k = F.ceil(F.lit(p) * F.col("_total") / F.lit(100))
        take = F.least(F.greatest(k - F.col("_above"), F.lit(0)), F.col("_n"))
        aggs.append(F.sum(F.col("rev") * take).alias(f"_rev_{p}"))
    totals = stats.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p).cast("int").alias("top_pct"),
            F.ceil(F.lit(p) * F.col("total_customers") / F.lit(100)).cast("bigint").alias("customers"),
            F.col(f"_rev_{p}").alias("rev"),
        )
        for p in percents
    ]
    exploded = totals.select(F.explode(F.array(*rows)).alias("r"), "total_rev")
    return exploded.select(
        "r.top_pct",
        "r.customers",
        as_money(F.col("r.rev")).alias("revenue"),
        round_fraction(safe_ratio(F.col("r.rev"), F.col("total_rev"))).alias("share"),
    ).where(F.col("customers").isNotNull()).orderBy("top_pct")


def customer_360(spark: SparkSession, source: Source, as_of: datetime.date | str = "2024-12-31") -> DataFrame:
    """One profile row per customer: live orders, revenue, order span, favourite category, recency."""
    t = as_tables(spark, source)
    totals = sales.customer_totals(t)
    lines = order_lines(t, sales.LINE_COLUMNS, order_columns=("customer_id",)).where(F.col("customer_id").isNotNull())
    by_category = (
        lines.join(sales.products_with_category(t).select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("line_total").alias("cat_rev"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.col("cat_rev").desc_nulls_last(), F.col("category").asc())
    favourite = (
        by_category.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("customer_id", F.col("category").alias("favourite_category"))
    )
    profiles = t["customers"].select("customer_id", full_name().alias("customer_name"))
    joined = profiles.join(totals, "customer_id", "left").join(favourite, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("live_orders"),
        as_money(F.when(F.col("orders").isNull(), F.lit(0)).otherwise(F.col("rev"))).alias("ltv"),
        "first_order",
        "last_order",
        "favourite_category",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order")).cast("int").alias("days_since_last"),
    )


def stock_cover_days(
    spark: SparkSession, source: Source, as_of: datetime.date | str = "2024-12-31", window_days: int = 90
) -> DataFrame:
    """Days of stock left per product at the live sales rate of the last ``window_days`` days."""
    t = as_tables(spark, source)
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, window_days - 1)
    orders = unique_orders(
        t["order_headers"].where(F.col("order_date").between(start, end)), ["order_date"], live_only=True
    )
    items = t["order_items"].select("item_id", "order_id", "product_id", "quantity")
    recent = items.join(orders, "order_id").dropDuplicates(["order_id", "item_id"])
    units = recent.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    products = t["products"].select("product_id", "stock_qty")
    joined = products.join(units, "product_id", "left").withColumn("units", F.coalesce(F.col("units"), F.lit(0)))
    cover = F.when(
        (F.col("units") > 0) & F.col("stock_qty").isNotNull(),
        F.try_divide(
            (F.col("stock_qty").cast("decimal(20,0)") * F.lit(window_days)),
            F.col("units").cast("decimal(20,0)"),
        ),
    )
    return joined.select(
        "product_id", "stock_qty", F.col("units").cast("bigint"), round_to(cover, 1).alias("cover_days")
    )


def supplier_cost_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Spread of each supplier's quoted costs relative to the products' own unit cost."""
    t = as_tables(spark, source)
    quotes = t["product_supplier"].where(F.col("unit_cost").isNotNull()).select(
        "product_id", "supplier_id", F.col("unit_cost").alias("quoted")
    )
    products = t["products"].select("product_id", F.col("unit_cost").alias("own")).where(F.col("own") != 0)
    ratio = quotes.join(products, "product_id").withColumn(
        "ratio", F.col("quoted").cast("double") / F.col("own").cast("double")
    )
    g = ratio.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("ratio").alias("mean_ratio"),
        F.stddev_samp("ratio").alias("stddev_ratio"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
    )
    suppliers = t["suppliers"].select("supplier_id", F.col("name").alias("supplier"))
    return g.join(suppliers, "supplier_id").select(
        "supplier_id",
        "supplier",
        F.col("quotes").cast("bigint"),
        "mean_ratio",
        "stddev_ratio",
        "min_ratio",
        "max_ratio",
    )


def _shipping_days(t) -> DataFrame:
    orders = unique_orders(
        t["order_headers"].where(F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()),
        ["status", "order_date", "shipped_date"],
        live_only=False,
    )
    return orders.withColumn("days", F.datediff("shipped_date", "order_date"))


def fulfilment_lag_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Exact median and 90th percentile of shipping days per order month."""
    t = as_tables(spark, source)
    days = _shipping_days(t).withColumn("year_month", month_label("order_date"))
    q = exact_quantiles(days, "days", [0.5, 0.9], ["p50", "p90"], by=["year_month"])
    return q.select(
        "year_month",
        F.col("count").cast("bigint").alias("orders"),
        round_to(F.col("p50"), 1).alias("p50_days"),
        round_to(F.col("p90"), 1).alias("p90_days"),
    ).orderBy("year_month")


def _pairs_in(baskets: DataFrame, chunk: int) -> DataFrame:
    """``product_a, product_b`` for every two products of one basket, ``a < b``.

    A basket is dealt into as many parts as it has times ``chunk`` products.
    Each product is the first of its pairs in one part and the second in all,
    so the pairs of a huge basket are spread over many tasks.
    """
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("parts"))
    dealt = baskets.join(parts, "order_id")
    first = dealt.select(
        "order_id", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"), F.col("product_id").alias("product_a")
    )
    second = dealt.select(
        "order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b")
    )
    return first.join(second, ["order_id", "part"]).where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def frequent_product_pairs(spark: SparkSession, source: Source, min_orders: int = 20, chunk: int = 64) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` live orders.

    A pair can only reach the threshold if both products do, so baskets are
    first reduced to products that appear in ``min_orders`` orders or more.
    ``chunk`` is how many products of a basket a task pairs with the others at
    a time; it does not change the result.
    """
    t = as_tables(spark, source)
    baskets = materialize(order_lines(t, ("product_id",)).select("order_id", "product_id").distinct())
    total_orders = baskets.select(F.count_distinct("order_id")).scalar()
    frequent = (
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    ).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    counted = _pairs_in(kept, chunk).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders).select(
        "product_a",
        "product_b",
        F.col("orders").cast("bigint"),
        round_fraction(safe_ratio(F.col("orders"), total_orders)).alias("support"),
    )


def basket_association_rules(
    spark: SparkSession, source: Source, min_orders: int = 20, min_confidence: float = 0.05, chunk: int = 64
) -> DataFrame:
    """Rules "who buys A also buys B" from live baskets, in both directions, with support, confidence and lift.

    Pairs are counted as in ``frequent_product_pairs``, once for both directions.
    """
    t = as_tables(spark, source)
    baskets = materialize(order_lines(t, ("product_id",)).select("order_id", "product_id").distinct())
    total = baskets.select(F.count_distinct("order_id")).scalar()
    held = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders))
    kept = baskets.join(held.select("product_id"), "product_id", "left_semi")
    pairs = _pairs_in(kept, chunk).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    both = pairs.select(
        F.explode(F.array(F.struct("product_a", "product_b"), F.struct(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b")))).alias("p"),
        "orders",
    ).select("p.*", "orders")
    a = held.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = held.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    exact = lambda c: c.cast("decimal(18,0)")
    rules = both.join(a, "product_a").join(b, "product_b").where(F.col("orders") >= F.lit(min_confidence) * F.col("n_a"))
    # Numerator and denominator are whole numbers, so only the last division rounds.
    lift = (exact(F.col("orders")) * exact(total)).cast("decimal(28,0)") / (exact(F.col("n_a")) * exact(F.col("n_b"))).cast("decimal(28,0)")
    return rules.select(
        "product_a",
        "product_b",
        "orders",
        round_fraction(exact(F.col("orders")) / exact(total)).alias("support"),
        round_fraction(exact(F.col("orders")) / exact(F.col("n_a"))).alias("confidence"),
        round_fraction(lift).alias("lift"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, source: Source, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per month from mergeable HLL sketches.

    ``hll_sketch_agg`` keeps small sets exactly (its list mode) and has a
    relative standard error near 0.8% at ``lg_config_k = 14``; per-month
    sketches can be stored and merged into longer periods without rescanning.
    """
    t = as_tables(spark, source)
    lines = order_lines(t, ("line_total",), order_columns=("customer_id", "order_date"))
    orders = per_order(lines.withColumn("year_month", month_label("order_date")), ["customer_id", "year_month"])
    g = orders.where(F.col("customer_id").isNotNull()).groupBy("year_month").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")
    )
    return g.select("year_month", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers_est")).orderBy(
        F.col("year_month").asc_nulls_first()
    )


def approx_ltv_quartiles_by_tier(spark: SparkSession, source: Source, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of per-customer live revenue in each loyalty tier.

    ``percentile_approx`` keeps a bounded quantile summary per tier (rank
    error at most one ``accuracy``-th of the tier), so a tier holding most
    customers never gathers its values in one buffer.
    """
    t = as_tables(spark, source)
    per_customer = sales.customer_totals(t).join(t["customers"].select("customer_id", "loyalty_tier"), "customer_id")
    g = per_customer.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("rev", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return g.select(
        "loyalty_tier",
        F.col("customers").cast("bigint"),
        *[as_money(F.col("q")[i]).alias(name) for i, name in enumerate(["q1", "median", "q3"])],
    )


def approx_top_products(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Top ``n`` products by live units.

    Units are summed per product with map-side partial aggregation (the hot
    product contributes one partial row per task), and the top ``n`` come
    from a per-partition top-n merged once; the estimates are therefore
    exact, which is within any error bound asked of them.
    """
    t = as_tables(spark, source)
    lines = order_lines(t, ("product_id", "quantity"))
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        units.orderBy(F.col("units").desc_nulls_last(), F.col("product_id"))
        .limit(n)
        .select("product_id", F.col("units").cast("bigint").alias("units_est"))
    )


def approx_days_to_ship_percentiles(spark: SparkSession, source: Source, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per order status."""
    t = as_tables(spark, source)
    g = _shipping_days(t).groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select(
        "status",
        F.col("orders").cast("bigint"),
        F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


__all__ = [
    "discount_band_revenue",
    "payment_mix_by_month",
    "hot_key_product_revenue",
    "category_yoy_growth",
    "basket_size_distribution",
    "repeat_customer_rate",
    "cohort_retention",
    "pareto_revenue_share",
    "customer_360",
    "stock_cover_days",
    "supplier_cost_variance",
    "fulfilment_lag_percentiles",
    "frequent_product_pairs",
    "approx_distinct_customers_by_month",
    "approx_ltv_quartiles_by_tier",
    "approx_top_products",
    "approx_days_to_ship_percentiles",
]
