"""What order lines really earned, and what buying from another supplier would have saved."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import as_money
from tillroll.operators.lines import order_lines
from tillroll.sources import Source, as_tables

# Sums within one order; narrow enough for quotients exact far beyond a cent.
_ORDER_SUM = "decimal(14,2)"


def net_line_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Profit of each live line with a total above zero, after its share of the order's discount and shipping.

    An order's discount and shipping are rounded as they add up along its
    lines, and a line's share is the step between two such sums. So the shares
    of an order add up to the whole amount, whatever the rounding of each.
    """
    t = as_tables(spark, source)
    charged = t.with_table("order_items", t["order_items"].where("line_total > 0"))
    lines = order_lines(charged, ("product_id", "line_total", "line_cost"), order_columns=("discount_pct", "shipping_cost"))
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("item_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = lines.select(
        "*",
        F.sum("line_total").over(so_far).cast(_ORDER_SUM).alias("running"),
        F.sum("line_total").over(order).cast(_ORDER_SUM).alias("total"),
    )
    before = (F.col("running") - F.col("line_total")).cast(_ORDER_SUM)

    def discount(upto: Column) -> Column:
        return F.round(upto * F.coalesce("discount_pct", F.lit(0)) * F.lit(Decimal("0.01")), 2)

    def shipping(upto: Column) -> Column:
        return F.round(F.coalesce("shipping_cost", F.lit(0)).cast("decimal(8,2)") * upto / F.col("total"), 2)

    shared = summed.select(
        "*",
        as_money(discount(F.col("running")) - discount(before)).alias("order_discount"),
        as_money(shipping(F.col("running")) - shipping(before)).alias("shipping_share"),
    )
    net = F.col("line_total") - F.col("order_discount") - F.col("shipping_share") - F.col("line_cost")
    return shared.select(
        "item_id", "order_id", "product_id", "line_total", "order_discount", "shipping_share", as_money(net).alias("net_profit")
    )


def sourcing_savings(
    spark: SparkSession, source: Source, as_of: datetime.date = datetime.date(2024, 12, 31), days: int = 365
) -> DataFrame:
    """Per product the cheapest other supplier that delivers no later, and its saving on the units sold in the last ``days``.

    Offers without a cost or lead time don't count, and a product whose own
    supplier has no known lead time gets no offer. A negative saving means that
    even the best offer is dearer than the present cost.
    """
    t = as_tables(spark, source)
    lead = t["suppliers"].select("supplier_id", F.col("lead_time_days").alias("own_lead"))
    products = t["products"].select("product_id", "supplier_id", "unit_cost")
    limits = products.join(lead, "supplier_id").select("product_id", F.col("supplier_id").alias("own_supplier"), "own_lead")
    offers = t["product_supplier"].where("unit_cost is not null").join(t["suppliers"].select("supplier_id"), "supplier_id", "left_semi")
    best = (
        offers.join(limits, "product_id")
        .where("supplier_id != own_supplier and lead_time_days <= own_lead")
        .groupBy("product_id")
        .agg(F.min(F.struct("unit_cost", "lead_time_days", "supplier_id")).alias("best"))
    )
    last = F.lit(as_of)
    recent = t["order_headers"].where((F.col("order_date") > F.date_sub(last, days)) & (F.col("order_date") <= last))
    sold = order_lines(t.with_table("order_headers", recent), ("product_id", "quantity")).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    units = F.coalesce("units", F.lit(0).cast("bigint"))
    saving = (F.col("unit_cost") - F.col("best.unit_cost")) * units.cast("decimal(18,0)")
    return (
        products.join(best, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            units.alias("units"),
            F.col("best.supplier_id").alias("best_supplier_id"),
            F.col("best.unit_cost").alias("best_cost"),
            as_money(saving).alias("saving"),
        )
    )
