"""Jobs over price and status logs, subtotals and rules, against SQL and results worked out by hand."""

import datetime
import os
from decimal import Decimal

import pytest
from tillroll.plans import dashboards


def made_up_sales(spark, lines, prices=()):
    """Tables of one category and two products; a line is ``(order, product, day, quantity, total, discount)``."""
    day = datetime.date.fromisoformat
    money = lambda v: None if v is None else Decimal(v)
    orders = {o: d for o, _, d, *_ in lines}
    return {
        "order_headers": spark.createDataFrame([(o, "Shipped", d and day(d)) for o, d in orders.items()], "order_id bigint, status string, order_date date"),
        "order_items": spark.createDataFrame(
            [(i, o, p, q, money(t), money(pct)) for i, (o, p, _, q, t, pct) in enumerate(lines)],
            "item_id bigint, order_id bigint, product_id bigint, quantity int, line_total decimal(12,2), discount_pct decimal(5,2)",
        ),
        "products": spark.createDataFrame([(1, "A", 1), (2, "B", 1)], "product_id bigint, name string, category_id bigint"),
        "categories": spark.createDataFrame([(1, "Toys")], "category_id bigint, name string"),
        "product_prices": spark.createDataFrame(
            [(i, p, d and day(d), money(price), money(cost)) for i, p, d, price, cost in prices],
            "price_id bigint, product_id bigint, valid_from date, unit_price decimal(10,2), unit_cost decimal(10,2)",
        ),
    }


def test_cube_totals_equal_the_dashboard_cards(spark, sf0001):
    cards = dashboards.dash_kpis(spark, sf0001).first()
    total = dashboards.sales_cube(spark, sf0001).where("totalled = 'year_month,region,category'").collect()
    assert [(r.revenue, r.profit) for r in total] == [(cards.revenue, cards.profit)]
