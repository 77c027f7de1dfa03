"""Order lines that are joined once for several reports."""

import datetime
import uuid

from pyspark.sql import functions as F

from tillroll.operators.lines import order_lines, per_order, with_joined_lines
from tillroll.plans.sales import LINE_COLUMNS
from tillroll.sources import Tables


def _tables(spark):
    day = datetime.date(2024, 3, 1)
    headers = [(i, day, s, "Web", i % 3 or None, 1) for i, s in enumerate(["Delivered", "Cancelled", None, "Shipped"] * 5)]
    items = [(n, n % 22, n % 7, 2, 1.5 * n, 1.0 * n) for n in range(60)]  # orders 20 and 21 have no header
    return Tables(spark, None, {
        "order_headers": spark.createDataFrame(headers + headers[:4], "order_id int, order_date date, status string, channel string, customer_id int, employee_id int"),
        "order_items": spark.createDataFrame(items + items[:9], "item_id int, order_id int, product_id int, quantity int, line_total double, line_cost double"),
    })


def test_joined_lines_are_those_of_each_report_and_are_not_shuffled_again(spark, tmp_path):
    tables, name = _tables(spark), f"lines_{uuid.uuid4().hex}"
    joined = with_joined_lines(tables, name, str(tmp_path / "lines"))
    for live_only in (True, False):
        rows = lambda t: sorted(map(str, order_lines(t, LINE_COLUMNS, ("status", "customer_id"), live_only).select("item_id", "order_id", *LINE_COLUMNS, "status", "customer_id").collect()))
        assert rows(joined) == rows(tables) != []
    plan = per_order(order_lines(joined, LINE_COLUMNS, ("order_date",)), ["order_date"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    # Replaced headers are joined anew.
    none = joined.with_table("order_headers", tables["order_headers"].where(F.lit(False)))
    assert order_lines(none).isEmpty()
    spark.sql(f"DROP TABLE {name}")
