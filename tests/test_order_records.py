"""Jobs on what lines earned, how orders moved and where records contradict each other."""

import datetime
import os
from decimal import Decimal

import pytest

from oracle import assert_same
from tillroll.plans import fulfilment, sourcing
from tillroll.plans.sql import statement

JOBS = {
    "net_line_profit": sourcing.net_line_profit,
    "sourcing_savings": sourcing.sourcing_savings,
    "status_step_times": fulfilment.status_step_times,
    "reconcile_order_records": fulfilment.reconcile_order_records,
}


@pytest.mark.parametrize("name", list(JOBS))
@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_job_matches_sql(spark, tables, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(JOBS[name](spark, folder), folder, statement(name), ordered=False)


def test_shares_of_an_order_add_up_to_the_cent(spark):
    money = lambda *values: [None if v is None else Decimal(v) for v in values]
    orders = [(1, "Shipped", *money("10", "1.00")), (2, "Cancelled", *money("0", "5")), (3, "Pending", None, None)]
    lines = [(i, 1, i, *money("3.33", "1")) for i in (1, 2, 3)] + [(4, 1, 4, *money("0", "1")), (5, 2, 5, *money("9", "1")), (6, 3, 6, *money("2", None))]
    tables = {
        "order_headers": spark.createDataFrame(orders * 2, "order_id bigint, status string, discount_pct decimal(5,2), shipping_cost decimal(8,2)"),
        "order_items": spark.createDataFrame(lines * 2, "item_id bigint, order_id bigint, product_id bigint, line_total decimal(12,2), line_cost decimal(12,2)"),
    }
    found = {r.item_id: tuple(map(str, r[4:])) for r in sourcing.net_line_profit(spark, tables).collect()}
    # Discounts add up as 0.33, 0.67, 1.00 and shipping as 0.33, 0.67, 1.00.
    assert found == {1: ("0.33", "0.33", "1.67"), 2: ("0.34", "0.34", "1.65"), 3: ("0.33", "0.33", "1.67"), 6: ("0.00", "0.00", "None")}


def test_each_contradiction_is_found_and_sound_orders_are_not(spark):
    day = datetime.date.fromisoformat
    time = datetime.datetime.fromisoformat
    orders = [(1, " delivered", day("2024-01-03")), (2, "Pending", None), (3, "Shipped", day("2024-01-04")), (4, None, None)]
    log = [
        (1, 1, "Shipped", time("2024-01-03 09:00")),
        (2, 1, "Delivered", time("2024-01-05 09:00")),
        (3, 3, "Shipped", time("2024-01-03 09:00")),
        (4, 3, "Delivered", time("2024-01-03 09:00")),  # a tie in time: the greater id is the latest
        (5, 4, "Delivered", time("2024-01-05 23:00")),
    ]
    lines = [(1, 1, 2), (3, 3, 1), (4, 4, 1)]
    returns = [(1, 1, 1, day("2024-01-05")), (2, 1, 1, None), (3, 3, 2, None), (4, 4, None, day("2024-01-04"))]
    tables = {
        "order_headers": spark.createDataFrame(orders, "order_id bigint, status string, shipped_date date"),
        "status_history": spark.createDataFrame(log, "change_id bigint, order_id bigint, status string, changed_at timestamp_ntz"),
        "order_items": spark.createDataFrame(lines, "item_id bigint, order_id bigint, quantity int"),
        "item_returns": spark.createDataFrame(returns, "return_id bigint, item_id bigint, quantity int, returned_at date"),
    }
    found = {tuple(r) for r in fulfilment.reconcile_order_records(spark, tables).collect()}
    assert found == {(2, "no_lines"), (3, "status_differs"), (3, "shipped_date_differs"), (3, "over_returned"), (4, "returned_undelivered")}
