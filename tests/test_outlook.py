"""Estimates must beat simple guesses on held-out days, and must not know what comes after a cut-off."""

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import duck_rows
from tillroll.plans import outlook
from tillroll.sources import as_tables

LIVE = "status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')"


def log_loss(pairs):
    return -sum(math.log(p if y else 1 - p) for y, p in pairs) / len(pairs)


def constant_loss(pairs):
    share = sum(y for y, _ in pairs) / len(pairs)
    return log_loss([(y, share) for y, _ in pairs])


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_churn_outcomes_and_scores(spark, odd):
    rows = outlook.customer_churn_risk(spark, odd).collect()
    sql = f"""
    WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers WHERE {LIVE} AND customer_id IN (SELECT customer_id FROM customers)),
    cuts AS (SELECT DATE '2024-12-31' AS cutoff UNION ALL SELECT DATE '2024-10-02')
    SELECT cutoff, customer_id, max(order_date) FILTER (WHERE order_date <= cutoff) AS last_order,
           CASE WHEN cutoff < DATE '2024-12-31' THEN count(*) FILTER (WHERE order_date > cutoff AND order_date <= cutoff + 90) = 0 END
    FROM o, cuts GROUP BY cutoff, customer_id HAVING count(*) FILTER (WHERE order_date <= cutoff) > 0"""
    _, want = duck_rows(odd, sql)
    assert {tuple(r)[:4] for r in rows} == set(want) and len(rows) == len(want)
    pairs = [(r.churned, r.churn_risk) for r in rows if r.churned is not None]
    assert len(pairs) > 1000 and log_loss(pairs) < constant_loss(pairs)


def test_scores_ignore_what_comes_later(spark, odd):
    tables = as_tables(spark, odd)
    before = outlook.customer_churn_risk(spark, tables).where("cutoff = '2024-10-02'")
    headers = tables["order_headers"]
    cut = tables.with_table("order_headers", headers.where((F.col("order_date") <= "2024-10-02") | (F.col("order_id") % 7 == 0)))
    after = outlook.customer_churn_risk(spark, cut).where("cutoff = '2024-10-02'")
    risks = [{r.customer_id: r.churn_risk for r in df.collect()} for df in (before, after)]
    assert risks[0].keys() == risks[1].keys() and all(math.isclose(risks[0][c], risks[1][c], rel_tol=1e-6) for c in risks[0])


def test_return_counts_reasons_and_chances(spark, odd):
    found = {r.product_id: r for r in outlook.product_return_risk(spark, odd).collect()}
    lines = """WITH l AS (SELECT DISTINCT i.item_id, i.product_id, h.order_date FROM order_items i JOIN order_headers h USING (order_id)
                          WHERE h.status IN ('Delivered', 'Returned'))"""
    _, counts = duck_rows(odd, lines + " SELECT product_id, count(*), count(*) FILTER (WHERE item_id IN (SELECT item_id FROM item_returns)) FROM l GROUP BY 1")
    _, reasons = duck_rows(odd, lines + """, n AS (SELECT product_id, lower(trim(reason)) AS reason, count(*) AS n FROM l JOIN item_returns USING (item_id)
        WHERE reason IS NOT NULL GROUP BY 1, 2) SELECT product_id, arg_min(reason, (-n, reason)) FROM n GROUP BY 1""")
    counts, reasons = {p: (n, r) for p, n, r in counts}, dict(reasons)
    for p, r in found.items():
        assert (r.lines, r.returned_lines) == counts.get(p, (0, 0)) and r.main_reason == reasons.get(p)
        assert 0 < r.return_risk < 1 and 0 < r.test_risk < 1
    _, later = duck_rows(odd, lines + " SELECT product_id, item_id IN (SELECT item_id FROM item_returns) FROM l WHERE order_date >= DATE '2024-07-01'")
    pairs = [(y, found[p].test_risk) for p, y in later if p in found]
    assert len(pairs) > 5000 and log_loss(pairs) < constant_loss(pairs)


def test_unsold_products_take_after_their_category(spark):
    frame = spark.createDataFrame
    products = [(p, 1 if p < 20 else 2) for p in range(40)]  # of category 1 nearly half comes back, of category 2 little
    sold = [(p * 100 + i, p) for p, _ in products[1:-1] for i in range(60)]
    tables = {
        "products": frame(products, "product_id bigint, category_id bigint"),
        "order_headers": frame([(1, "Delivered", "2024-01-01")], "order_id bigint, status string, order_date string").withColumn("order_date", F.col("order_date").cast("date")),
        "order_items": frame([(i, 1, p) for i, p in sold], "item_id bigint, order_id bigint, product_id bigint"),
        "item_returns": frame([(i, " Damaged") for i, p in sold if i % (2 if p < 20 else 20) == 1], "item_id bigint, reason string"),
    }
    found = {r.product_id: r for r in outlook.product_return_risk(spark, tables).collect()}
    assert found[0].lines == 0 and found[0].return_risk == pytest.approx(0.5, abs=0.03) and found[39].return_risk == pytest.approx(0.05, abs=0.02)
    assert found[1].main_reason == "damaged" and found[39].main_reason is None


def test_forecast_demand_beats_repeating_the_last_period(spark, odd):
    rows = outlook.reorder_points(spark, odd).collect()
    sold = f"""SELECT product_id, sum(quantity) FROM (SELECT DISTINCT item_id, order_id, product_id, quantity FROM order_items) i
        JOIN (SELECT DISTINCT order_id, order_date FROM order_headers WHERE {LIVE}) h USING (order_id) WHERE order_date > DATE '%s' AND order_date <= DATE '%s' GROUP BY 1"""
    units, earlier = (dict(duck_rows(odd, sold % days)[1]) for days in (("2024-12-01", "2024-12-31"), ("2024-11-01", "2024-12-01")))
    _, products = duck_rows(odd, "SELECT product_id, stock_qty, lead_time_days FROM products LEFT JOIN suppliers USING (supplier_id)")
    assert sorted(map(str, ((r.product_id, r.stock_qty, r.lead_time_days) for r in rows))) == sorted(map(str, products))
    assert all(r.test_units == units.get(r.product_id, 0) and r.daily_demand >= 0 for r in rows)
    error = sum(abs(r.test_forecast - r.test_units) for r in rows)
    assert error < sum(abs(earlier.get(r.product_id, 0) - r.test_units) for r in rows)
    for r in rows:
        assert r.reorder_point == (None if r.lead_time_days is None else pytest.approx(r.daily_demand * r.lead_time_days))
        assert r.days_of_cover == (None if r.stock_qty is None else pytest.approx(r.stock_qty / r.daily_demand))


def test_estimates_without_any_sales(spark, odd):
    empty = as_tables(spark, {n: t.limit(0) if n in ("order_headers", "order_items", "item_returns") else t for n, t in ((n, as_tables(spark, odd)[n]) for n in ("products", "suppliers", "customers", "order_headers", "order_items", "item_returns"))})
    assert outlook.customer_churn_risk(spark, empty).count() == 0
    assert all(0 < r.return_risk < 1 and r.lines == 0 for r in outlook.product_return_risk(spark, empty).collect())
    assert all(r.daily_demand == 0 and r.days_of_cover is None for r in outlook.reorder_points(spark, empty).collect())
