import math

import pytest

from oracle import assert_same, duck_rows
from tillroll.plans import insights
from tillroll.plans.sql import statement

EXACT = {
    "discount_band_revenue": (insights.discount_band_revenue, True),
    "payment_mix_by_month": (insights.payment_mix_by_month, True),
    "hot_key_product_revenue": (insights.hot_key_product_revenue, False),
    "category_yoy_growth": (insights.category_yoy_growth, True),
    "basket_size_distribution": (insights.basket_size_distribution, True),
    "repeat_customer_rate": (insights.repeat_customer_rate, True),
    "cohort_retention": (insights.cohort_retention, True),
    "pareto_revenue_share": (insights.pareto_revenue_share, True),
    "customer_360": (insights.customer_360, False),
    "stock_cover_days": (insights.stock_cover_days, False),
    "supplier_cost_variance": (insights.supplier_cost_variance, False),
    "fulfilment_lag_percentiles": (insights.fulfilment_lag_percentiles, True),
    "frequent_product_pairs": (insights.frequent_product_pairs, False),
}


@pytest.mark.parametrize("name", list(EXACT))
def test_insight_matches_sql(spark, sf001, name):
    job, ordered = EXACT[name]
    assert_same(job(spark, sf001), sf001, statement(name), ordered=ordered)


def test_cohort_month_zero_retains_everyone(spark, sf001):
    rows = insights.cohort_retention(spark, sf001).where("months_since = 0").collect()
    assert rows and all(float(r.retention) == 1.0 for r in rows)


LIVE = """WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, line_total FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date FROM oi JOIN oh ON oi.order_id = oh.order_id)
"""


def test_approx_distinct_customers_within_bound(spark, sf001):
    _, exact = duck_rows(sf001, LIVE + "SELECT strftime(order_date, '%Y-%m'), COUNT(DISTINCT customer_id) FROM lines WHERE customer_id IS NOT NULL GROUP BY 1")
    truth = dict(exact)
    got = {r.year_month: r.customers_est for r in insights.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(truth)
    for month, n in truth.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_approx_top_products_within_bound(spark, sf001):
    _, exact = duck_rows(sf001, LIVE + "SELECT product_id, SUM(quantity) FROM lines GROUP BY 1 ORDER BY 2 DESC")
    total = sum(u for _, u in exact)
    truth = dict(exact)
    got = {r.product_id: r.units_est for r in insights.approx_top_products(spark, sf001).collect()}
    assert len(got) == min(20, len(truth))
    twentieth = exact[19][1]
    for pid, est in got.items():
        assert abs(est - truth[pid]) <= 0.001 * total
    for pid, units in exact:
        if units > twentieth + 0.002 * total:
            assert pid in got


def _rank_ok(values, estimate, p):
    m = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == estimate]
    return any(abs(r - p * m) <= 0.01 * m + 1 for r in ranks)


def test_approx_ltv_quartiles_within_bound(spark, sf001):
    _, rows = duck_rows(sf001, LIVE + "SELECT cu.loyalty_tier, SUM(l.line_total) FROM lines l JOIN customers cu ON l.customer_id = cu.customer_id GROUP BY cu.customer_id, cu.loyalty_tier")
    by_tier = {}
    for tier, ltv in rows:
        by_tier.setdefault(tier, []).append(ltv)
    got = insights.approx_ltv_quartiles_by_tier(spark, sf001).collect()
    assert {r.loyalty_tier for r in got} == set(by_tier)
    for r in got:
        values = by_tier[r.loyalty_tier]
        assert r.customers == len(values)
        for p, est in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(values, est, p)


def test_approx_days_to_ship_within_bound(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT DISTINCT order_id, status, shipped_date - order_date FROM order_headers WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL")
    by_status = {}
    for _, status, days in rows:
        by_status.setdefault(status, []).append(days)
    got = insights.approx_days_to_ship_percentiles(spark, sf001).collect()
    assert {r.status for r in got} == set(by_status)
    for r in got:
        values = by_status[r.status]
        assert r.orders == len(values)
        assert _rank_ok(values, r.p50_days, 0.5) and _rank_ok(values, r.p90_days, 0.9)


def _brute_pairs(baskets, min_orders):
    counts = {}
    for products in baskets.values():
        items = sorted(set(products))
        for i, a in enumerate(items):
            for b in items[i + 1 :]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("big_baskets", [2, 6])
def test_frequent_pairs_with_big_baskets_match_brute_force(spark, big_baskets):
    # Made-up baskets: many small ones and a few with every product, fewer or
    # more of them than the threshold; chunks of 3 products deal them into parts.
    baskets = {o: [o % 7 + 1, (o * 3) % 7 + 1, (o * 5) % 11 + 1] for o in range(1, 121)}
    for o in range(1000, 1000 + big_baskets):
        baskets[o] = list(range(1, 150))
    baskets[2000] = [1, 1, 2]  # a repeated line counts once
    headers = spark.createDataFrame([(o, "Delivered") for o in baskets] + [(3000, "Cancelled")], "order_id long, status string")
    items = [(i, o, p) for i, (o, p) in enumerate(((o, p) for o, ps in baskets.items() for p in ps), 1)]
    items.append((99999, 3000, 1))
    frames = {
        "order_headers": headers,
        "order_items": spark.createDataFrame(items, "item_id long, order_id long, product_id long"),
    }
    want = _brute_pairs(baskets, 5)
    got = {
        (r.product_a, r.product_b): r.orders
        for r in insights.frequent_product_pairs(spark, frames, min_orders=5, chunk=3).collect()
    }
    assert got == want
