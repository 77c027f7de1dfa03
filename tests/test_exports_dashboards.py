import pytest
from tillroll.plans import dashboards


DASH_JOBS = {
    "sales_wide": dashboards.sales_wide,
    "filter_sales": dashboards.filter_sales,
    "dash_category_revenue": dashboards.dash_category_revenue,
    "dash_category_margin": dashboards.dash_category_margin,
    "dash_product_revenue_cost": dashboards.dash_product_revenue_cost,
    "dash_kpis": dashboards.dash_kpis,
    "dash_monthly_trend": dashboards.dash_monthly_trend,
    "dash_status_funnel": dashboards.dash_status_funnel,
    "dash_region_revenue": dashboards.dash_region_revenue,
    "dash_mom_growth": dashboards.dash_mom_growth,
    "dash_ltv_by_tier": dashboards.dash_ltv_by_tier,
    "dash_channel_revenue": dashboards.dash_channel_revenue,
    "dash_top_customers": dashboards.dash_top_customers,
}


def test_filter_bounds_are_inclusive_and_lists_exact(spark, sf001):
    rows = dashboards.filter_sales(
        spark, sf001, start="2023-03-01", end="2023-03-31", regions=["North"], statuses=["Delivered", "Shipped"]
    ).select("order_date", "customer_region", "status").distinct().collect()
    assert rows
    for r in rows:
        assert str(r.order_date) >= "2023-03-01" and str(r.order_date) <= "2023-03-31"
        assert r.customer_region == "North"
        assert r.status in ("Delivered", "Shipped")


def test_kpis_one_row_when_nothing_passes(spark, sf001):
    rows = dashboards.dash_kpis(spark, sf001, statuses=["no such status"]).collect()
    assert len(rows) == 1 and rows[0].revenue is None and rows[0].margin is None
