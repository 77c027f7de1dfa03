"""Stored tables after a change of their input, on small made-up tables with results worked out by hand."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import dashboards, pipelines, snapshots
from tillroll.sources import as_tables


def test_a_day_without_sales_left_is_emptied(spark, sf0001, tmp_path):
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("order_headers", "order_items", "products")}
    store = str(tmp_path / "daily")
    before = snapshots.upsert_daily_sales(spark, tables, store)
    day = before.agg(F.min("order_date")).first()[0]
    cancelled = F.when(F.col("order_date") == day, F.lit("Cancelled")).otherwise(F.col("status"))
    tables["order_headers"] = tables["order_headers"].withColumn("status", cancelled)
    n, there = before.where(~F.col("order_date").eqNullSafe(F.lit(day))).count(), before.where(F.col("order_date") == day).count()
    after = snapshots.upsert_daily_sales(spark, tables, store, [str(day)])
    assert there > 0 and after.where(F.col("order_date") == day).count() == 0 and after.count() == n


def test_customers_without_a_priced_line_count_in_their_tier(spark):
    rows = [(1, "Gold", Decimal("10.00")), (2, "Gold", None), (3, "Silver", None), (4, None, Decimal("2.00"))]
    sales = spark.createDataFrame(rows, "customer_id bigint, loyalty_tier string, line_total decimal(12,2)")
    found = {r.loyalty_tier: (r.customers, r.median) for r in dashboards.ltv_by_tier_of(sales).collect()}
    assert found == {"Gold": (2, Decimal("10.00")), "Silver": (1, None), None: (1, Decimal("2.00"))}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("cost", "status"), [("10.99", "loaded"), ("10.999", "failed"), ("abc", "failed"), ("", "loaded")])
def test_values_that_do_not_fit_fail_the_table(spark, tmp_path, ansi, cost, status):
    (tmp_path / "csv" / "product_supplier.csv").mkdir(parents=True)
    (tmp_path / "csv" / "product_supplier.csv" / "a.csv").write_text(f"product_id,supplier_id,is_primary,unit_cost,lead_time_days\n1,2,1,{cost},3\n")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        report = pipelines.load_retail_tables(spark, str(tmp_path / "csv"), str(tmp_path / "db")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert {r.table: r.status for r in report}["product_supplier"] == status


def test_daily_sales_of_a_day_without_any(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    store = str(tmp_path / "daily")
    assert snapshots.upsert_daily_sales(spark, odd, store, ["1999-01-01"]).count() == 0
    snapshots.upsert_daily_sales(spark, odd, store)
    dated = as_tables(spark, odd)
    dated = dated.with_table("order_headers", dated["order_headers"].where("order_date is not null"))
    left = snapshots.upsert_daily_sales(spark, dated, store)
    assert left.where("order_date is null").count() == 0 and left.count() == snapshots.daily_sales(spark, dated).count()
