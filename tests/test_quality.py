import pytest
from tillroll.plans import quality


def test_checks_find_injected_faults(spark):
    from datetime import date

    from tillroll.schema import SPECS

    D1 = __import__("decimal").Decimal("1.00")

    def frame(name, rows):
        return spark.createDataFrame([tuple(r.values()) for r in rows], SPECS[name].struct)

    def full(table, **values):
        return {c: values.get(c) for c in SPECS[table].column_names}

    tables = {
        "categories": frame("categories", [full("categories", category_id=1, name="Books"), full("categories", category_id=2, name="Books")]),
        "suppliers": frame("suppliers", [full("suppliers", supplier_id=1, name="S1", rating=__import__("decimal").Decimal("5.1"))]),
        "products": frame("products", [
            full("products", product_id=1, name="P1", sku="A" * 51, category_id=1, supplier_id=1, unit_cost=D1, unit_price=D1),
            full("products", product_id=2, name="P2", sku="B", category_id=99, supplier_id=None, unit_cost=D1, unit_price=D1),
        ]),
        "product_supplier": frame("product_supplier", [full("product_supplier", product_id=2, supplier_id=1)] * 2),
        "customers": frame("customers", [full("customers", customer_id=1, first_name="A", last_name="B", email="x@y", loyalty_tier="Diamond")]),
        "employees": frame("employees", [full("employees", employee_id=1, name="E")]),
        "order_headers": frame("order_headers", [
            full("order_headers", order_id=1, customer_id=1, employee_id=None, order_date=date(2024, 1, 1), status="Lost"),
            full("order_headers", order_id=None, customer_id=7, order_date=None, status=None),
        ]),
        "order_items": frame("order_items", [full("order_items", item_id=1, order_id=1, product_id=99, quantity=0, unit_price=D1)]),
    }
    got = {(r.table, r.rule, r.columns): r.violations for r in quality.validate_retail_tables(spark, tables).collect()}
    assert got[("categories", "unique", "name")] == 2
    assert got[("product_supplier", "primary_key", "product_id,supplier_id")] == 2
    assert got[("order_headers", "primary_key", "order_id")] == 1
    assert got[("products", "foreign_key", "category_id")] == 1
    assert got[("products", "foreign_key", "supplier_id")] == 0
    assert got[("order_headers", "foreign_key", "customer_id")] == 1
    assert got[("order_headers", "foreign_key", "employee_id")] == 0
    assert got[("order_items", "foreign_key", "product_id")] == 1
    assert got[("order_headers", "not_null", "order_date")] == 1
    assert got[("suppliers", "rating_range", "rating")] == 1
    assert got[("customers", "tier_list", "loyalty_tier")] == 1
    assert got[("order_headers", "status_list", "status")] == 1
    assert got[("order_items", "positive_quantity", "quantity")] == 1
    assert got[("products", "max_length", "sku")] == 1


def test_apply_defaults_fills_missing_and_keeps_nulls(spark):
    from pyspark.sql import Row

    df = spark.createDataFrame([Row(product_id=1, name="P", sku="S", is_active=None)], "product_id bigint, name string, sku string, is_active smallint")
    out = quality.apply_defaults(df, "products").collect()[0]
    assert out.stock_qty == 0 and out.is_active is None and out.unit_cost is None
    assert quality.apply_defaults(df, "products").columns[0] == "product_id"


def test_positions_follow_text_keys(spark):
    from tillroll.operators.ranking import dense_positions

    rows = spark.createDataFrame([(f"k{i:04d}", i) for i in range(3000)], "key string, i int").repartition(7)
    numbered = dense_positions(rows, ["key"], "n").collect()
    assert len(numbered) == 3000
    assert all(r.n == r.i + 1 for r in numbered)
