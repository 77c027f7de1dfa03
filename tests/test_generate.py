from pyspark.sql import functions as F

from tillroll.operators.ranking import positions_in_order
from tillroll.plans import generate as g
from tillroll.plans import quality


def _rows(df, key):
    return [tuple(r) for r in df.orderBy(key).collect()]


def test_same_seed_same_rows_for_any_partitioning(spark):
    a = g.gen_customers(spark, 300, seed=7)
    b = g.gen_customers(spark, 300, seed=7).repartition(5)
    assert _rows(a, "customer_id") == _rows(b, "customer_id")
    c = g.gen_customers(spark, 300, seed=8)
    assert _rows(a, "customer_id") != _rows(c, "customer_id")


def test_generated_dataset_passes_declared_rules(spark):
    tables = g.generate_tables(spark, g.GeneratorConfig(seed=3, suppliers=9, products=60, customers=80, employees=12, orders=400))
    report = quality.validate_retail_tables(spark, tables).collect()
    bad = [(r.table, r.rule, r.columns, r.violations) for r in report if r.violations]
    assert bad == []
    counts = {k: v.count() for k, v in tables.items()}
    assert counts["categories"] == 8 and counts["order_headers"] == 400
    assert 400 <= counts["order_items"] <= 2000


def test_order_lines_have_distinct_products_and_exact_prices(spark):
    tables = g.generate_tables(spark, g.GeneratorConfig(seed=5, products=6, orders=300))
    items = tables["order_items"]
    per_order = items.groupBy("order_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_order.where("n != d or n > 5 or n < 1").count() == 0
    ids = [r.item_id for r in items.orderBy("item_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    joined = items.join(tables["products"].select("product_id", F.col("unit_price").alias("list")), "product_id")
    wrong = joined.where(
        (F.col("unit_price") != F.round(F.col("list") * (1 - F.col("discount_pct") / 100), 2))
        | (F.col("line_total") != F.col("unit_price") * F.col("quantity"))
        | ~F.col("quantity").between(1, 10)
    )
    assert wrong.count() == 0


def test_orders_follow_ranges_and_ship_rule(spark):
    orders = g.gen_orders(spark, g.gen_customers(spark, 50), g.gen_employees(spark, 10), 2000, seed=11)
    bad = orders.where(
        (F.col("status").isin("Pending", "Processing") & F.col("shipped_date").isNotNull())
        | (~F.col("status").isin("Pending", "Processing") & (F.datediff("shipped_date", "order_date") < 1))
        | ~F.col("order_date").between("2022-01-01", "2024-12-31")
        | ~F.col("shipping_cost").between(0, 25)
    )
    assert bad.count() == 0
    shares = {r.status: r.n for r in orders.groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert shares["Delivered"] > shares["Shipped"] > shares["Pending"]


def test_product_quotes_distinct_and_primary_flag(spark):
    products = g.gen_products(spark, g.gen_categories(spark), g.gen_suppliers(spark, 4), 50, seed=2)
    quotes = g.gen_product_supplier(products, g.gen_suppliers(spark, 4), seed=2)
    assert quotes.groupBy("product_id", "supplier_id").count().where("count > 1").count() == 0
    per_product = quotes.groupBy("product_id").count()
    assert per_product.count() == 50 and per_product.where("count > 3").count() == 0
    flagged = quotes.join(products.select("product_id", F.col("supplier_id").alias("own")), "product_id")
    assert flagged.where((F.col("is_primary") == 1) != (F.col("supplier_id") == F.col("own"))).count() == 0


def test_categories_like_has_fixed_rows_in_declared_types(spark, sf0001):
    df = g.categories_like(spark, sf0001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("category_id", "bigint"),
        ("name", "string"),
        ("description", "string"),
    ]
    rows = [tuple(r) for r in df.orderBy("category_id").collect()]
    assert [r[0] for r in rows] == list(range(1, 9))
    assert [r[1] for r in rows] == g.CATEGORY_NAMES
    assert all(r[2] == r[1] + " products" for r in rows)


def test_each_pick_is_drawn_once(spark):
    rows = spark.range(1, 200).withColumn("picks", g._distinct_picks(1, "pick", "id", F.lit(4), F.lit(6)))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("md5") == 1
    assert all(len(set(r.picks)) == 4 and set(r.picks) <= set(range(1, 7)) for r in rows.collect())


def test_rows_made_after_a_sort_are_numbered_in_its_order(spark):
    sorted_ids = spark.range(500).repartition(7).orderBy("id")
    rows = positions_in_order(sorted_ids.select("id", F.posexplode_outer(F.sequence(F.lit(0), F.col("id") % 3)).alias("line", "x")), "n")
    got = [(r.id, r.line) for r in rows.orderBy("n").collect()]
    assert got == [(i, j) for i in range(500) for j in range(i % 3 + 1)]
    assert sorted(r.n for r in rows.collect()) == list(range(1, len(got) + 1))


def test_lines_stay_numbered_without_gaps_if_a_product_has_no_id(spark):
    products = spark.createDataFrame([(None, 1.0, 1.0), (5, 2.0, 1.0), (9, 3.0, 1.0)], "product_id long, unit_price double, unit_cost double")
    products = products.select("product_id", *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("unit_price", "unit_cost")])
    rows = g.gen_order_items(spark.range(1, 101).withColumnRenamed("id", "order_id"), products).collect()
    assert {r.product_id for r in rows} == {5, 9}
    assert sorted(r.item_id for r in rows) == list(range(1, len(rows) + 1))
