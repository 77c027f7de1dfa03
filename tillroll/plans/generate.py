"""Reproducible generation of the eight retail tables as Spark jobs.

Every random value is a keyed draw: the first 15 hex digits of
``md5('<seed>:<tag>:<key>...')`` read as a number, with one tag per column.
A draw depends only on the seed, the column and the row's keys, never on
partitioning or task order, so the same seed and sizes give the same rows on
any cluster, and another seed gives other rows.

Rows come from ``spark.range`` (ids 1..n) or from the parent rows they belong
to; parents are referenced by drawing an index into a dense numbering of the
parent ids and joining on it, so ids need not be contiguous and nothing is
collected. Distinct picks per parent (products per order, suppliers per
product) use Floyd's sampling in a single ``aggregate`` over a ``sequence``,
which draws k distinct values from 1..N in k steps without materialising the
N candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import dense_positions, positions_in_order
from tillroll.schema import CHANNELS, LOYALTY_TIERS, PAYMENT_TYPES, REGIONS, ROLES, STATUSES
from tillroll.sources import Source, as_tables

# Generated vocabularies.
CATEGORY_NAMES = ["Electronics", "Apparel", "Home & Garden", "Sports", "Books", "Toys", "Beauty", "Automotive"]
COUNTRIES = ["UK", "USA", "Germany", "China", "India"]
FIRST_NAMES = ["Ava", "Ben", "Chloe", "Dan", "Ella", "Finn", "Grace", "Hugo", "Isla", "Jack"]
LAST_NAMES = ["Adams", "Brown", "Clark", "Davis", "Evans", "Fisher", "Green", "Hall", "Irwin", "Jones"]
# Status weights in the order of STATUSES, lines-per-order weights for 1..5.
STATUS_WEIGHTS = [5, 10, 15, 55, 8, 7]
LINE_COUNT_WEIGHTS = [15, 35, 30, 15, 5]
ORDER_DISCOUNTS = [0, 0, 0, 5, 10, 15, 20]
LINE_DISCOUNTS = [0, 0, 0, 5, 10]
CODE_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


@dataclass(frozen=True)
class GeneratorConfig:
    seed: int = 42
    categories: int = 8
    suppliers: int = 15
    products: int = 80
    customers: int = 200
    employees: int = 30
    orders: int = 750
    extra: dict = field(default_factory=dict)


def draw(seed: int, tag: str, *keys: Column | str) -> Column:
    """A non-negative long, uniform over [0, 16^15), keyed by seed, tag and keys."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform_int(seed: int, tag: str, keys: Sequence, low: int | Column, high: int | Column) -> Column:
    """An integer drawn uniformly from ``low..high`` (inclusive)."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    return low_c + draw(seed, tag, *keys) % (high_c - low_c + 1)


def choice(seed: int, tag: str, keys: Sequence, values: Sequence) -> Column:
    """One of ``values``, uniformly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, tag, *keys) % len(values) + 1).cast("int"))


def weighted_choice(seed: int, tag: str, keys: Sequence, values: Sequence, weights: Sequence[int]) -> Column:
    """One of ``values`` with probability proportional to ``weights``."""
    ticket = draw(seed, tag, *keys) % sum(weights)
    expr, upper = None, 0
    for value, weight in zip(values, weights):
        upper += weight
        expr = (F.when(ticket < upper, F.lit(value)) if expr is None else expr.when(ticket < upper, F.lit(value)))
    return expr


def code(seed: int, tag: str, keys: Sequence, length: int) -> Column:
    """``length`` characters from A-Z and 0-9, one draw per character."""
    chars = [
        F.substring(F.lit(CODE_ALPHABET), (draw(seed, f"{tag}{i}", *keys) % len(CODE_ALPHABET) + 1).cast("int"), 1)
        for i in range(length)
    ]
    return F.concat(*chars)


def uniform_date(seed: int, tag: str, keys: Sequence, start: str, end: str) -> Column:
    """A date drawn uniformly from ``start..end``."""
    span = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))
    return F.date_add(F.lit(start).cast("date"), uniform_int(seed, tag, keys, F.lit(0), span).cast("int"))


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").alias(name))


def _numbered(parent: DataFrame, key: str, index: str) -> DataFrame:
    """Distinct parent ids numbered densely 1..m as ``index``."""
    return dense_positions(parent.select(key).distinct(), [key], index)


def _pick_parent(df: DataFrame, parent: DataFrame, key: str, seed: int, tag: str, row_key: str) -> DataFrame:
    """Attach a parent id drawn uniformly from ``parent``'s distinct ``key`` values."""
    numbered = _numbered(parent, key, f"_{tag}_idx")
    count = F.lit(numbered.count())
    with_index = df.withColumn(f"_{tag}_n", count).withColumn(
        f"_{tag}_idx", uniform_int(seed, tag, [row_key], F.lit(1), F.col(f"_{tag}_n"))
    )
    return with_index.join(numbered, f"_{tag}_idx").drop(f"_{tag}_idx", f"_{tag}_n")


def _distinct_picks(seed: int, tag: str, row_key: str, k: Column, n: Column) -> Column:
    """Floyd's sampling: an array of ``k`` distinct integers from 1..n (k <= n)."""
    steps = F.sequence((n - k + 1).cast("long"), n.cast("long"))
    # Drawn before they are collected, as Spark would draw again for every use in there.
    draws = F.transform(steps, lambda j: F.struct(j.alias("last"), (F.lit(1) + draw(seed, tag, row_key, j) % j).alias("drawn")))

    def step(acc, s):
        return F.concat(acc, F.array(F.when(F.array_contains(acc, s["drawn"]), s["last"]).otherwise(s["drawn"])))

    return F.aggregate(draws, F.array().cast("array<long>"), step)


def gen_categories(spark: SparkSession) -> DataFrame:
    """The eight product categories, ids 1..8."""
    names = F.array(*[F.lit(n) for n in CATEGORY_NAMES])
    df = _ids(spark, len(CATEGORY_NAMES), "category_id")
    return df.select(
        "category_id",
        F.element_at(names, F.col("category_id").cast("int")).alias("name"),
        F.concat(F.element_at(names, F.col("category_id").cast("int")), F.lit(" products")).alias("description"),
    )


def gen_suppliers(spark: SparkSession, n: int = 15, seed: int = 42) -> DataFrame:
    """``n`` suppliers with code names, countries, ratings 3.0-5.0 and lead times 2-30."""
    k = ["supplier_id"]
    return _ids(spark, n, "supplier_id").select(
        "supplier_id",
        F.concat(F.lit("Supplier_"), code(seed, "supplier_name", k, 5)).alias("name"),
        choice(seed, "supplier_country", k, COUNTRIES).alias("country"),
        (uniform_int(seed, "supplier_rating", k, 30, 50) / 10).cast("decimal(3,1)").alias("rating"),
        uniform_int(seed, "supplier_lead", k, 2, 30).cast("int").alias("lead_time_days"),
    )


def gen_products(
    spark: SparkSession, categories: DataFrame, suppliers: DataFrame, n: int = 80, seed: int = 42
) -> DataFrame:
    """``n`` products over the given categories and suppliers.

    The SKU embeds the id in base 36, so SKUs stay unique at any size.
    """
    k = ["product_id"]
    df = _ids(spark, n, "product_id")
    df = _pick_parent(df, categories, "category_id", seed, "product_category", "product_id")
    df = _pick_parent(df, suppliers, "supplier_id", seed, "product_supplier", "product_id")
    cost = (uniform_int(seed, "product_cost", k, 500, 50000) / 100).cast("decimal(10,2)")
    factor = (uniform_int(seed, "product_markup", k, 120, 250) / 100).cast("decimal(5,2)")
    return df.select(
        "product_id",
        F.concat(F.lit("Product_"), code(seed, "product_name", k, 6)).alias("name"),
        F.concat(F.lit("SKU-"), F.conv(F.col("product_id").cast("string"), 10, 36), F.lit("-"), code(seed, "product_sku", k, 4)).alias("sku"),
        "category_id",
        "supplier_id",
        cost.alias("unit_cost"),
        F.round(cost * factor, 2).cast("decimal(10,2)").alias("unit_price"),
        uniform_int(seed, "product_stock", k, 0, 500).cast("int").alias("stock_qty"),
        F.when(draw(seed, "product_active", *k) % 4 < 3, 1).otherwise(0).cast("smallint").alias("is_active"),
    )


def gen_customers(spark: SparkSession, n: int = 200, seed: int = 42) -> DataFrame:
    """``n`` customers with names, unique emails, region, channel, registration date and tier."""
    k = ["customer_id"]
    return _ids(spark, n, "customer_id").select(
        "customer_id",
        choice(seed, "customer_first", k, FIRST_NAMES).alias("first_name"),
        choice(seed, "customer_last", k, LAST_NAMES).alias("last_name"),
        F.concat(F.lit("user"), F.col("customer_id").cast("string"), F.lit("@example.com")).alias("email"),
        choice(seed, "customer_region", k, REGIONS).alias("region"),
        choice(seed, "customer_channel", k, CHANNELS).alias("channel"),
        uniform_date(seed, "customer_registered", k, "2020-01-01", "2023-12-31").alias("registered_at"),
        choice(seed, "customer_tier", k, LOYALTY_TIERS).alias("loyalty_tier"),
    )


def gen_employees(spark: SparkSession, n: int = 30, seed: int = 42) -> DataFrame:
    """``n`` employees with names, roles, regions and hire dates."""
    k = ["employee_id"]
    return _ids(spark, n, "employee_id").select(
        "employee_id",
        F.concat(
            choice(seed, "employee_first", k, FIRST_NAMES), F.lit(" "), choice(seed, "employee_last", k, LAST_NAMES)
        ).alias("name"),
        choice(seed, "employee_role", k, ROLES).alias("role"),
        choice(seed, "employee_region", k, REGIONS).alias("region"),
        uniform_date(seed, "employee_hired", k, "2018-01-01", "2023-06-01").alias("hire_date"),
    )


def gen_orders(
    spark: SparkSession, customers: DataFrame, employees: DataFrame, n: int = 750, seed: int = 42
) -> DataFrame:
    """``n`` order headers over the given customers and employees."""
    k = ["order_id"]
    df = _ids(spark, n, "order_id")
    df = _pick_parent(df, customers, "customer_id", seed, "order_customer", "order_id")
    df = _pick_parent(df, employees, "employee_id", seed, "order_employee", "order_id")
    status = weighted_choice(seed, "order_status", k, STATUSES, STATUS_WEIGHTS)
    order_date = uniform_date(seed, "order_date", k, "2022-01-01", "2024-12-31")
    lag = F.greatest(F.lit(1), uniform_int(seed, "order_ship_a", k, 3, 14) + uniform_int(seed, "order_ship_b", k, -2, 5))
    df = df.withColumn("status", status).withColumn("order_date", order_date)
    return df.select(
        "order_id",
        "customer_id",
        "employee_id",
        "order_date",
        F.when(F.col("status").isin("Pending", "Processing"), F.lit(None).cast("date"))
        .otherwise(F.date_add("order_date", lag.cast("int")))
        .alias("shipped_date"),
        "status",
        choice(seed, "order_payment", k, PAYMENT_TYPES).alias("payment_type"),
        choice(seed, "order_discount", k, ORDER_DISCOUNTS).cast("decimal(5,2)").alias("discount_pct"),
        (uniform_int(seed, "order_shipping", k, 0, 2500) / 100).cast("decimal(8,2)").alias("shipping_cost"),
        choice(seed, "order_channel", k, CHANNELS).alias("channel"),
    )


def gen_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """1 to 5 lines per distinct order over distinct products, priced from the product.

    ``item_id`` numbers the lines 1..N in order of ``order_id`` then line.
    """
    numbered = _numbered(products, "product_id", "_product_idx")
    count = F.lit(numbered.count())
    prices = products.select("product_id", "unit_price", "unit_cost").dropDuplicates(["product_id"])
    # Orders are sorted before their products are drawn, so only ids are sorted and each draw is made once.
    heads = orders.select("order_id").distinct().orderBy("order_id").withColumn("_n", count)
    lines_k = F.least(weighted_choice(seed, "lines_per_order", ["order_id"], [1, 2, 3, 4, 5], LINE_COUNT_WEIGHTS), F.col("_n"))
    picks = heads.withColumn("_k", lines_k).withColumn(
        "_picks", _distinct_picks(seed, "order_product", "order_id", F.col("_k"), F.col("_n"))
    )
    # Every order has lines; without "outer" Spark would look for that before the sort and draw twice.
    lines = picks.select("order_id", F.posexplode_outer("_picks").alias("_line", "_product_idx"))
    # A product without an id has no lines, and they get no number.
    nameless = [r[0] for r in numbered.where("product_id is null").select("_product_idx").collect()]
    lines = positions_in_order(lines.where(~F.col("_product_idx").isin(nameless)), "item_id")
    lines = lines.join(numbered.join(prices, "product_id"), "_product_idx")
    k = ["order_id", "_line"]
    discount = choice(seed, "line_discount", k, LINE_DISCOUNTS).cast("decimal(5,2)")
    quantity = uniform_int(seed, "line_quantity", k, 1, 10).cast("int")
    unit_price = F.round(F.col("unit_price") * (F.lit(1) - F.col("discount_pct") / F.lit(100)), 2).cast("decimal(10,2)")
    priced = (
        lines.withColumn("discount_pct", discount)
        .withColumn("quantity", quantity)
        .withColumn("unit_price", unit_price)
        .withColumn("line_cost", (F.col("unit_cost") * F.col("quantity")).cast("decimal(12,2)"))
        .withColumn("line_total", (F.col("unit_price") * F.col("quantity")).cast("decimal(12,2)"))
    )
    return priced.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "line_total", "line_cost"
    )


def gen_product_supplier(products: DataFrame, suppliers: DataFrame, seed: int = 42) -> DataFrame:
    """1 to 3 distinct quoting suppliers per product; the product's own supplier is primary."""
    numbered = _numbered(suppliers, "supplier_id", "_supplier_idx")
    count = F.lit(numbered.count())
    base = products.select("product_id", F.col("supplier_id").alias("_own"), F.col("unit_cost").alias("_cost")).dropDuplicates(["product_id"])
    base = base.withColumn("_n", count)
    k = F.least(uniform_int(seed, "quotes_per_product", ["product_id"], 1, 3), F.col("_n"))
    picks = base.withColumn("_picks", _distinct_picks(seed, "quote_supplier", "product_id", k, F.col("_n")))
    rows = picks.select("product_id", "_own", "_cost", F.explode("_picks").alias("_supplier_idx"))
    rows = rows.join(numbered, "_supplier_idx")
    keys = ["product_id", "supplier_id"]
    return rows.select(
        "product_id",
        "supplier_id",
        F.when(F.col("supplier_id") == F.col("_own"), 1).otherwise(0).cast("smallint").alias("is_primary"),
        F.round(F.col("_cost") * (uniform_int(seed, "quote_cost", keys, 90, 110) / 100).cast("decimal(5,2)"), 2)
        .cast("decimal(10,2)")
        .alias("unit_cost"),
        uniform_int(seed, "quote_lead", keys, 2, 30).cast("int").alias("lead_time_days"),
    )


def generate_tables(spark: SparkSession, config: GeneratorConfig = GeneratorConfig()) -> dict[str, DataFrame]:
    """All eight tables for a seed and sizes, each as a lazy DataFrame."""
    seed = config.seed
    categories = gen_categories(spark)
    suppliers = gen_suppliers(spark, config.suppliers, seed)
    products = gen_products(spark, categories, suppliers, config.products, seed)
    customers = gen_customers(spark, config.customers, seed)
    employees = gen_employees(spark, config.employees, seed)
    orders = gen_orders(spark, customers, employees, config.orders, seed)
    return {
        "categories": categories,
        "suppliers": suppliers,
        "products": products,
        "product_supplier": gen_product_supplier(products, suppliers, seed),
        "customers": customers,
        "employees": employees,
        "order_headers": orders,
        "order_items": gen_order_items(orders, products, seed),
    }


# Generators over existing tables: parents are drawn from the source, and with
# ``n=None`` a table gets as many rows as the source has.


def categories_like(spark: SparkSession, source: Source) -> DataFrame:
    """The generated categories in the source's declared column types (no rows are read)."""
    declared = {f.name: f.dataType for f in as_tables(spark, source)["categories"].schema.fields}
    generated = gen_categories(spark)
    return generated.select(*[F.col(c).cast(declared.get(c, generated.schema[c].dataType)) for c in generated.columns])


def suppliers_like(spark: SparkSession, source: Source, seed: int = 42, n: int | None = GeneratorConfig.suppliers) -> DataFrame:
    """``n`` generated suppliers, or as many as the source has if None."""
    return gen_suppliers(spark, as_tables(spark, source)["suppliers"].count() if n is None else n, seed)


def products_like(spark: SparkSession, source: Source, seed: int = 42, n: int | None = GeneratorConfig.products) -> DataFrame:
    """``n`` generated products, or as many as the source has if None, over its categories and suppliers."""
    t = as_tables(spark, source)
    return gen_products(spark, t["categories"], t["suppliers"], t["products"].count() if n is None else n, seed)


def customers_like(spark: SparkSession, source: Source, seed: int = 42, n: int | None = GeneratorConfig.customers) -> DataFrame:
    """``n`` generated customers, or as many as the source has if None."""
    return gen_customers(spark, as_tables(spark, source)["customers"].count() if n is None else n, seed)


def employees_like(spark: SparkSession, source: Source, seed: int = 42, n: int | None = GeneratorConfig.employees) -> DataFrame:
    """``n`` generated employees, or as many as the source has if None."""
    return gen_employees(spark, as_tables(spark, source)["employees"].count() if n is None else n, seed)


def orders_like(spark: SparkSession, source: Source, seed: int = 42, n: int | None = GeneratorConfig.orders) -> DataFrame:
    """``n`` generated orders, or as many as the source has if None, over its customers and employees."""
    t = as_tables(spark, source)
    if n is None:
        n = t["order_headers"].select("order_id").distinct().count()
    return gen_orders(spark, t["customers"], t["employees"], n, seed)


def order_items_for(spark: SparkSession, source: Source, seed: int = 42) -> DataFrame:
    """Generated lines for the source's orders over its products."""
    t = as_tables(spark, source)
    return gen_order_items(t["order_headers"], t["products"], seed)


def product_supplier_for(spark: SparkSession, source: Source, seed: int = 42) -> DataFrame:
    """Generated supplier quotes for the source's products over its suppliers."""
    t = as_tables(spark, source)
    return gen_product_supplier(t["products"], t["suppliers"], seed)
