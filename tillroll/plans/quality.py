"""Whole-table checks of the declared keys and rules, and line preparation.

The declared DDL is enforced as jobs over whole tables instead of row by row:
each check reports violation counts per table, rule and columns (one row per
declared rule, also when it holds), and the preparation jobs classify, price,
number or complete rows without dropping any.

Duplicate detection groups on the checked key, so the hash aggregation's
map-side combine collapses hot keys before the shuffle. Foreign keys are
checked on distinct referencing values: the child is first reduced to
``(value, rows)``, so the anti join with the parent never carries a hot key's
rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lines import unique_items, unique_orders
from tillroll.operators.ranking import dense_positions
from tillroll.schema import SPECS, TableSpec, spark_type
from tillroll.sources import Source, as_tables

REPORT_COLUMNS = ["table", "rule", "columns", "violations"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_row(table: str, rule: str, columns: str, violations: Column) -> list[Column]:
    return [
        F.lit(table).alias("table"),
        F.lit(rule).alias("rule"),
        F.lit(columns).alias("columns"),
        F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"),
    ]


def _rule_rows(counts: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Turn one row of per-rule counts into one report row per rule.

    The unpivot happens inside a single projection, so the table is
    aggregated once however many rules it has.
    """
    rows = [F.struct(*_count_row(table, rule, column, count)) for rule, column, count in rules]
    return counts.select(F.inline(F.array(*rows)))


def _repeat_violations(df: DataFrame, keys: list[str], null_counts: bool) -> tuple[DataFrame, Column]:
    """Rows with a NULL key part (if ``null_counts``) plus rows whose key repeats."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    null_rows = F.when(any_null, F.col("_rows")) if null_counts else F.lit(None)
    repeated = F.when(~any_null & (F.col("_rows") > 1), F.col("_rows"))
    return per_key, F.sum(F.coalesce(null_rows, F.lit(0)) + F.coalesce(repeated, F.lit(0)))


def primary_key_report(spark: SparkSession, source: Source) -> DataFrame:
    t = as_tables(spark, source)
    frames = []
    for spec in SPECS.values():
        per_key, violations = _repeat_violations(t[spec.name], spec.primary_key, null_counts=True)
        frames.append(per_key.agg(*_count_row(spec.name, "primary_key", ",".join(spec.primary_key), violations)))
    return _union(frames)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Rows with a NULL key part plus rows whose key value is held by more than one row."""
    return primary_key_report(spark, source).select("table", "columns", "violations")


def unique_report(spark: SparkSession, source: Source) -> DataFrame:
    t = as_tables(spark, source)
    frames = []
    for spec in SPECS.values():
        for column in spec.unique:
            per_key, violations = _repeat_violations(t[spec.name], [column], null_counts=False)
            frames.append(per_key.agg(*_count_row(spec.name, "unique", column, violations)))
    return _union(frames)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Rows whose non-NULL value of a unique column occurs on more than one row."""
    return unique_report(spark, source).select("table", "columns", "violations")


def foreign_key_report(spark: SparkSession, source: Source) -> DataFrame:
    t = as_tables(spark, source)
    frames = []
    for spec in SPECS.values():
        for column, parent, parent_key in spec.foreign_keys:
            refs = (
                t[spec.name]
                .where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("_ref"))
                .agg(F.count(F.lit(1)).alias("_rows"))
            )
            keys = t[parent].select(F.col(parent_key).alias("_ref")).where(F.col("_ref").isNotNull())
            orphans = refs.join(keys, "_ref", "left_anti")
            frames.append(
                orphans.agg(*_count_row(spec.name, "foreign_key", column, F.sum("_rows"))).withColumn(
                    "parent", F.lit(parent)
                )
            )
    return _union(frames)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Orphan references per declared foreign key; NULL references pass."""
    return foreign_key_report(spark, source).select("table", "columns", "parent", "violations")


def not_null_report(spark: SparkSession, source: Source) -> DataFrame:
    t = as_tables(spark, source)
    frames = []
    for spec in SPECS.values():
        if not spec.not_null:
            continue
        counts = t[spec.name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null])
        frames.append(_rule_rows(counts, spec.name, [("not_null", c, F.col(c)) for c in spec.not_null]))
    return _union(frames)


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """NULLs in each required non-key column."""
    return not_null_report(spark, source).select("table", "columns", "violations")


def _domain_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """``(rule, column, violated)`` for every domain rule of a table; NULL passes."""
    rules = []
    for rule, column, low, high in spec.ranges:
        rules.append((rule, column, ~F.col(column).between(low, high)))
    for rule, column, values in spec.value_lists:
        rules.append((rule, column, ~F.col(column).isin(values)))
    for rule, column in spec.positive:
        rules.append((rule, column, ~(F.col(column) > 0)))
    for column, limit in spec.max_length:
        rules.append(("max_length", column, F.char_length(F.col(column)) > limit))
    return rules


def domain_report(spark: SparkSession, source: Source) -> DataFrame:
    t = as_tables(spark, source)
    frames = []
    for spec in SPECS.values():
        rules = _domain_rules(spec)
        if not rules:
            continue
        # One pass over the table computes every rule of it.
        counts = t[spec.name].agg(
            *[F.count_if(F.coalesce(bad, F.lit(False))).alias(f"_{i}") for i, (_, _, bad) in enumerate(rules)]
        )
        frames.append(
            _rule_rows(counts, spec.name, [(rule, column, F.col(f"_{i}")) for i, (rule, column, _) in enumerate(rules)])
        )
    return _union(frames)


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Values outside their declared range, list, sign or length limit."""
    return domain_report(spark, source).select("table", "rule", "columns", "violations")


def validate_retail_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Every declared key and rule of the eight tables with its violation count."""
    return _union(
        [
            primary_key_report(spark, source),
            unique_report(spark, source),
            foreign_key_report(spark, source).drop("parent"),
            not_null_report(spark, source),
            domain_report(spark, source),
        ]
    ).select(*REPORT_COLUMNS)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """All declared columns of ``table`` in order; absent ones get their default or NULL.

    Columns that are present keep their values, NULLs included.
    """
    spec = SPECS[table]
    present = set(df.columns)
    out = []
    for column, type_name in spec.columns:
        if column in present:
            out.append(F.col(column).cast(spark_type(type_name)).alias(column))
        else:
            default = spec.defaults.get(column)
            out.append(F.lit(default).cast(spark_type(type_name)).alias(column))
    return df.select(*out)


def complete_table(spark: SparkSession, source: Source, table: str = "order_items") -> DataFrame:
    """Read ``table`` and complete it to its declared columns with defaults."""
    return apply_defaults(as_tables(spark, source)[table], table)


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Dense line numbers 1..N in order of ``order_id`` then ``item_id``."""
    t = as_tables(spark, source)
    items = t["order_items"].select("item_id", "order_id").dropDuplicates(["item_id"])
    return dense_positions(items, ["order_id", "item_id"], "line_no").select("item_id", "order_id", "line_no")


def check_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Orders shipped before ordered, ordered before the customer registered or the employee was hired."""
    t = as_tables(spark, source)
    orders = unique_orders(
        t["order_headers"], ["order_date", "shipped_date", "customer_id", "employee_id"], live_only=False
    )
    customers = t["customers"].select("customer_id", "registered_at")
    employees = t["employees"].select("employee_id", "hire_date")
    joined = orders.join(customers, "customer_id", "left").join(employees, "employee_id", "left")

    def anomaly(name: str, earlier: str, later: str) -> Column:
        gap = F.datediff(F.col(earlier), F.col(later))
        return F.when(gap > 0, F.struct(F.lit(name).alias("anomaly"), gap.alias("days")))

    found = F.array_compact(
        F.array(
            anomaly("ship_before_order", "order_date", "shipped_date"),
            anomaly("order_before_registration", "registered_at", "order_date"),
            anomaly("order_before_hire", "hire_date", "order_date"),
        )
    )
    return (
        joined.select("order_id", F.explode(found).alias("a"))
        .select("order_id", F.col("a.anomaly").alias("anomaly"), F.col("a.days").cast("int").alias("days"))
    )


def email_key(email: Column | str = "email") -> Column:
    """Email compared without surrounding white space and case."""
    col = F.col(email) if isinstance(email, str) else email
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Customers sharing an email (case and surrounding spaces ignored), with group id and size."""
    t = as_tables(spark, source)
    keyed = t["customers"].select("customer_id", email_key().alias("email_key")).where(F.col("email_key").isNotNull())
    groups = (
        keyed.groupBy("email_key")
        .agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, "email_key").select(
        "customer_id", "group_id", "email_key", F.col("group_size").cast("bigint")
    )


def check_line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Lines whose stored total differs from unit price times quantity."""
    t = as_tables(spark, source)
    items = unique_items(t["order_items"], ["unit_price", "quantity", "line_total"])
    expected = (F.col("unit_price") * F.col("quantity")).cast("decimal(22,2)")
    return (
        items.where(F.col("line_total").isNotNull())
        .withColumn("expected", expected)
        .where(F.col("line_total") != F.col("expected"))
        .select(
            "item_id",
            "line_total",
            "expected",
            (F.col("line_total") - F.col("expected")).cast("decimal(23,2)").alias("difference"),
        )
    )


def price_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute unit price, total and cost of each line from its product and line discount."""
    t = as_tables(spark, source)
    items = unique_items(t["order_items"], ["product_id", "quantity", "discount_pct"])
    products = t["products"].select(
        "product_id", F.col("unit_price").alias("list_price"), F.col("unit_cost").alias("product_cost")
    )
    factor = F.lit(1) - F.col("discount_pct") / F.lit(100)
    unit_price = F.round(F.col("list_price") * factor, 2).cast("decimal(10,2)")
    priced = items.join(products, "product_id").withColumn("unit_price", unit_price)
    return priced.select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(12,2)").alias("line_total"),
        (F.col("product_cost") * F.col("quantity")).cast("decimal(12,2)").alias("line_cost"),
    )


QUARANTINE_REASONS = ["unknown_order", "unknown_product", "bad_quantity", "missing_amount"]


def classify_lines(items: DataFrame, order_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Mark each line clean or quarantined with its reasons (in a fixed order)."""
    known_orders = order_ids.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_products = product_ids.select("product_id").distinct().withColumn("_product_known", F.lit(True))
    marked = items.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    reasons = F.concat_ws(
        ",",
        F.when(F.col("_order_known").isNull(), F.lit("unknown_order")),
        F.when(F.col("_product_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity")),
        F.when(F.col("line_total").isNull() | F.col("line_cost").isNull(), F.lit("missing_amount")),
    )
    return marked.withColumn("reasons", reasons).select(
        "item_id",
        "order_id",
        "product_id",
        F.when(F.col("reasons") == "", F.lit("clean")).otherwise(F.lit("quarantined")).alias("state"),
        "reasons",
    )


def quarantine_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Each distinct line marked clean or quarantined with the reasons."""
    t = as_tables(spark, source)
    items = unique_items(t["order_items"], ["product_id", "quantity", "line_total", "line_cost"])
    return classify_lines(items, t["order_headers"], t["products"])
