"""One customer per person: merged records, and orders moved to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.graphs import customer_identity_components
from tillroll.sources import Source, as_tables
from tillroll.sources.files import replace_table, scan_table

PROFILE = ("first_name", "last_name", "email", "region", "channel", "loyalty_tier")


def _newest(column: str) -> Column:
    """The filled value of the record registered last; records without a date come first, ties go to the greatest id."""
    filled = F.when(F.col(column).isNotNull(), F.struct("registered_at", "customer_id", column))
    return F.max(filled)[column].alias(column)


def merge_customers(spark: SparkSession, source: Source, out: str) -> DataFrame:
    """Merge the records of each person, move their orders to the merged customer, and return the customers.

    Writes ``order_headers`` (each order once, with the person's customer id)
    and ``customers`` (one row per person, with the number of records and
    orders) under ``out``, which must not be the folder that is read. Orders
    without a customer, or with an unknown one, stay as they are.
    """
    t = as_tables(spark, source)
    linked = customer_identity_components(spark, t).select("customer_id", "identity_id")
    person = F.coalesce("identity_id", "customer_id")
    # Only records that give up their id change an order, a small part of all customers.
    moved = linked.where("identity_id != customer_id")
    headers = t["order_headers"]
    orders = headers.dropDuplicates(["order_id"]).join(moved, "customer_id", "left").withColumn("customer_id", person)
    replace_table(orders.select(headers.columns), out, "order_headers")

    placed = scan_table(spark, out, "order_headers").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    people = (
        t["customers"]
        .join(linked, "customer_id", "left")
        .groupBy(person.alias("person"))
        .agg(F.count(F.lit(1)).alias("records"), *map(_newest, PROFILE), F.min("registered_at").alias("registered_at"))
        .withColumnRenamed("person", "customer_id")
    )
    merged = people.join(placed, "customer_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0).cast("bigint")))
    replace_table(merged.select("customer_id", "records", *PROFILE, "registered_at", "orders"), out, "customers")
    return scan_table(spark, out, "customers")
