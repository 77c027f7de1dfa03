"""What the columns of the retail tables hold: gaps, variety, range and the most frequent value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import SPECS
from tillroll.sources import Source, as_tables

# Wide enough for every declared number: all bigints, and decimals of up to two places.
_NUMBER = "decimal(21,2)"


def _cell(name: str, type_name: str) -> Column:
    """Column name and value: the text, and for numbers also the number, by which they are sorted."""
    value = F.col(name).cast(type_name)
    number = F.lit(None) if type_name in ("string", "date") else value
    return F.struct(F.lit(name).alias("column"), number.cast(_NUMBER).alias("number"), value.cast("string").alias("text"))


def profile_retail_tables(spark: SparkSession, source: Source) -> DataFrame:
    """One row per table and declared column with exact counts, also for empty tables.

    Each table is read once. Equal values are counted before they are shuffled,
    so a value that fills a whole column is one row per task; minimum, maximum
    and most frequent value then come from the counted values.
    """
    t = as_tables(spark, source)
    cells = [
        t[name].select(F.lit(name).alias("table"), F.inline(F.array(*[_cell(c, type_name) for c, type_name in spec.columns])))
        for name, spec in SPECS.items()
    ]
    counted = reduce(DataFrame.unionByName, cells).groupBy("table", "column", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("text").isNotNull()
    value = F.struct("number", "text")
    found = counted.groupBy("table", "column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~filled, F.col("n")).otherwise(0)).alias("nulls"),
        F.count("text").alias("distinct_values"),
        F.min(F.when(filled, value))["text"].alias("min_value"),
        F.max(F.when(filled, value))["text"].alias("max_value"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("less"), "number", "text"))).alias("top"),
    )
    declared = spark.createDataFrame([(name, c) for name, spec in SPECS.items() for c, _ in spec.columns], "table string, column string")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    return declared.join(found, ["table", "column"], "left").select(
        "table",
        "column",
        *[count(F.col(c)).alias(c) for c in ("rows", "nulls", "distinct_values")],
        "min_value",
        "max_value",
        F.col("top.text").alias("top_value"),
        count(-F.col("top.less")).alias("top_count"),
    )
