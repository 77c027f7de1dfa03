import datetime
import decimal
import os

from tillroll.plans import pipelines
from tillroll.schema import SPECS


def test_create_tables_keeps_existing(spark, tmp_path):
    folder = str(tmp_path / "db")
    first = {r.table: r.action for r in pipelines.create_tables(spark, folder).collect()}
    assert set(first.values()) == {"created"}
    df = spark.createDataFrame([(1, "Books", None)], SPECS["categories"].struct)
    df.write.mode("overwrite").parquet(f"{folder}/categories.parquet")
    again = {r.table: (r.action, r.columns) for r in pipelines.create_tables(spark, folder).collect()}
    assert again["categories"] == ("kept", 3) and spark.read.parquet(f"{folder}/categories.parquet").count() == 1
    assert spark.read.parquet(f"{folder}/order_items.parquet").columns == SPECS["order_items"].column_names
