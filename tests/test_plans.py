"""Plan shape of the shared line join: pushed filters, pruned columns, one pass."""

import re

from tillroll.operators.lines import order_lines
from tillroll.sources import as_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_filter_and_pruning_reach_the_scans(spark, sf001):
    lines = order_lines(as_tables(spark, sf001), ("product_id", "line_total"))
    plan = _plan(lines.groupBy("product_id").sum("line_total"))
    assert re.search(r"PushedFilters: \[[^\]]*Not\(In\(status, \[Cancelled,Returned\]\)\)", plan)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<order_id:bigint,status:string>" in schemas
    items = [s for s in schemas if "item_id" in s]
    assert items and all("line_cost" not in s and "unit_price" not in s for s in items)


def test_shuffles_are_dealt_into_small_tasks(spark, sf001):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    fresh, given = spark.newSession(), spark.newSession()
    given.conf.set(size, "1m")
    for session in (fresh, given):
        as_tables(session, sf001)
    assert (fresh.conf.get(size), given.conf.get(size)) == ("16m", "1m")
    assert int(fresh.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 200
