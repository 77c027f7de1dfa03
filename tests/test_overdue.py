"""Overdue alerts must not depend on when and how status changes arrive."""

import os

import pytest

from oracle import assert_same
from test_order_status import land
from tillroll.plans.sql import statement
from tillroll.streaming import overdue


@pytest.mark.parametrize(("seed", "files_per_batch"), [(1, None), (2, 1)])
def test_any_order_of_arrival_and_any_batches_give_the_same_orders(spark, tmp_path, seed, files_per_batch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    land(spark.read.parquet(f"{odd}/status_history.parquet"), landing, 4, seed)
    found = overdue.stream_overdue_orders(spark, landing + "/*", out, state, files_per_batch=files_per_batch)
    assert_same(found, odd, statement("stream_overdue_orders"), ordered=False)
    # A stop after the last batch was written, before it was noted as done.
    last = max(int(name) for name in os.listdir(f"{state}/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{state}/commits/{name}")
    again = overdue.stream_overdue_orders(spark, landing + "/*", out, state, files_per_batch=files_per_batch)
    assert_same(again, odd, statement("stream_overdue_orders"), ordered=False)


def test_alerts_come_with_the_clock_and_go_with_late_reports(spark, tmp_path):
    landing, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    runs = [  # order_id, status, changed_at, and the orders overdue after it
        ([(1, "Pending", "2024-01-01"), (2, "Pending", "2024-01-10"), (3, None, "2024-09-01")], set()),
        ([(3, "Shipped", "2024-01-15")], set()),  # exactly the deadline of order 1
        ([(4, " pending", "2024-01-16")], {1}),  # no change of order 1 itself
        ([(1, "SHIPPED", "2024-01-20"), (5, "On Hold", "2024-01-25")], {1, 2}),  # left too late
        ([(1, "Shipped", "2024-01-05")], {2}),  # an earlier shipment, reported late
        ([(2, "Pending", "2024-01-12"), (2, "Cancelled", "2024-01-24")], set()),  # in time, on the deadline
    ]
    for i, (rows, want) in enumerate(runs):
        changes = spark.createDataFrame([(10 * i + j, *r) for j, r in enumerate(rows)], "change_id bigint, order_id bigint, status string, changed_at string")
        changes.selectExpr("change_id", "order_id", "status", "cast(changed_at as timestamp_ntz) changed_at").coalesce(1).write.parquet(f"{landing}/{i}")
        found = overdue.stream_overdue_orders(spark, landing + "/*", out, state)
        assert {r.order_id for r in found.collect()} == want, i
