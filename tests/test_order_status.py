"""The current order status must not depend on when and how status changes arrive."""

import os
import random

import pytest

from oracle import assert_same, duck_rows
from tillroll.plans.sql import statement
from tillroll.schema import LOGS
from tillroll.streaming import status


def land(changes, folder, parts, seed):
    """Write ``changes`` in random order as ``parts`` files, one folder each; returns the folders' names."""
    rows = changes.collect()
    random.Random(seed).shuffle(rows)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        part = changes.sparkSession.createDataFrame(rows[i::parts], LOGS["status_history"].struct)
        part.coalesce(1).write.parquet(f"{folder}/{seed}-{i}")


@pytest.mark.parametrize(("seed", "files_per_batch"), [(1, None), (2, 1), (3, 2)])
def test_any_order_of_arrival_and_any_batches_give_the_same_rows(spark, tmp_path, seed, files_per_batch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = str(tmp_path / "in")
    land(spark.read.parquet(f"{odd}/status_history.parquet"), landing, 4, seed)
    found = status.stream_current_order_status(spark, landing + "/*", str(tmp_path / "out"), str(tmp_path / "state"), files_per_batch)
    assert_same(found, odd, statement("stream_current_order_status"), ordered=False)


def test_late_and_repeated_changes_across_restarts(spark, tmp_path):
    landing, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    runs = [  # change_id, order_id, status, changed_at
        [(5, 1, "Shipped", "2024-01-05 10:00:00"), (7, 2, "Pending", "2024-01-01 00:00:00"), (8, 3, None, "2024-01-01 00:00:00")],
        [(4, 1, "Pending", "2024-01-02 10:00:00"), (5, 1, "Shipped", "2024-01-05 10:00:00"), (9, 2, None, "2024-03-01 00:00:00")],
        [(6, 1, "Delivered", "2024-01-05 10:00:00"), (3, 4, "Pending", None)],
    ]
    wanted = [
        {1: ("Shipped", 1), 2: ("Pending", 1)},
        {1: ("Shipped", 2), 2: ("Pending", 1)},  # the older change counts, the repeated one doesn't
        {1: ("Delivered", 3), 2: ("Pending", 1)},  # a tie in time goes to the greater id
    ]
    for i, (rows, want) in enumerate(zip(runs, wanted, strict=True)):
        changes = spark.createDataFrame(rows, "change_id bigint, order_id bigint, status string, changed_at string")
        changes.selectExpr("change_id", "order_id", "status", "cast(changed_at as timestamp_ntz) changed_at").coalesce(1).write.parquet(f"{landing}/{i}")
        found = status.stream_current_order_status(spark, landing + "/*", out, state)
        assert {r.order_id: (r.status, r.changes) for r in found.collect()} == want
    again = status.stream_current_order_status(spark, landing + "/*", out, state)  # nothing new has arrived
    assert {r.order_id: (r.status, r.changes) for r in again.collect()} == wanted[-1]


def test_a_batch_that_was_written_but_not_finished_is_replaced(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    land(spark.read.parquet(f"{odd}/status_history.parquet"), landing, 3, 4)
    status.stream_current_order_status(spark, landing + "/*", out, state, 1)
    # A stop after the last batch was written, before it was noted as done.
    commits = sorted(int(name) for name in os.listdir(f"{state}/commits") if name.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        os.remove(f"{state}/commits/{name}")
    found = status.stream_current_order_status(spark, landing + "/*", out, state, 1)
    _, want = duck_rows(odd, statement("stream_current_order_status"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
