import glob
import os

from pyspark.sql import functions as F

from oracle import duck_rows
from tillroll.plans import quality, snapshots
from tillroll.streaming import jobs as streams


def _land(spark, src, table, folder, parts, keep=None):
    """Cut a table into ``parts`` files in row order; write only the first ``keep`` of them."""
    df = spark.read.parquet(f"{src}/{table}.parquet").withColumn("_pos", F.monotonically_increasing_id())
    df = df.repartitionByRange(parts, "_pos").withColumn("_part", F.spark_partition_id()).cache()
    for p in range(parts if keep is None else keep):
        df.where(F.col("_part") == p).drop("_pos", "_part").write.mode("overwrite").parquet(f"{folder}/p{p:03d}")
    return df


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_quarantine_stream_emits_each_line_once(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = str(tmp_path / "in")
    _land(spark, odd, "order_items", landing, 4)
    result = streams.stream_line_quarantine(spark, landing + "/*", odd, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert result.count() == result.select("item_id").distinct().count()
    assert _rows(result) == _rows(quality.quarantine_order_lines(spark, odd))


def test_seen_lines_are_kept_on_disk(spark, tmp_path, sf0001):
    landing = str(tmp_path / "in")
    _land(spark, sf0001, "order_items", landing, 2)
    streams.stream_line_quarantine(spark, landing + "/*", sf0001, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    # The store that holds all keys in memory writes .delta files.
    stored = glob.glob(str(tmp_path / "ckpt" / "state" / "**" / "*.*"), recursive=True)
    assert stored and not [f for f in stored if f.endswith(".delta")]


def test_status_stream_counts_each_order_once(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = str(tmp_path / "in")
    _land(spark, odd, "order_headers", landing, 4)
    result = streams.stream_status_counts(spark, landing + "/*", str(tmp_path / "out"), str(tmp_path / "ckpt"))
    _, want = duck_rows(odd, "SELECT status, COUNT(*), COUNT(shipped_date) FROM (SELECT DISTINCT * FROM order_headers) GROUP BY status")
    assert _rows(result) == sorted(want, key=_key)


def test_daily_upsert_replaces_only_given_days(spark, sf001, tmp_path):
    store = str(tmp_path / "daily")
    snapshots.upsert_daily_sales(spark, sf001, store, ["2023-05-01", "2023-05-02"])
    first = snapshots.read_daily_sales(spark, store)
    assert {str(r.order_date) for r in first.select("order_date").distinct().collect()} == {"2023-05-01", "2023-05-02"}
    snapshots.upsert_daily_sales(spark, sf001, store, ["2023-05-02", "2023-05-03"])
    snapshots.upsert_daily_sales(spark, sf001, store, ["2023-05-03"])
    final = _rows(snapshots.read_daily_sales(spark, store))
    want = _rows(snapshots.daily_sales(spark, sf001, ["2023-05-01", "2023-05-02", "2023-05-03"]))
    assert final == want
