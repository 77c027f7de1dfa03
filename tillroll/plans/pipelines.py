"""End-to-end jobs: generate, create, load, validate, quarantine, publish,
export and refresh, and the nightly run that chains them.

Each job replaces its outputs whole, so running it again, or again after a
stop, gives the same tables and files. The nightly run records a marker per
finished stage; restarted, it skips finished stages and redoes the others.
Status rows returned by these jobs are small DataFrames built from per-output
metadata (one row per table or report), never from table data.
"""

from __future__ import annotations

import traceback
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lines import with_joined_lines
from tillroll.plans import dashboards, exports, quality, reports
from tillroll.plans.generate import GeneratorConfig, gen_categories, gen_customers, gen_employees, gen_order_items
from tillroll.plans.generate import gen_orders, gen_product_supplier, gen_products, gen_suppliers
from tillroll.schema import SPECS, TABLE_NAMES
from tillroll.sources import Source, Tables, as_tables
from tillroll.sources.files import (
    parse_check,
    path_exists,
    read_csv_typed,
    replace_table,
    scan_table,
    table_path,
    write_csv,
)


def _status(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def generate_retail_dataset(spark: SparkSession, out: str, config: GeneratorConfig = GeneratorConfig()) -> DataFrame:
    """Generate the eight tables and write each as a headered CSV folder ``<name>.csv``.

    Parents are written first and read back before their children are drawn
    from them, so every child sees exactly the stored parent rows and no
    generation plan is recomputed from scratch.
    """
    seed = config.seed
    written: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        write_csv(df, csv_path(out, name))
        stored = read_csv_typed(spark, csv_path(out, name), name)
        written[name] = stored.count()
        return stored

    categories = store("categories", gen_categories(spark))
    suppliers = store("suppliers", gen_suppliers(spark, config.suppliers, seed))
    products = store("products", gen_products(spark, categories, suppliers, config.products, seed))
    store("product_supplier", gen_product_supplier(products, suppliers, seed))
    customers = store("customers", gen_customers(spark, config.customers, seed))
    employees = store("employees", gen_employees(spark, config.employees, seed))
    orders = store("order_headers", gen_orders(spark, customers, employees, config.orders, seed))
    store("order_items", gen_order_items(orders, products, seed))
    return _status(spark, [(n, written[n]) for n in TABLE_NAMES], "table string, rows bigint")


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create each absent table empty with its declared columns; keep existing ones untouched."""
    rows = []
    for name, spec in SPECS.items():
        path = table_path(folder, name)
        if path_exists(spark, path):
            rows.append((name, "kept", len(spark.read.parquet(path).columns)))
        else:
            spark.createDataFrame([], spec.struct).write.mode("errorifexists").parquet(path)
            rows.append((name, "created", len(spec.columns)))
    return _status(spark, rows, "table string, action string, columns int")


def load_retail_tables(spark: SparkSession, csv_folder: str, folder: str) -> DataFrame:
    """Load ``<name>.csv`` files with declared types into stored tables, parents first.

    A missing file is 'skipped' and its stored table survives; a value that
    does not parse makes the table 'failed' and leaves its stored table
    unchanged (every value is parsed before the table is replaced).
    """
    rows = []
    for name in TABLE_NAMES:
        source = csv_path(csv_folder, name)
        if not path_exists(spark, source):
            rows.append((name, "skipped", None))
            continue
        df = read_csv_typed(spark, source, name)
        try:
            parse_check(df)
        except Exception:
            rows.append((name, "failed", None))
            continue
        replace_table(df, folder, name)
        rows.append((name, "loaded", scan_table(spark, folder, name).count()))
    return _status(spark, rows, "table string, status string, rows bigint")


def _run_outputs(
    jobs: Mapping[str, Callable[[], DataFrame]], write: Callable[[str, DataFrame], int]
) -> list[tuple[str, str, int | None, str | None]]:
    results = []
    for name, job in jobs.items():
        try:
            results.append((name, "ok", write(name, job()), None))
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}".splitlines()[0][:1000]
            results.append((name, "failed", None, message or traceback.format_exc(limit=1)))
    return results


def export_reports(
    spark: SparkSession, source: Source, out: str, names: Sequence[str] | None = None,
    registry: Mapping[str, Callable] | None = None,
) -> DataFrame:
    """Write each export report as a headered CSV folder named after it under ``out``.

    A report that fails is marked 'failed' with its error; the others are
    still written. Rows are written in the report's sort order.
    """
    registry = registry or exports.EXPORT_REPORTS
    chosen = list(names) if names else list(registry)
    t = as_tables(spark, source)

    def write(name: str, df: DataFrame) -> int:
        path = f"{out.rstrip('/')}/{name}"
        write_csv(df, path)
        return spark.read.options(header="true").csv(path).count()

    results = _run_outputs({n: (lambda n=n: registry[n](spark, t)) for n in chosen}, write)
    return _status(spark, results, "report string, status string, rows bigint, error string")


def publish_analytics_reports(
    spark: SparkSession, source: Source, out: str, registry: Mapping[str, Callable] | None = None
) -> DataFrame:
    """Store each analytical report as a parquet table named after it, replacing the old one."""
    registry = registry or reports.ANALYTICAL_REPORTS
    t = as_tables(spark, source)

    def write(name: str, df: DataFrame) -> int:
        replace_table(df, out, name)
        return scan_table(spark, out, name).count()

    results = _run_outputs({n: (lambda n=n: registry[n](spark, t)) for n in registry}, write)
    return _status(spark, [r[:3] for r in results], "report string, status string, rows bigint")


def refresh_dashboards(spark: SparkSession, source: Source, out: str, **filters) -> DataFrame:
    """Filter the wide sales table once, store it, and write the eleven dashboard datasets.

    The filtered rows are written as ``sales_filtered`` and read back, so the
    eleven datasets share one filtered input and the join is not repeated.
    """
    t = as_tables(spark, source)
    replace_table(dashboards.filter_sales(spark, t, **filters), out, "sales_filtered")
    sales = scan_table(spark, out, "sales_filtered")
    rows = []
    for name, builder in dashboards.DATASETS.items():
        replace_table(builder(sales), out, name)
        rows.append((name, scan_table(spark, out, name).count()))
    return _status(spark, rows, "dataset string, rows bigint")


def validate_and_store(spark: SparkSession, source: Source, out: str) -> int:
    """Write the violation report of every declared rule as table ``violations``."""
    replace_table(quality.validate_retail_tables(spark, source), out, "violations")
    return 1


def quarantine_and_store(spark: SparkSession, source: Source, out: str) -> int:
    """Write clean and quarantined lines as tables ``clean_order_lines`` and ``quarantined_order_lines``."""
    lines = quality.quarantine_order_lines(spark, source)
    replace_table(lines, out, "classified_order_lines")
    stored = scan_table(spark, out, "classified_order_lines")
    replace_table(stored.where(F.col("state") == "clean"), out, "clean_order_lines")
    replace_table(stored.where(F.col("state") != "clean"), out, "quarantined_order_lines")
    return 3


STAGES = ["load", "validate", "quarantine", "publish", "export", "dashboards"]


def _finished(spark: SparkSession, marker: str) -> int | None:
    try:
        rows = spark.read.json(marker).collect()
    except AnalysisException:
        return None
    return int(rows[0]["outputs"]) if rows else None


def _mark(spark: SparkSession, marker: str, stage: str, outputs: int) -> None:
    row = spark.createDataFrame([(stage, outputs)], "stage string, outputs bigint")
    row.coalesce(1).write.mode("overwrite").json(marker)


def refresh_all(spark: SparkSession, csv_folder: str, work: str, stop_after: str | None = None, **filters) -> DataFrame:
    """Nightly run: load, validate, quarantine, publish, export, refresh dashboards.

    Outputs go under ``work`` (``tables``, ``checks``, ``reports``,
    ``exports``, ``dashboards``). A stage's marker is written only after all
    its outputs are; a restarted run skips marked stages and redoes the rest,
    and since every output is replaced whole nothing is doubled or lost. Once
    all stages are done, the next call is a new run and does all of them again.
    A table that fails to load fails the run.
    ``stop_after`` ends the run after that stage (used to exercise restarts).
    The stages that report on sales share one stored join of the order lines.
    """
    base = work.rstrip("/")
    tables = f"{base}/tables"
    joined = f"order_lines_{uuid.uuid4().hex}"

    @cache
    def sales() -> Tables:
        return with_joined_lines(as_tables(spark, tables), joined, f"{base}/order_lines")

    def load() -> int:
        status = load_retail_tables(spark, csv_folder, tables).collect()
        failed = [r["table"] for r in status if r["status"] == "failed"]
        if failed:
            raise ValueError(f"tables failed to load: {', '.join(failed)}")
        return sum(1 for r in status if r["status"] == "loaded")

    stages: dict[str, Callable[[], int]] = {
        "load": load,
        "validate": lambda: validate_and_store(spark, tables, f"{base}/checks"),
        "quarantine": lambda: quarantine_and_store(spark, tables, f"{base}/checks"),
        "publish": lambda: publish_analytics_reports(spark, sales(), f"{base}/reports").where("status = 'ok'").count(),
        "export": lambda: export_reports(spark, sales(), f"{base}/exports").where("status = 'ok'").count(),
        "dashboards": lambda: refresh_dashboards(spark, sales(), f"{base}/dashboards", **filters).count() + 1,
    }
    rows = []
    failed = False
    runs = f"{base}/_stages/runs.json"
    run = _finished(spark, runs) or 0
    for stage in STAGES:
        marker = f"{base}/_stages/{run}/{stage}.json"
        if failed:
            rows.append((stage, "failed", 0))
            continue
        done = _finished(spark, marker)
        if done is None:
            try:
                done = stages[stage]()
            except Exception:
                failed = True
                rows.append((stage, "failed", 0))
                continue
            _mark(spark, marker, stage, done)
        rows.append((stage, "done", done))
        if stop_after == stage:
            break
    spark.sql(f"DROP TABLE IF EXISTS {joined}")
    if [r[1] for r in rows] == ["done"] * len(STAGES):
        _mark(spark, runs, "all", run + 1)
    return _status(spark, rows, "stage string, status string, outputs bigint")
