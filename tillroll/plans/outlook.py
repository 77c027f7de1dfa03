"""Estimates of what comes next: customers who leave, products that come back, stock that runs out.

Each job also gives its estimate for a past period that it has learned nothing
from, so its quality can be measured on known outcomes. The fact tables are
reduced to one row per customer or product in one aggregation for all periods.
"""

from __future__ import annotations

import datetime
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import is_live
from tillroll.operators.lines import order_lines, unique_orders
from tillroll.session import materialize
from tillroll.sources import Source, as_tables

Date = datetime.date | str


def _date(value: Date) -> datetime.date:
    return datetime.date.fromisoformat(value) if isinstance(value, str) else value


def _day(value: datetime.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


# Customer churn --------------------------------------------------------------

#: Cut-offs that a churn model learns from at most, each one horizon before the next.
PAST_CUTOFFS = 8
CHURN_FEATURES = ["log_orders", "log_year", "log_recent", "log_days_since", "log_days_known", "season"]


def _customer_periods(spark: SparkSession, source: Source, cutoffs: list[datetime.date], horizon: int) -> DataFrame:
    """One row per cut-off and customer with a live order by then: what was known, and the orders that followed."""
    t = as_tables(spark, source)
    dated = t["order_headers"].where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    orders = unique_orders(dated, ["customer_id", "order_date"])
    periods = []
    for i, cutoff in enumerate(cutoffs):
        ago = F.datediff(_day(cutoff), F.col("order_date"))
        known = F.when(ago >= 0, ago)
        aggregates = {
            "orders": F.count(known),
            "year": F.count_if(known < 365),
            "recent": F.count_if(known < horizon),
            "since": F.min(known),
            "known": F.max(known),
            "next": F.count_if((ago < 0) & (ago >= -horizon)),
        }
        periods.append((cutoff, {f"{name}_{i}": value for name, value in aggregates.items()}))
    one = orders.groupBy("customer_id").agg(*[value.alias(name) for _, columns in periods for name, value in columns.items()])
    one = one.join(t["customers"].select("customer_id"), "customer_id", "left_semi")
    rows = F.array(*[F.struct(_day(cutoff).alias("cutoff"), *[F.col(c).alias(c.split("_")[0]) for c in columns]) for cutoff, columns in periods])
    return one.select("customer_id", F.explode(rows).alias("period")).select("customer_id", "period.*").where("orders > 0")


def _seasons(spark: SparkSession, source: Source, cutoffs: list[datetime.date], horizon: int) -> dict[datetime.date, float]:
    """How many more orders the coming season had a year earlier than an average one, as a logarithm.

    Without a whole year before the cut-off nothing is known, which counts as 0.
    """
    orders = unique_orders(as_tables(spark, source)["order_headers"].where(F.col("order_date").isNotNull()), ["order_date"])
    counts = []
    for i, cutoff in enumerate(cutoffs):
        ago = F.datediff(_day(cutoff), F.col("order_date"))
        counts += [
            F.count_if((ago >= 0) & (ago < 365)).alias(f"year_{i}"),
            F.count_if((ago >= 365 - horizon) & (ago < 365)).alias(f"season_{i}"),
            F.count_if(ago >= 365).alias(f"before_{i}"),
        ]
    row, share = orders.agg(*counts).first(), min(1.0, horizon / 365)
    # Ten orders spread evenly over the year keep small tables from extremes.
    ratio = lambda i: (row[f"season_{i}"] + 10 * share) / (row[f"year_{i}"] + 10) / share
    return {cutoff: math.log(ratio(i)) if row[f"before_{i}"] else 0.0 for i, cutoff in enumerate(cutoffs)}


def customer_churn_risk(spark: SparkSession, source: Source, as_of: Date = "2024-12-31", horizon: int = 90) -> DataFrame:
    """Probability that a customer with past live orders places none in the next ``horizon`` days.

    Customers are scored at ``as_of`` and at a test cut-off one horizon before
    it, whose outcome is known. Each model is a logistic regression on how often,
    how recently and since when a customer has ordered, and on the season; it
    learns from cut-offs whose outcome was known on the day that it scores.
    Without any such outcome, or with only one kind, every customer gets the
    share of churned ones known by then, drawn towards one half.
    """
    cutoffs = [_date(as_of) - datetime.timedelta(days=i * horizon) for i in range(PAST_CUTOFFS + 2)]
    seasons = _seasons(spark, source, cutoffs, horizon)
    season = F.create_map(*[x for cutoff, value in seasons.items() for x in (_day(cutoff), F.lit(value))])
    rows = _customer_periods(spark, source, cutoffs, horizon).select(
        "cutoff",
        "customer_id",
        F.date_sub("cutoff", F.col("since")).alias("last_order"),
        (F.col("next") == 0).alias("churned"),
        F.log1p("orders").alias("log_orders"),
        F.log1p("year").alias("log_year"),
        F.log1p("recent").alias("log_recent"),
        F.log1p("since").alias("log_days_since"),
        F.log1p("known").alias("log_days_known"),
        season[F.col("cutoff")].alias("season"),
    )
    # Both models and both scored cut-offs read these rows, one for each customer and cut-off.
    rows = materialize(VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features").transform(rows).drop(*CHURN_FEATURES))
    scored = None
    for i in (0, 1):
        past = rows.where(F.col("cutoff").isin(cutoffs[i + 1 : i + 1 + PAST_CUTOFFS])).withColumn("label", F.col("churned").cast("double"))
        known = past.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("churned")).first()
        now = rows.where(F.col("cutoff") == _day(cutoffs[i]))
        if 0 < known["churned"] < known["n"]:
            model = LogisticRegression(regParam=1e-4, maxIter=50).fit(past)
            now = model.transform(now).withColumn("churn_risk", vector_to_array("probability")[1])
        else:
            now = now.withColumn("churn_risk", F.lit((known["churned"] + 1) / (known["n"] + 2)))
        churned = F.lit(None).cast("boolean") if i == 0 else F.col("churned")
        now = now.select("cutoff", "customer_id", "last_order", churned.alias("churned"), "churn_risk")
        scored = now if scored is None else scored.unionByName(now)
    return scored


# Product returns -------------------------------------------------------------

#: Lines from which on a product's own share says about as much as another product's.
TYPICAL_LINES = 50


def _return_risk(products: DataFrame, lines: str, returned: str, name: str) -> DataFrame:
    """Add the chance of a return per line: the product's own share, drawn towards that of its category.

    The fewer lines a product has, the more its category counts. How much it
    counts follows from how far the shares of products differ beyond chance.
    Both the category's share and that spread come from sums over products, in
    which best sellers do not outweigh the rest.
    """
    n, r = F.col(lines).cast("double"), F.col(returned).cast("double")
    weight = n / (n + TYPICAL_LINES)
    share = F.when(n > 0, r / n)
    everywhere = products.agg(
        ((F.coalesce(F.sum(weight * share), F.lit(0.0)) + 0.1) / (F.coalesce(F.sum(weight), F.lit(0.0)) + 1)).alias("all")
    ).first()["all"]
    categories = products.groupBy("category_id").agg(
        ((F.coalesce(F.sum(weight * share), F.lit(0.0)) + everywhere) / (F.sum(weight) + 1)).alias("typical")
    )
    typed = products.join(categories.withColumnRenamed("category_id", "_category"), F.col("category_id").eqNullSafe(F.col("_category"))).drop("_category")
    chance = F.col("typical") * (1 - F.col("typical"))
    spread = typed.agg(
        F.sum(weight * (F.pow(share - F.col("typical"), 2) - chance / n)).alias("beyond"), F.sum(F.when(n > 0, weight * chance)).alias("chance")
    ).first()
    # Lines that the category's share is worth: few if products differ much, at most 10,000.
    worth = max(1.0, min(1e4, spread["chance"] / spread["beyond"] - 1)) if spread["beyond"] and spread["beyond"] > 0 else 1e4
    return typed.withColumn(name, (r + worth * F.col("typical")) / (n + worth)).drop("typical")


def product_return_risk(spark: SparkSession, source: Source, test_from: Date = "2024-07-01") -> DataFrame:
    """Per product: lines of finished orders, how many came back and why, and the chance that the next one does.

    Finished orders are Delivered or Returned. ``test_risk`` is the same chance
    as known from lines ordered before ``test_from`` alone. Every product has
    one between 0 and 1, sold or not.
    """
    t = as_tables(spark, source)
    finished = t["order_headers"].where(F.col("status").isin("Delivered", "Returned"))
    orders = unique_orders(finished, ["order_date"], live_only=False)
    lines = t["order_items"].select("item_id", "order_id", "product_id").join(orders, "order_id").dropDuplicates(["order_id", "item_id"])
    reason = F.lower(F.trim("reason"))
    # One row per line that came back, with its reasons: at most a few parcels each.
    returns = t["item_returns"].groupBy("item_id").agg(F.collect_list(reason).alias("reasons"))
    lines = lines.join(returns, "item_id", "left").select(
        "product_id", (F.col("order_date") < _day(_date(test_from))).alias("early"), F.col("reasons").isNotNull().alias("returned"), "reasons"
    )
    lines = materialize(lines.groupBy("product_id", "early", "returned", "reasons").agg(F.count(F.lit(1)).alias("n")))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    early = F.coalesce("early", F.lit(False))
    counts = lines.groupBy("product_id").agg(
        F.sum("n").alias("lines"),
        count(F.col("returned")).alias("returned_lines"),
        count(early).alias("early_lines"),
        count(early & F.col("returned")).alias("early_returned"),
    )
    reasons = lines.select("product_id", F.explode("reasons").alias("reason"), "n").groupBy("product_id", "reason").agg(F.sum("n").alias("n"))
    main = reasons.groupBy("product_id").agg(F.min(F.struct(-F.col("n"), "reason"))["reason"].alias("main_reason"))
    products = t["products"].select("product_id", "category_id").join(counts, "product_id", "left").join(main, "product_id", "left")
    products = materialize(products.fillna(0, ["lines", "returned_lines", "early_lines", "early_returned"]))
    rated = _return_risk(products, "lines", "returned_lines", "return_risk")
    rated = _return_risk(rated, "early_lines", "early_returned", "test_risk")
    return rated.select("product_id", "lines", "returned_lines", "main_reason", "return_risk", "test_risk")


# Stock -----------------------------------------------------------------------

#: Days after which a day's sales count half as much in the forecast.
HALF_LIFE = 120
#: Days of average demand that are added to each product's own, so that a few sales don't set the rate alone.
SHARED_DAYS = 30


def _daily_units(days_ago: Column, units: Column) -> tuple[Column, Column]:
    """Sums over days for a decaying mean of units a day: of weighted units, and the oldest day."""
    known = days_ago >= 0
    return F.sum(F.when(known, units * F.pow(F.lit(0.5), days_ago / HALF_LIFE))), F.max(F.when(known, days_ago))


def _weighted_days(oldest: int | None) -> float:
    """Total weight of all days from the oldest to today."""
    fade = 0.5 ** (1 / HALF_LIFE)
    return (1 - fade ** ((oldest or 0) + 1)) / (1 - fade)


def reorder_points(spark: SparkSession, source: Source, as_of: Date = "2024-12-31", test_days: int = 30) -> DataFrame:
    """Per product: forecast demand, the stock level at which to reorder, and how long the stock lasts.

    Sales of single products are sparse, so the forecast is a decaying mean of
    all their live units, drawn a little towards the average product, times the
    season: how demand as a whole departed from the same mean a year earlier.
    ``test_forecast`` is the same forecast made before the last ``test_days``
    days, beside the ``test_units`` then sold.
    """
    t = as_tables(spark, source)
    today = _date(as_of)
    starts = [today, today - datetime.timedelta(days=test_days)]  # a forecast covers the days after its start
    lines = order_lines(t, ("product_id", "quantity"), order_columns=("order_date",)).where(F.col("order_date").isNotNull())
    days = materialize(lines.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units")))
    ago = lambda start: F.datediff(_day(start), F.col("order_date"))
    per_product = days.groupBy("product_id").agg(
        *[_daily_units(ago(start), F.col("units"))[0].alias(f"weighted_{i}") for i, start in enumerate(starts)],
        F.sum(F.when((ago(today) >= 0) & (ago(today) < test_days), F.col("units"))).alias("test_units"),
    )
    stocked = t["products"].select("product_id", "stock_qty", "supplier_id")
    n = max(stocked.count(), 1)
    rates = []
    for i, start in enumerate(starts):
        earlier = start - datetime.timedelta(days=365)
        now, before = _daily_units(ago(start), F.col("units")), _daily_units(ago(earlier), F.col("units"))
        season = F.sum(F.when((ago(earlier) < 0) & (ago(earlier) >= -test_days), F.col("units")))
        row = days.agg(*[c.alias(name) for name, c in zip(["now", "oldest", "then", "oldest_then", "season"], [*now, *before, season], strict=True)]).first()
        weight = _weighted_days(row["oldest"])
        usual = (row["then"] or 0) / _weighted_days(row["oldest_then"]) * test_days
        factor = row["season"] / usual if usual > 0 and (row["season"] or 0) > 0 else 1.0
        average = max(row["now"] or 0, 0) / weight / n
        own = F.coalesce(F.col(f"weighted_{i}"), F.lit(0.0))
        rates.append(F.greatest((own + average * SHARED_DAYS) / (weight + SHARED_DAYS) * factor, F.lit(0.0)))
    suppliers = t["suppliers"].select("supplier_id", "lead_time_days")
    found = stocked.join(per_product, "product_id", "left").join(suppliers, "supplier_id", "left").withColumn("daily_demand", rates[0])
    return found.select(
        "product_id",
        "stock_qty",
        "lead_time_days",
        "daily_demand",
        (F.col("daily_demand") * F.col("lead_time_days")).alias("reorder_point"),
        F.when(F.col("daily_demand") > 0, F.col("stock_qty") / F.col("daily_demand")).alias("days_of_cover"),
        F.coalesce("test_units", F.lit(0)).cast("bigint").alias("test_units"),
        (rates[1] * test_days).alias("test_forecast"),
    )
