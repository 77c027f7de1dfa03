"""Ranks over many rows without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` (or with a few huge
partitions) sorts every row in one task. Ranking customers, products or order
lines at scale instead goes through ``value_ranks``:

1. Rows are collapsed to one row per distinct ``(group, value)`` with its
   multiplicity, so ties (even one value held by a third of all rows) become a
   single row before anything is sorted.
2. Distinct values are cut into ``buckets`` ranges by approximate quantiles of
   each group; equal values always fall into the same range.
3. A window partitioned by ``(group, bucket)`` counts, inside each range, the
   rows and distinct values ranked above each value; a second window over the
   per-range totals (at most ``buckets`` rows per group) turns them into range
   offsets.
4. ``rank = rows above + 1``, ``dense_rank = distinct values above + 1`` and
   the ascending position follow from these counts and the group size.

Results are exact; the quantiles only balance the work. Order is by value
descending with NULL as the smallest value (NULL ranks last), or ascending with
NULL first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize, stored

DEFAULT_BUCKETS = 64


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    # Both sides often derive from one DataFrame; renamed keys keep the
    # condition unambiguous.
    renamed = right.select(
        *[F.col(c).alias(f"_rk{keys.index(c)}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def _bounds(values: DataFrame, value: str, by: list[str], buckets: int) -> DataFrame:
    """Approximate quantile cut points of ``value`` per group, as a double array."""
    probs = [i / buckets for i in range(1, buckets)]
    return values.groupBy(*by).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("_bounds")
    )


def _cuts_below(cuts: Column, v: Column) -> Column:
    """Distinct cut points strictly below ``v``: its position among the sorted cuts and itself.

    Written without a lambda over ``v``; column pruning can drop a column that
    is only referenced inside a higher-order function's lambda.
    """
    return (F.array_position(F.array_sort(F.array_union(cuts, F.array(v))), v) - 1).cast("int")


def _cuts_above(cuts: Column, v: Column) -> Column:
    """Distinct cut points strictly above ``v``."""
    merged = F.array_sort(F.array_union(cuts, F.array(v)))
    return (F.size(merged) - F.array_position(merged, v)).cast("int")


def value_ranks(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rank statistics for each distinct ``(by, value)``.

    Columns: ``by``, ``value``, ``_n`` (rows holding the value), ``_above``
    (rows ranked strictly before it), ``_distinct_above`` (distinct values
    ranked before it) and ``_total`` (rows in the group).
    """
    by = list(by)
    # Cut points, ranges and range totals all read the counts; computing them
    # once keeps ``df`` (often a join over the fact table) to a single pass.
    counts = materialize(df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")))
    bounds = _bounds(counts.where(F.col(value).isNotNull()), value, by, buckets)
    v = F.col(value).cast("double")
    cuts = F.coalesce(F.col("_bounds"), F.array().cast("array<double>"))
    if descending:
        # Higher values go to lower buckets; NULL (smallest) goes last.
        bucket = F.when(F.col(value).isNull(), F.lit(buckets)).otherwise(_cuts_above(cuts, v))
        order = F.col(value).desc_nulls_last()
    else:
        bucket = F.when(F.col(value).isNull(), F.lit(-1)).otherwise(_cuts_below(cuts, v))
        order = F.col(value).asc_nulls_first()
    if by:
        bucketed = _join_keys(counts, bounds, by, "left")
    else:
        # One row of cut points, evaluated once as a scalar subquery of the same plan.
        bucketed = counts.withColumn("_bounds", bounds.scalar())
    bucketed = bucketed.withColumn("_bucket", bucket).drop("_bounds")

    inside = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select(
        *by,
        value,
        "_n",
        "_bucket",
        F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_local_above"),
        F.count(F.lit(1)).over(inside).alias("_local_distinct_above"),
    )

    totals = bucketed.groupBy(*by, "_bucket").agg(
        F.sum("_n").alias("_bucket_rows"), F.count(F.lit(1)).alias("_bucket_values")
    )
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_bucket_values").over(before), F.lit(0)).alias("_values_before"),
        F.sum("_bucket_rows").over(whole).alias("_total"),
    )
    return _join_keys(local, offsets, [*by, "_bucket"]).select(
        *by,
        value,
        "_n",
        (F.col("_rows_before") + F.col("_local_above")).alias("_above"),
        (F.col("_values_before") + F.col("_local_distinct_above")).alias("_distinct_above"),
        "_total",
    )


def _null_safe_join(df: DataFrame, ranks: DataFrame, value: str, by: list[str]) -> DataFrame:
    return _join_keys(df, ranks, [*by, value])


def with_ranks(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    rank: str | None = None,
    dense_rank: str | None = None,
    percent_rank_asc: str | None = None,
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add rank columns over ``value`` (within ``by`` groups) to every row of ``df``.

    ``rank`` leaves gaps after ties, ``dense_rank`` does not, and
    ``percent_rank_asc`` is ``(r - 1) / (N - 1)`` for the ascending rank ``r``
    (NULL smallest), 0 for a group of one row.
    """
    by = list(by)
    stats = value_ranks(df, value, by, descending, buckets)
    cols = []
    if rank:
        cols.append((F.col("_above") + 1).cast("int").alias(rank))
    if dense_rank:
        cols.append((F.col("_distinct_above") + 1).cast("int").alias(dense_rank))
    if percent_rank_asc:
        # Rows below = group size - rows above - rows equal (descending order).
        below = F.col("_total") - F.col("_above") - F.col("_n") if descending else F.col("_above")
        cols.append(
            F.when(F.col("_total") <= 1, F.lit(0.0))
            .otherwise(below.cast("double") / (F.col("_total") - 1).cast("double"))
            .alias(percent_rank_asc)
        )
    stats = stats.select(*by, value, *cols)
    return _null_safe_join(df, stats, value, by)


def ntile_from_position(position: Column, total: Column, tiles: int) -> Column:
    """``NTILE(tiles)`` bucket of the 1-based ``position`` among ``total`` rows.

    Earlier buckets take the remainder, so sizes differ by at most one.
    """
    size = F.floor(total / tiles)
    extra = total % tiles
    big = extra * (size + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1)
        .otherwise(extra + F.floor(F.try_divide(position - 1 - big, size)) + 1)
        .cast("int")
    )


def dense_positions(df: DataFrame, order_by: Sequence[str], out: str) -> DataFrame:
    """Number rows 1..N by ``order_by`` (ascending, unique keys)."""
    return positions_in_order(df.orderBy(*order_by), out)


def positions_in_order(df: DataFrame, out: str) -> DataFrame:
    """Number rows 1..N in the order in which ``df``, a sorted DataFrame, has them.

    Rows are sorted by range over all tasks and stored once with their place
    in their range; a row's number is that place after all rows of the ranges
    before it. Only the row counts of the ranges are sent around. What is
    computed after the sort is computed once, its input twice.
    """
    # The high bits of the id are the range, the lower 33 the place in it.
    placed = stored(df.withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND(F.lit(2**33 - 1)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per task of the sort, so broadcasting is always safe.
    return (
        placed.join(offsets.hint("broadcast"), "_range")
        .withColumn(out, (F.col("_offset") + F.col("_at") + 1).cast("bigint"))
        .drop("_range", "_at", "_offset")
    )
