"""Iterative graph algorithms over membership tables.

Both algorithms read a two-column membership table (a node belongs to a
group: a customer holds a link key, a product appears in an order) instead of
an edge list. Edges between all members of a group would grow with the
square of the group size, and one key or order may hold a large share of all
rows; through the membership table every step is a join on the group key and
an aggregation with map-side partial combine, so work stays linear in the
number of memberships.

Each iteration's result is checkpointed into the session's checkpoint folder,
which truncates the lineage (plans do not grow with the iteration count) and
lets a job that loses executors resume from the last written iteration
instead of recomputing from the source tables. The driver only receives one
number per iteration (changed labels, or the score change) to decide when to
stop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, stored

# Score tables up to this many rows are broadcast into the per-iteration join
# (about 16 bytes per row); larger ones are joined by shuffle.
BROADCAST_ROWS = 2_000_000
# Memberships in one partition, at most about so many. Sums per node are added
# up inside a partition before they are shuffled, so larger ones shuffle less.
PARTITION_ROWS = 8_000_000


def _persisted(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back (cuts lineage)."""
    return df.checkpoint(eager=True)


def _by_group(pairs: DataFrame) -> DataFrame:
    """Keep ``(g, v)`` pairs with the ``size`` of their group so that sums per ``g`` need no shuffle or sort.

    They stay on the executors' disks until ``unpersist``, as columns, which are
    read many times faster than a checkpoint; lost ones are made again from the
    stored pairs. Their partitioning is only known to Spark if it was planned
    without adaptive execution, which is therefore off for this one step.
    """
    spark = pairs.sparkSession
    pairs = stored(pairs)
    parts = max(spark.sparkContext.defaultParallelism, -(-pairs.count() // PARTITION_ROWS))
    placed = pairs.repartition(parts, "g").sortWithinPartitions("g")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return placed.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("g"))).persist(StorageLevel.DISK_ONLY)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Two nodes are connected when they share a key, transitively.
    ``memberships`` holds ``(node, key)`` rows (duplicates allowed, NULL keys
    are ignored). Returns ``node, component`` for every node with a key.

    Labels start at the smallest node of each key and fall by alternating
    min-propagation (key label = min label of its members, node label = min
    label of its keys) followed by a shortcut step that replaces a node's label
    by its label's label, which halves path lengths on every pass. Labels only
    decrease and a stable labelling is constant on components, so the loop
    stops when no label changes.
    """
    checkpoint_dir(memberships.sparkSession)
    links = _persisted(
        memberships.where(F.col(key).isNotNull() & F.col(node).isNotNull())
        .select(F.col(node).alias("node"), F.col(key).alias("key"))
        .distinct()
    )
    first = links.groupBy("key").agg(F.min("node").alias("key_label"))
    labels = _persisted(
        links.join(first, "key").groupBy("node").agg(F.min("key_label").alias("label"))
    )
    while True:
        key_labels = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        spread = links.join(key_labels, "key").groupBy("node").agg(F.min("key_label").alias("label"))
        parent = spread.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        shortcut = spread.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        updated = _persisted(shortcut)
        changed = (
            updated.join(labels.withColumnRenamed("label", "before"), "node")
            .where(F.col("label") != F.col("before"))
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))


def pagerank_over_groups(
    memberships: DataFrame,
    node: str = "node",
    group: str = "group",
    damping: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """PageRank over the weighted graph where two nodes are linked once per shared group.

    The edge weight ``w(a, b)`` is the number of groups holding both ``a`` and
    ``b`` (``a != b``), in both directions. With ``W(v)`` the total weight of
    ``v`` and ``N`` the number of nodes, scores are the fixed point of

        s(v) = (1 - d) / N + d * (sum_u s(u) w(u, v) / W(u) + D / N)

    where ``D`` is the score of nodes without edges, spread evenly. Since
    ``sum_u s(u) w(u, v) / W(u)`` equals, over the groups ``g`` holding ``v``,
    ``T(g) - s(v) / W(v)`` with ``T(g) = sum over members u of s(u) / W(u)``,
    an iteration is a per-group sum and a per-node sum; no edge is built, and
    ``W(v)`` is the sum of ``size(g) - 1`` over v's groups.

    Iterates until the L1 change of the scores falls below ``tolerance``. Returns ``node, score`` with scores summing to 1.
    """
    spark = memberships.sparkSession
    checkpoint_dir(spark)
    pairs = (
        memberships.where(F.col(node).isNotNull() & F.col(group).isNotNull())
        .select(F.col(group).alias("g"), F.col(node).alias("v"))
        .distinct()
    )
    # Partitioned and sorted by group once for all iterations.
    with_sizes = _by_group(pairs)
    degrees = _persisted(with_sizes.groupBy("v").agg(F.sum(F.col("size") - 1).alias("weight")))
    n, total_weight = degrees.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if n == 0:
        with_sizes.unpersist()
        return degrees.select(F.col("v").alias(node), F.lit(0.0).alias("score"))
    # A group of one node passes nothing on (T(g) - s(v)/W(v) = 0), so only
    # larger groups take part in the iterations.
    members = with_sizes.where(F.col("size") > 1).select("g", "v")
    small = n <= BROADCAST_ROWS
    # Any start reaches the same fixed point; starting near the walk's own
    # stationary distribution (proportional to weight) saves iterations.
    start = F.lit((1.0 - damping) / n)
    if total_weight:
        start = start + F.lit(damping) * F.col("weight") / F.lit(float(total_weight))
    scores = degrees.select("v", "weight", start.alias("score"))
    total = scores.agg(F.sum("score")).first()[0]
    scores = _persisted(scores.withColumn("score", F.col("score") / F.lit(total)))
    dangling = scores.where(F.col("weight") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    while True:
        share = scores.select(
            "v",
            F.when(F.col("weight") > 0, F.col("score") / F.col("weight")).otherwise(F.lit(0.0)).alias("x"),
        )
        placed = members.join(F.broadcast(share) if small else share, "v")
        # T(g) by a window over the group: with the broadcast join the rows
        # keep the stored partitioning and order by group, so no exchange and
        # no sort is added.
        passed = placed.select("v", (F.sum("x").over(Window.partitionBy("g")) - F.col("x")).alias("c"))
        inflow = passed.groupBy("v").agg(F.sum("c").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = _persisted(
            scores.select("v", "weight", F.col("score").alias("before"))
            .join(inflow, "v", "left")
            .select(
                "v",
                "weight",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
                "before",
            )
        )
        # One pass gives the stopping test and the next iteration's dangling mass.
        change, dangling = updated.agg(
            F.sum(F.abs(F.col("score") - F.col("before"))),
            F.coalesce(F.sum(F.when(F.col("weight") == 0, F.col("score"))), F.lit(0.0)),
        ).first()
        scores = updated.drop("before")
        if change < tolerance:
            break
    with_sizes.unpersist()
    return scores.select(F.col("v").alias(node), "score")
