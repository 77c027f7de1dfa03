"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (such as a source), in order of their
key, are hashed in runs of three until one node remains, the group's subroot;
the subroots, in order of the groups, give the root in the same way. A row and
the siblings on its way up are enough to compute the root again, so a copy of a
dataset can be checked row by row.

Each level of an aligned block of `SPAN` nodes is one string of hexadecimal
digests. Substrings of fixed width hash into the parents, and what flanks a node
in its run is its sibling segment. The tops of the blocks are the nodes of the
next blocks, so no task holds more than one block of a group however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
LEVELS = 5
#: Nodes of a block: a whole number of runs on each of its levels.
SPAN = RUN**LEVELS
#: Hexadecimal digits of a digest.
WIDTH = 64

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*values: Column) -> Column:
    """Digest of a row's values, each as its length in bytes, a colon and the value, or ``-`` for NULL."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*parts), 256)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the nodes of each ``group`` from 0 as ``place``, and add the group's ``size``.

    Nodes are dealt out by ranges of group and order, so a group of any size is
    numbered by many tasks. Equal rows are told apart by where they were read.
    """
    read = nodes.withColumn("_at", F.monotonically_increasing_id())
    dealt = read.repartitionByRange("group", *order, "_at").withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy("group", "_part").agg(F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy("group")
    before = F.sum("n").over(parts.orderBy("_part")) - F.col("n")
    counts = counts.select("group", "_part", before.alias("_before"), F.sum("n").over(parts).alias("size"))
    inside = F.row_number().over(Window.partitionBy("group", "_part").orderBy(*order, "_at")) - 1
    placed = dealt.withColumn("_inside", inside).join(counts, ["group", "_part"])
    return placed.withColumn("place", F.col("_before") + F.col("_inside")).drop("_at", "_part", "_before", "_inside")


def _parents(level: str) -> Column:
    """The next level as one string: the digests of each run's substring, in order."""
    runs = F.ceil(F.length(level) / (RUN * WIDTH)).cast("int")
    digest = lambda i: F.sha2(F.substring(F.col(level), i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), digest), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Hash every block to its ``top``; its ``nodes`` and the strings of all levels stay beside it.

    A group of one block ends at its first level of one node, all others climb `LEVELS` levels.
    """
    rest = [c for c in nodes.columns if c not in ("group", "size", "place")]
    block = F.floor(F.col("place") / SPAN)
    blocks = nodes.groupBy("group", "size", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("place", *rest))).alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join("nodes.digest", ""))
    for i in range(LEVELS):
        goes_on = (F.col("size") > SPAN) | (F.length(f"level{i}") > WIDTH)
        blocks = blocks.withColumn(f"level{i + 1}", F.when(goes_on, _parents(f"level{i}")))
    return blocks.withColumn("top", F.coalesce(*[f"level{i}" for i in range(LEVELS, -1, -1)])).checkpoint()


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of each storey, the lowest first; the last has one block for each group."""
    storeys = [_blocks(nodes)]
    largest = storeys[0].agg(F.max("size")).first()[0] or 0
    while largest > SPAN:
        tops = storeys[-1].select("group", F.ceil(F.col("size") / SPAN).alias("size"), F.col("block").alias("place"), F.col("top").alias("digest"))
        storeys.append(_blocks(tops))
        largest = -(-largest // SPAN)
    return storeys


def _siblings(i: int) -> Column:
    """What stands before and after a node's ancestor on level ``i`` within its run; NULL above the top."""
    node = F.floor(F.col("_nth") / RUN**i).cast("int")
    first = F.floor(F.col("_nth") / RUN ** (i + 1)).cast("int") * RUN
    cut = lambda start, nodes: F.substring(F.col(f"level{i}"), start * WIDTH + 1, nodes * WIDTH)
    sides = F.struct(cut(first, node - first).alias("before"), cut(node + 1, first + RUN - 1 - node).alias("after"))
    return F.when(F.col(f"level{i + 1}").isNotNull(), sides)


def _descend(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """Each node with its ``path`` of siblings up to the root; ``above`` has those of the blocks' tops."""
    if above is None:
        blocks = blocks.withColumn("_above", F.array().cast("array<struct<before:string,after:string>>"))
    else:
        blocks = blocks.join(above.withColumnRenamed("path", "_above"), ["group", "block"])
    kept = [] if above is None else [c for c in above.columns if c not in ("group", "block", "path")]
    nodes = blocks.select("group", "_above", *kept, *[f"level{i}" for i in range(LEVELS + 1)], F.posexplode("nodes").alias("_nth", "_node"))
    path = F.concat(F.array_compact(F.array(*[_siblings(i) for i in range(LEVELS)])), F.col("_above"))
    return nodes.select("group", *kept, "_node.*", path.alias("path"))


def build(docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, group: str = "source", key: str = "doc_id", **kept: Column) -> DataFrame:
    """One row for each row of ``docs``: ``key, leaf, subroot, root, path`` and the ``kept`` columns.

    ``path`` holds the siblings before and after the node on every level, from
    the leaf to the root. A group of NULL is a group of its own and comes first;
    rows with a key of NULL come first in their group. Rows that repeat are
    leaves of their own. An empty table has no root and gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("group"), F.col(key).alias("key"), leaf_hash(*map(F.col, columns)).alias("digest"), *[c.alias(f"kept_{n}") for n, c in kept.items()])
    storeys = _climb(_placed(leaves, ["key"]))
    subroots = storeys[-1].select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("top").alias("digest"))
    upper = _climb(_placed(subroots, ["key"]))
    top = upper[-1].select("top").first()
    above = None
    for blocks in reversed(upper):
        above = _descend(blocks, above).withColumnRenamed("place", "block")
    above = above.select(F.col("key").alias("group"), F.lit(0).cast("bigint").alias("block"), "path", F.col("digest").alias("subroot"))
    for blocks in reversed(storeys):
        nodes = _descend(blocks, above)
        above = nodes.select("group", F.col("place").alias("block"), "path", "subroot") if blocks is not storeys[0] else None
    return nodes.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(top and top[0]).alias("root"), "path", *[F.col(f"kept_{n}").alias(n) for n in kept]
    )


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its siblings lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, sides: F.sha2(F.concat(sides["before"], node, sides["after"]), 256))


def proof_digest(path: Column | str) -> Column:
    """Digest of all siblings on a path, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda sides: F.concat(sides["before"], sides["after"])), ""), 256)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, and whether it tells documents apart that lost their line breaks.

    Half of the documents, by a checksum of their id, are hashed again without
    line breaks; their proofs must then lead to another root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chosen = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(2)) == 0
    damaged = leaf_hash(*[F.replace(F.col(c), F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in DOCUMENT_COLUMNS])
    has_breaks = F.coalesce(F.contains("text", F.lit("\n")), F.lit(False))
    rows = build(docs, damaged=F.when(chosen & has_breaks, damaged)).withColumn("folded_root", folded(F.coalesce("damaged", "leaf"), "path"))
    return rows.select(
        F.col("doc_id").cast("bigint"), "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
