"""Documents that share most of their word shingles, joined through groups.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. The join works on groups instead of pairs:

1. Documents with equal sets are one from here on. A document that shares too
   few of its smallest shingle hashes with any other has no link and is done.
2. The others are put into small groups of similar documents, those that share
   most of these hashes with one document, their leader. Each is compared with
   its group and with the leader, which already connects most near copies.
3. The token-group matrix holds which shingles occur in which group. Linked
   documents share one of their rarest shingles, so groups are paired that have
   one in common, unless a leader connects them. The documents of one group are taken to the
   other if enough of their smallest hashes occur there. There the union of the group's
   shingles bounds their overlap with every member; only where that bound is high
   enough are the members compared one by one.
4. Connected documents form a component, named by its smallest id.

No step lists the pairs of a group, and the groups of one large cluster are not
compared with each other. Only documents without a link below 0.75 in
sight are left out in step 1: for linked ones the chance is under 1e-9.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import LOWER, SpanHasher, mixed, text_blocks, word_hashes, word_windows, words
from tillroll.operators.graph import connected_components
from tillroll.session import checkpoint_dir

SHINGLE = 5
#: Documents are linked from this percentage of common shingles on.
PERCENT = 75
#: Hashes kept of each document to see whether it has a partner at all.
SAMPLE = 32
#: Shingles that are known to be frequent and looked up last; a fixed number for any corpus.
FREQUENT = 100_000
#: Members of a group, and documents compared with it at once.
GROUP, GUESTS = 256, 256


def shingle_sets(block) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    found = words(block)
    text, starts, ends = word_windows(found, SHINGLE)
    hashes = SpanHasher(word_hashes(block, found, LOWER)).spans(starts, ends)
    at = np.searchsorted(text, np.arange(block.rows.num_rows + 1)).tolist()
    return [np.unique(hashes[i:j]) for i, j in zip(at, at[1:], strict=False)]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: size of its shingle set, two digests of the set, and its smallest hashes."""

    def run(batches):
        for block in text_blocks(batches):
            sets = shingle_sets(block)
            digests = [
                np.array([mixed(s * np.uint64(m)).sum() for s in sets], np.uint64).view(np.int64)
                for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
            ]
            yield pa.RecordBatch.from_arrays(
                [block.rows["doc_id"], pa.array(list(map(len, sets)), pa.int64()), *map(pa.array, digests), _lists([s[:SAMPLE] for s in sets])],
                names=["doc_id", "n_shingles", "d1", "d2", "sample"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, d1 bigint, d2 bigint, sample array<bigint>")


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that joins are planned by its true size."""
    folder = f"{checkpoint_dir(df.sparkSession)}/near-copies-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _with_partners(distinct: DataFrame, least: float) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, leader`` of documents that may have a link; and the most frequent shingles, rarest first.

    A shingle leads to the document that has most of its own hashes in common
    with others: the least changed of near copies. A document's leader is the
    one that most of its shared hashes lead to.
    """
    tokens = distinct.select("doc_id", F.explode("sample").alias("token"), F.size("sample").alias("size"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1").checkpoint()
    frequent = counts.where("held > 8").orderBy(F.desc("held"), "token").limit(FREQUENT).select("token").toArrow()
    # One row for each document keeps its shared hashes small: at most `SAMPLE` numbers.
    shared = tokens.join(counts.select("token"), "token").groupBy("doc_id").agg(F.collect_list("token").alias("tokens"), F.first("size").alias("size"))
    known = shared.select("doc_id", "tokens", (F.size("tokens") / F.col("size")).alias("share")).where(F.col("share") >= least).checkpoint()
    each = known.select("doc_id", "share", F.explode("tokens").alias("token"))
    leads = each.groupBy("token").agg((-F.max(F.struct("share", -F.col("doc_id")))["col2"]).alias("leader"))
    votes = each.join(leads, "token").groupBy("doc_id", "leader").agg(F.count(F.lit(1)).alias("n"))
    found = votes.groupBy("doc_id").agg((-F.max(F.struct("n", -F.col("leader")))["col2"]).alias("leader"))
    if least <= 0:
        found = distinct.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("leader", "doc_id").alias("leader"))
    return _stored(found), frequent["token"].to_numpy()[::-1].view(np.uint64)


def _grouped(rows: DataFrame, by: str) -> DataFrame:
    """Add ``group`` and ``parts``: rows with the same ``by``, dealt into parts of about `GROUP`."""
    sizes = rows.groupBy(by).agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return rows.join(sizes, by).withColumn("group", F.xxhash64(F.lit(by), by, part))


def _token_sets(docs: DataFrame, found: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id, tokens, rare``: whole shingle sets, and those that a linked document must share one of."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)  # at most FREQUENT numbers

    def run(batches):
        order = np.argsort(sent.value)
        known = sent.value[order]
        for block in text_blocks(batches):
            sets, rare = shingle_sets(block), []
            for tokens in sets:
                at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                rank = np.where(known[at] == tokens, order[at] + 1, 0) if len(known) else np.zeros(len(tokens), int)
                needed = -(-len(tokens) * PERCENT // 100)
                rare.append(tokens[np.argsort(rank, kind="stable")][: len(tokens) - needed + 1])
            yield pa.RecordBatch.from_arrays([block.rows["doc_id"], _lists(sets), _lists(rare)], names=["doc_id", "tokens", "rare"])

    rows = docs.select("doc_id", "text").join(found.select("doc_id"), "doc_id", "left_semi")
    return rows.mapInArrow(run, "doc_id bigint, tokens array<bigint>, rare array<bigint>")


def compare(ids: np.ndarray, member: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """For each document the smallest id it is linked with inside this group, directly or through others.

    Guests (not ``member``) are compared with members only, and only if the
    group's union holds enough of their shingles.
    """
    sizes = np.array(list(map(len, sets)))
    union = np.unique(np.concatenate([s for s, m in zip(sets, member, strict=True) if m]))
    overlap = np.array([n if m else np.isin(s, union, assume_unique=True).sum() for s, m, n in zip(sets, member, sizes, strict=True)])
    opened = np.flatnonzero(100 * overlap >= PERCENT * sizes)
    flat = np.concatenate([sets[i] for i in opened])
    tokens, column, held = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(opened)), sizes[opened])
    shared = held[column] > 1
    column, row = (np.cumsum(held > 1) - 1)[column[shared]], row[shared]
    common = np.zeros((len(opened), len(opened)), np.float32)
    by_column = np.argsort(column, kind="stable")
    column, row = column[by_column], row[by_column]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, [start, start + 2048]))
        held_by = np.zeros((len(opened), 2048), np.float32)
        held_by[row[part], column[part] - start] = 1
        common += held_by @ held_by.T
    n = sizes[opened]
    linked = 100 * common >= PERCENT * (n[:, None] + n[None, :] - common)
    linked &= member[opened][:, None] | member[opened][None, :]
    np.fill_diagonal(linked, True)
    label = ids[opened].copy()
    while True:
        least = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(1)
        if (least == label).all():
            break
        label = least
    out = ids.copy()
    out[opened] = label
    return out


def _sets_of(table: pa.Table) -> list[np.ndarray]:
    tokens = table["tokens"].combine_chunks()
    ends, flat = tokens.offsets.to_numpy(), tokens.values.to_numpy().view(np.uint64)
    return [flat[i:j] for i, j in zip(ends, ends[1:], strict=False)]


def _with_leaders(sets: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, leader, cluster, whole``: documents compared with their leader and within their group.

    Those with the same ``cluster`` are connected; it is the leader if they are
    connected with it. ``whole``: the leader has no other group.
    """
    placed = _grouped(found, "leader")
    own = placed.select("group", "doc_id", "leader", F.lit(True).alias("own"))
    leads = placed.select("group", F.col("leader").alias("doc_id"), "leader", F.lit(False).alias("own")).distinct()
    rows = own.unionByName(leads).groupBy("group", "doc_id", "leader").agg(F.max("own").alias("own"))
    several = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")

    def run(table: pa.Table) -> pa.Table:
        ids, own = table["doc_id"].to_numpy(), table["own"].to_numpy()
        linked = compare(ids, np.ones(len(ids), bool), _sets_of(table))
        leader = table["leader"][0].as_py()
        linked[linked == linked[ids == leader][0]] = leader
        return pa.table({"doc_id": ids[own], "cluster": linked[own]})

    inside = rows.join(several, "group").join(sets.select("doc_id", "tokens"), "doc_id").groupBy("group").applyInArrow(run, "doc_id bigint, cluster bigint")
    return placed.join(inside, "doc_id", "left").select(
        "doc_id", "leader", F.coalesce("cluster", "doc_id").alias("cluster"), (F.col("parts") == 1).alias("whole")
    )


def _regrouped(clusters: DataFrame) -> DataFrame:
    """``doc_id, group, unit, rank, done``: where documents stand when the rest of the links is sought.

    A large cluster is a unit of its own, cut into groups that need not be
    compared with each other. All other documents are grouped by leader again,
    and each such group is a unit. ``rank`` puts larger clusters last; ``done``
    marks groups whose members have all been compared.
    """
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    sized = clusters.join(sizes, "cluster")
    large = _grouped(sized.where(F.col("size") >= GROUP), "cluster").select(
        "doc_id", "group", F.xxhash64(F.lit("unit"), "cluster").alias("unit"), F.col("size").alias("rank"), F.lit(True).alias("done")
    )
    rest = _grouped(sized.where(F.col("size") < GROUP), "leader").select(
        "doc_id", "group", F.col("group").alias("unit"), F.lit(0).cast("bigint").alias("rank"), F.col("whole").alias("done")
    )
    return large.unionByName(rest)


def _sizes_allow(low: str, high: str) -> Column:
    """Whether sets of ``low`` to ``high`` shingles can be linked with some of ``host_low`` to ``host_high``."""
    return (100 * F.col(high) >= PERCENT * F.col("host_low")) & (100 * F.col("host_high") >= PERCENT * F.col(low))


def _links(all_sets: DataFrame, placed: DataFrame, least_shared: float) -> DataFrame:
    """``doc_id, linked``: links between documents of different units, and within groups that are not done.

    Of two units that share a rare shingle, the documents of the lower one
    visit the groups of the other.
    """
    sets = all_sets.join(placed, "doc_id").withColumn("n", F.size("tokens")).checkpoint()
    # Sets of linked documents differ little in size, so units are paired only where holders of the shingle do.
    span = (F.min("n").alias("low"), F.max("n").alias("high"))
    matrix = sets.select("unit", "rank", "n", F.explode("rare").alias("token")).groupBy("unit", "rank", "token").agg(*span)
    hosts = matrix.select("token", *[F.col(c).alias(f"host_{c}") for c in ("unit", "rank", "low", "high")])
    above = F.struct("rank", "unit") < F.struct("host_rank", "host_unit")
    met = matrix.join(hosts, "token").where(above & _sizes_allow("low", "high"))
    pairs = met.groupBy("unit", "host_unit").agg(F.min("host_low").alias("host_low"), F.max("host_high").alias("host_high"))
    # The smallest hashes bound the overlap of a document with a group before any whole set is sent there.
    least = sets.select("doc_id", "unit", "group", "n", F.slice("tokens", 1, SAMPLE).alias("sample"))
    unions = least.groupBy(F.col("unit").alias("host_unit"), F.col("group").alias("host")).agg(
        F.array_distinct(F.flatten(F.collect_list("sample"))).alias("union")
    )
    guests = pairs.join(least.drop("group"), "unit").where(_sizes_allow("n", "n")).select("doc_id", "host_unit", "sample")
    bounded = guests.join(unions, "host_unit")
    visits = bounded.where(F.size(F.array_intersect("sample", "union")) >= least_shared * F.size("sample")).select("doc_id", "host").checkpoint()
    # A host with many guests sees them in several sittings, each with all members.
    sittings = visits.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GUESTS).cast("int").alias("sittings"))
    guests = (
        visits.join(sittings, "host")
        .withColumn("sitting", F.pmod(F.xxhash64("doc_id"), F.col("sittings")).cast("int"))
        .join(sets.select("doc_id", "tokens"), "doc_id")
        .select("host", "sitting", "doc_id", F.lit(False).alias("member"), "tokens")
    )
    several = sets.groupBy(F.col("group").alias("host")).agg((F.count_if(~F.col("done")) > 1).alias("open"))
    members = (
        sets.select(F.col("group").alias("host"), "doc_id", "tokens")
        .join(several.join(sittings, "host", "left").where("open or sittings is not null"), "host")
        .select("host", F.explode(F.sequence(F.lit(0), F.coalesce("sittings", F.lit(1)) - 1)).alias("sitting"), "doc_id", F.lit(True).alias("member"), "tokens")
    )

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        linked = compare(ids, table["member"].to_numpy(), _sets_of(table)) if len(ids) > 1 else ids
        return pa.table({"doc_id": ids, "linked": linked}).filter(pa.array(linked != ids))

    return members.unionByName(guests).groupBy("host", "sitting").applyInArrow(run, "doc_id bigint, linked bigint")


def similar_groups(docs: DataFrame, least_shared: float = 0.25) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id reachable by links. Texts that are
    NULL, empty or without words have no shingles and no link. Rows without an
    id stand alone, with a component of NULL. Documents are only compared that
    share ``least_shared`` of their `SAMPLE` smallest hashes with others; at 0
    none is left out, at the cost of comparing many more.
    """
    all_docs = sketches(docs.select(F.col("doc_id").cast("bigint"), "text")).checkpoint()
    some = all_docs.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    distinct = some.groupBy("d1", "d2").agg(F.min(F.struct("doc_id", "sample")).alias("first")).select("d1", "d2", "first.*").checkpoint()
    found, frequent = _with_partners(distinct, least_shared)
    sets = _token_sets(docs, found, frequent).checkpoint()
    clusters = _with_leaders(sets, found).checkpoint()
    links = _links(sets, _regrouped(clusters), least_shared).unionByName(
        clusters.where("cluster != doc_id").select("doc_id", F.col("cluster").alias("linked"))
    )
    ends = links.select("doc_id", F.col("linked").alias("key")).unionByName(links.select(F.col("linked").alias("doc_id"), F.col("linked").alias("key")))
    components = connected_components(ends, "doc_id", "key")
    named = distinct.select("d1", "d2", "doc_id").join(components, "doc_id", "left")
    named = named.select("d1", "d2", F.coalesce("component", "doc_id").alias("component_id"))
    return all_docs.join(named, ["d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of every group of near copies, with its columns as they are: that with the smallest id.

    Rows are told apart by a hash of id and text, so rows without an id count
    like others, and of rows that repeat both one is kept. Texts without words
    belong to no group and all stay.
    """
    # 63 bits: positive, as ids are. Only rows that repeat id and text share a key.
    keyed = docs.withColumn("_row", F.shiftrightunsigned(F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"), 1))
    groups = similar_groups(keyed.select(F.col("_row").alias("doc_id"), "text")).where("n_shingles > 0")
    rows = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("_copies"))
    ids = keyed.select("_row", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "_copies")).alias("first")
    kept = rows.join(ids, "_row").groupBy("component").agg(first).select("first._row", "first._copies").checkpoint()
    alone = keyed.join(kept.where("_copies = 1"), "_row", "left_semi")
    repeated = keyed.join(kept.where("_copies > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    wordless = keyed.where(~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)))
    return alone.unionByName(repeated).unionByName(wordless).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all documents: each with its set size and component."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
