"""Ranked search for the texts that match a set of queries best.

The weight of a term in a text grows with how often it occurs there, less in
longer texts; a query's score adds these impacts, each times the rarity of the
term among all texts. Ranking every text for every query exactly would be slow,
so each text's impacts fold into a sketch first: terms are hashed to a fixed
number of coordinates, and each keeps the greatest impact that fell on it. The
coordinates of a query's terms then bound its score from above. Texts are
scored exactly from the highest bound down, until no bound reaches the scores
already found.

Queries are sent to the tasks in batches of bounded size; every text is read
whole, in its place, and only the best of each task are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import LOWER, TextBlock, text_blocks, word_hashes, words

#: Coordinates of a sketch.
COORDINATES = 4096
#: Terms of the queries that are held by each task at once.
BATCH = 200_000

#: ASCII letters and digits and all bytes of other characters make terms; A-Z count as a-z.
IN_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@dataclass
class Terms:
    """The distinct terms of a block's texts: those of text ``i`` are ``first[i]`` to ``first[i + 1]``, by hash."""

    hashes: np.ndarray
    times: np.ndarray
    first: np.ndarray
    lengths: np.ndarray  # terms of each text, with repeats


def terms_of(block: TextBlock) -> Terms:
    found = words(block, IN_TERM)
    hashes, text = word_hashes(block, found, LOWER), found.text_of()
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(hashes)))
    return Terms(hashes[at], times, np.searchsorted(text[at], np.arange(len(found.first))), np.diff(found.first))


def query_terms(items: DataFrame) -> DataFrame:
    """``query, item_id, terms``: a number for each row of ``items`` and the hashes of its distinct terms."""

    def run(batches):
        for block in text_blocks(batches):
            found = terms_of(block)
            lists = pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.rows["query"], block.rows["item_id"], lists], names=["query", "item_id", "terms"])

    id_type = items.schema["item_id"].dataType.simpleString()
    numbered = items.select(F.monotonically_increasing_id().alias("query"), "item_id", "text")
    return numbered.mapInArrow(run, f"query bigint, item_id {id_type}, terms array<bigint>")


def _counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Texts with a term, terms of all texts, and in how many texts each of the sorted ``vocabulary`` occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)  # at most BATCH terms and those of one query

    def run(batches):
        known, held = sent.value, np.zeros(len(sent.value) + 2, np.int64)
        for block in text_blocks(batches):
            found = terms_of(block)
            at = np.minimum(np.searchsorted(known, found.hashes), max(len(known) - 1, 0))
            if len(known):
                np.add.at(held, at[known[at] == found.hashes], 1)
            held[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["place", "n"])

    rows = docs.select("text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary) + 2, np.int64)
    held[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return int(held[-2]), int(held[-1]), held[:-2]


def rarity(texts: int, holding: np.ndarray) -> np.ndarray:
    """Whole-number weight of terms that ``holding`` of all ``texts`` have."""
    return np.floor(1000 * np.log((2 * texts + 2) / (2 * holding + 1))).astype(np.int64)


def impacts(times: np.ndarray, length: np.ndarray, texts: int, total: int) -> np.ndarray:
    """What a term counts that occurs ``times`` in a text of ``length`` terms, in millionths."""
    size = 10 + (90 * length * texts) // max(total, 1)
    return (1_000_000_000 * times) // (1000 * times + 8 * size)


@dataclass
class Queries:
    """Terms of query ``i`` and their weights are those from ``first[i]`` to ``first[i + 1]``."""

    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    first: np.ndarray


class Best:
    """The ``k`` best ``(score, -id)`` of each query that one task has seen, worst first."""

    def __init__(self, queries: int, k: int):
        self.k, self.rows = k, [[] for _ in range(queries)]
        self.least = np.zeros(queries, np.int64)  # below this score no text gets in

    def add(self, query: int, found: list[tuple[int, int]]) -> None:
        self.rows[query] = sorted(self.rows[query] + found)[-self.k :]
        if len(self.rows[query]) == self.k:
            self.least[query] = self.rows[query][0][0]


def rank_block(found: Terms, impact: np.ndarray, ids: np.ndarray, queries: Queries, best: Best, coordinates: int = COORDINATES) -> int:
    """Put the block's texts into ``best``; returns how many scores were computed exactly."""
    n, slot = len(ids), lambda hashes: (hashes >> np.uint64(20)) % np.uint64(coordinates)
    text = np.repeat(np.arange(n), np.diff(found.first))
    sketch = np.zeros((coordinates, n), np.int64)
    np.maximum.at(sketch, (slot(found.hashes), text), impact)
    scored = 0
    for q in range(len(queries.numbers)):
        mine = slice(queries.first[q], queries.first[q + 1])
        terms, weights = queries.terms[mine], queries.weights[mine]
        if not len(terms):
            continue
        bound = weights @ sketch[slot(terms)]
        candidates = np.flatnonzero((bound > 0) & (bound >= best.least[q]))
        candidates = candidates[np.lexsort((ids[candidates], -bound[candidates]))]
        for at in range(0, len(candidates), best.k):
            some = candidates[at : at + best.k]
            if bound[some[0]] < best.least[q]:
                break
            rows = []
            for i in some.tolist():
                own = found.hashes[found.first[i] : found.first[i + 1]]
                place = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                same = own[place] == terms
                score = int(weights[same] @ impact[found.first[i] + place[same]])
                if score > 0:
                    rows.append((score, -int(ids[i])))
            scored += len(some)
            best.add(q, rows)
    return scored


def _search(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """``query, doc_id, score``: the best texts of every task for each query."""
    terms = items["terms"].combine_chunks()
    flat, first = terms.values.to_numpy().view(np.uint64), terms.offsets.to_numpy()
    vocabulary, term = np.unique(flat, return_inverse=True)
    texts, total, holding = _counts(docs, vocabulary)
    weights = rarity(texts, holding)[term] if len(flat) else np.zeros(0, np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(Queries(items["query"].to_numpy(), flat, weights, first))
    absent = np.iinfo(np.int64).max  # stands for an id of NULL, so that such rows come last among equals

    def run(batches):
        queries = sent.value
        best = Best(len(queries.numbers), k)
        for block in text_blocks(batches):
            found = terms_of(block)
            impact = impacts(found.times, np.repeat(found.lengths, np.diff(found.first)), texts, total)
            rank_block(found, impact, block.rows["doc_id"].fill_null(absent).to_numpy(), queries, best)
        rows = [(q, -i, score) for q, own in zip(queries.numbers.tolist(), best.rows, strict=True) for score, i in own]
        query, doc, score = zip(*rows, strict=True) if rows else ([], [], [])
        doc = pa.array([None if i == absent else i for i in doc], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), doc, pa.array(score, pa.int64())], names=["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10, batch: int = BATCH) -> DataFrame:
    """The ``k`` best texts for each row of ``items``: ``item_id, rank, doc_id, score``.

    Equal scores rank by ascending ``doc_id``, rows without one last. Each row
    of either table counts for itself, whether ids repeat or not. Texts of NULL
    or without a term match nothing, and queries without a match have no rows.
    """
    queries = query_terms(items).checkpoint()
    size = queries.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = -(-size // batch) or 1
    found = None
    for part in range(parts):
        rows = _search(docs, queries.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).select("query", "terms").toArrow(), k)
        found = rows if found is None else found.unionByName(rows)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
