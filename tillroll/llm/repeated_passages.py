"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive units: 35 words, or 400 bytes. Every
unit is removed that lies in a window whose content starts anywhere else too.

Texts are parsed so that equal passages get equal symbols, whatever surrounds
them: words by recompression (`recompressed`), bytes by naming the substrings
between leftmost-smaller suffixes, again and again (`smaller_substrings`).
Each window belongs to the symbol with the smallest name inside it, so equal
windows lie alike around equal symbols. Neighbouring windows of one symbol form
a piece. Two hashes stand for a piece: one of its whole span, one of its core,
the part that all its windows share. Then, over the corpus:

- a core that occurs once: none of its windows is repeated;
- a piece that occurs again as a whole: all its windows are repeated;
- otherwise the piece is cut into finer ones and looked at again, down to
  single windows.

Only ends of repeated passages need the finer looks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.prefilter import likely_rows
from tillroll.llm.text_arrays import SpanHasher, TextBlock, byte_values, mixed, text_blocks, word_hashes, words
from tillroll.session import checkpoint_dir


@dataclass
class Symbols:
    """Names in text order. A symbol is the same in every text that has the units ``low`` to ``high`` around it."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompressed(values: np.ndarray, first: np.ndarray, rounds: int = 4) -> Symbols:
    """Name runs of equal words, then pairs of neighbours, in rounds.

    A hash cuts each round's alphabet in two halves; a symbol of the left half
    and a following one of the right half become one symbol. ``first`` has the
    texts' bounds; no symbol spans two texts.
    """
    n = len(values)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begins = np.ones(n, bool)
    begins[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    names, text = mixed(values[start] + (end - start).astype(np.uint64)), text[start]
    low, high = start - 1, end + 1
    for number in range(rounds):
        left = mixed(names + np.uint64(number + 1)) >> np.uint64(63) == 1
        same_text = text[1:] == text[:-1]
        pair = left[:-1] & ~left[1:] & same_text
        is_first, is_second = np.append(pair, False), np.insert(pair, 0, False)
        # A symbol left alone has been seen together with the neighbour that it could have joined.
        after = np.append(np.where(same_text, high[1:], high[:-1] + 1), high[-1:] + 1)
        before = np.insert(np.where(same_text, low[:-1], low[1:] - 1), 0, low[:1] - 1)
        new_low = np.where(is_first | left, low, before)
        new_high = np.where(is_first | left, after, high)
        joined = mixed(names * np.uint64(0x9E3779B97F4A7C15) + np.append(names[1:], names[:1]))
        names = np.where(is_first, joined, names)
        names, low, high, text = (x[~is_second] for x in (names, new_low, new_high, text))
    return Symbols(names, low, high)


def smaller_substrings(values: np.ndarray, first: np.ndarray, rounds: int = 2) -> Symbols:
    """Name the substrings between leftmost-smaller suffixes; their names are the text of the next round.

    A suffix is smaller (or larger) than the one after it; leftmost-smaller ones
    follow a larger one. Where a text's end decides, there is no symbol.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    names, low, high = values, np.arange(len(values)), np.arange(len(values)) + 1
    for _ in range(rounds):
        n = len(names)
        if n < 3:
            return Symbols(names[:0], low[:0], high[:0])
        changes = np.flatnonzero((names[1:] != names[:-1]) | (text[1:] != text[:-1])) + 1
        run = np.zeros(n, np.int64)
        run[changes] = 1
        other = np.append(changes, n - 1)[np.cumsum(run)]  # the next different symbol
        known = (text[other] == text) & (names[other] != names)
        smaller = known & (names[other] > names)
        leftmost = np.flatnonzero(smaller[1:] & known[:-1] & ~smaller[:-1] & (text[1:] == text[:-1])) + 1
        i, j = leftmost[:-1], leftmost[1:]
        whole = text[i] == text[j]
        i, j = i[whole], j[whole]
        names, low, high, text = SpanHasher(names).spans(i, j + 1), low[i - 1], high[other[j]], text[i]
    return Symbols(names, low, high)


@dataclass(frozen=True)
class Unit:
    """What windows are made of, and how finely pieces are cut in each look; the last is 1.

    A core has ``window - step + 1`` units, so the first step must leave enough
    of them to tell passages apart.
    """

    window: int
    steps: tuple[int, ...]
    parse: Callable[[np.ndarray, np.ndarray], Symbols]
    of_words: bool

    def bounds(self, block: TextBlock):
        """Words of the block if they are the units, and the first unit of each text."""
        found = words(block) if self.of_words else None
        return found, found.first if self.of_words else block.offsets

    def values(self, block: TextBlock, found, seed: int) -> np.ndarray:
        return word_hashes(block, found, seed=seed) if self.of_words else byte_values(seed)[block.data]

    def digests(self, block: TextBlock, found, kept: np.ndarray) -> list[str]:
        """SHA-256 of what is left of each text: bytes as they are, words joined by one space."""
        data = block.data
        if not self.of_words:
            left = kept
        else:
            steps = np.zeros(len(data) + 1, np.int8)
            steps[found.starts[kept]] += 1
            steps[found.ends[kept]] -= 1
            left = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
            survivors, text = np.flatnonzero(kept), found.text_of()[kept]
            followed = survivors[:-1][text[1:] == text[:-1]]
            left[found.ends[followed]] = True
            data = data.copy()
            data[found.ends[followed]] = 0x20
        ends = np.concatenate([[0], np.cumsum(left)])[block.offsets].tolist()
        rest = data[left].tobytes()
        return [hashlib.sha256(rest[i:j]).hexdigest() for i, j in zip(ends, ends[1:], strict=False)]


WORDS = Unit(35, (16, 4, 1), recompressed, True)
BYTES = Unit(400, (128, 12, 1), smaller_substrings, False)


def _owned(symbols: Symbols, values: np.ndarray, first: np.ndarray, window: int):
    """Runs of window starts with one owner: ``(text, start, stop, place of the owner)``.

    A window without a whole symbol owns itself, or shares its last equal
    neighbour: that happens in long repetitions.
    """
    n = int(first[-1])
    count = lambda places: np.cumsum(np.bincount(np.clip(places, 0, n + 1), minlength=n + 2))
    # Surroundings may begin before the first text: no window sees such a symbol.
    from_, to = count(symbols.low + 1), count(symbols.high)
    lengths = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(lengths)), lengths)
    start = first[text] + np.arange(len(text)) - (np.cumsum(lengths) - lengths)[text]
    a = from_[start]  # symbols whose surroundings begin before the window
    b = np.maximum(to[start + window], a)
    new = np.ones(len(start), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (text[1:] != text[:-1]) | (a[1:] == b[1:])
    at = np.flatnonzero(new)
    a, b, best = a[at], b[at], np.full(len(at), -1)
    level = np.arange(len(symbols.names))
    width = 1
    while (b - a >= width).any():  # smallest name of each range, from two overlapping power-of-two ranges
        mine = (b - a >= width) & (b - a < 2 * width)
        left, right = level[a[mine]], level[b[mine] - width]
        best[mine] = np.where(symbols.names[left] <= symbols.names[right], left, right)
        left, right = level[:-width], level[width:]
        level = np.where(symbols.names[left] <= symbols.names[right], left, right)
        width *= 2
    text, start, stop = text[at], start[at], start[at] + np.diff(np.append(at, len(start)))
    alone = np.flatnonzero(best < 0)
    content = np.zeros(len(at), np.uint64)
    content[alone] = SpanHasher(values).spans(start[alone], start[alone] + window)
    new = np.ones(len(at), bool)
    new[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1]) | (content[1:] != content[:-1])
    # The last of equal neighbours is a piece of its own, so that they are seen to repeat each other.
    new |= (best < 0) & np.append(new[1:], True)
    at = np.flatnonzero(new)
    stop = stop[np.append(at[1:], len(new)) - 1] if len(at) else stop
    owner = stop - 1
    owned = best[at] >= 0
    owner[owned] = symbols.low[best[at][owned]]
    return text[at], start[at], stop, owner


def _cut(start: np.ndarray, stop: np.ndarray, owner: np.ndarray, step: int):
    """Cut runs of starts where their distance to the owner passes a multiple of ``step``."""
    last, first = (owner - start) // step, (owner - stop + 1) // step
    many = last - first + 1
    row = np.repeat(np.arange(len(start)), many)
    k = last[row] - (np.arange(len(row)) - (np.cumsum(many) - many)[row])
    return row, np.maximum(start[row], owner[row] - (k + 1) * step + 1), np.minimum(stop[row], owner[row] - k * step + 1), owner[row] - k * step


PIECES = "core bigint, piece bigint, doc_id bigint, start int, stop int, owner int, weight int"


def _pieces(block, unit: Unit, step: int, found, first, text, start, stop, owner, weight) -> pa.RecordBatch:
    row, start, stop, core = _cut(start, stop, owner, step)
    by_core, by_piece = (SpanHasher(unit.values(block, found, seed)) for seed in (1, 2))
    base = first[text[row]]
    columns = [
        by_core.spans(core, core + unit.window - step + 1).view(np.int64),
        by_piece.spans(start, stop - 1 + unit.window).view(np.int64),
        block.rows["doc_id"].take(pa.array(text[row])),
        *[pa.array((x - base).astype(np.int32)) for x in (start, stop, owner[row])],
        pa.array(weight[row].astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["core", "piece", "doc_id", "start", "stop", "owner", "weight"])


def _all_pieces(docs: DataFrame, unit: Unit) -> DataFrame:
    def run(batches):
        for block in text_blocks(batches):
            found, first = unit.bounds(block)
            if not first[-1]:
                continue
            values = unit.values(block, found, 3)
            owned = _owned(unit.parse(values, first), values, first, unit.window)
            yield _pieces(block, unit, unit.steps[0], found, first, *owned, np.ones(len(owned[0]), np.int32))

    return docs.mapInArrow(run, PIECES)


def _finer_pieces(docs: DataFrame, open_pieces: DataFrame, unit: Unit, step: int) -> DataFrame:
    per_doc = open_pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "owner", "weight")).alias("pieces"))

    def run(batches):
        for block in text_blocks(batches):
            found, first = unit.bounds(block)
            lists = block.rows["pieces"]
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            rows = lists.flatten()
            start, stop, owner, weight = (rows.field(i).to_numpy().astype(np.int64) for i in range(4))
            inside = stop - 1 + unit.window <= np.diff(first)[text]
            text, start, stop, owner, weight = (x[inside] for x in (text, start, stop, owner, weight))
            base = first[text]
            yield _pieces(block, unit, step, found, first, text, start + base, stop + base, owner + base, weight)

    return docs.join(per_doc, "doc_id").mapInArrow(run, PIECES)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write to the shared folder and read back; smaller than a checkpoint."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _judge(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated pieces, and those to look at more finely.

    ``weight`` is 2 for pieces that are known to be repeated and only serve as
    evidence for others.
    """
    kinds = pieces.groupBy("core", "piece").agg(
        F.sum("weight").alias("n"), F.min(F.struct("doc_id", "start", "stop", "owner")).alias("one")
    )
    mixed_cores = kinds.groupBy("core").agg(F.count_if(F.col("n") == 1).alias("singles"), F.count(F.lit(1)).alias("kinds"))
    judged = kinds.join(mixed_cores.where("singles > 0 and kinds > 1").select("core"), "core")
    repeated = pieces.where("weight = 1").join(kinds.where("n > 1").select("core", "piece"), ["core", "piece"]).select("doc_id", "start", "stop")
    unclear = judged.select("one.*", F.when(F.col("n") > 1, 2).otherwise(1).alias("weight"))
    return repeated, unclear


def repeated_windows(docs: DataFrame, unit: Unit) -> tuple[DataFrame, DataFrame]:
    """``doc_id, start, stop`` of runs of repeated window starts, and the documents that have shared content."""
    folder = f"{checkpoint_dir(docs.sparkSession)}/repeats-{uuid.uuid4().hex}"
    pieces = _all_pieces(docs, unit)
    cores = pieces.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    pieces = _stored(pieces.join(cores, "core"), folder, "pieces-0")
    ids = pieces.select("doc_id").distinct()
    shared = _stored(likely_rows(docs, ids, "doc_id").join(ids, "doc_id"), folder, "texts")
    found = None
    for i, step in enumerate(unit.steps):
        repeated, unclear = _judge(pieces)
        found = repeated if found is None else found.unionByName(repeated)
        if step > 1:
            finer = _finer_pieces(shared, unclear, unit, unit.steps[i + 1])
            pieces = _stored(finer, folder, f"pieces-{i + 1}")
    return found, shared


def remove_repeats(docs: DataFrame, unit: Unit) -> DataFrame:
    """``doc_id, n_units, n_removed, n_spans, kept_sha256`` for every document.

    ``n_spans`` counts maximal removed runs. NULL and empty texts have no units;
    texts shorter than a window stay whole. ``doc_id`` names a text; rows without
    one stay whole but count as occurrences.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    found, shared = repeated_windows(docs, unit)
    per_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    schema = "doc_id bigint, n_units bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

    def run(batches):
        for block in text_blocks(batches):
            bounds, first = unit.bounds(block)
            steps = np.zeros(int(first[-1]) + 1, np.int64)
            if "runs" in block.rows.schema.names:
                lists = block.rows["runs"]
                text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                start, stop = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
                np.add.at(steps, np.minimum(first[text] + start, first[text + 1]), 1)
                np.add.at(steps, np.minimum(first[text] + stop - 1 + unit.window, first[text + 1]), -1)
            gone = np.cumsum(steps[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            starts = first[:-1][first[:-1] < len(gone)]
            begins[starts] = gone[starts]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[first])
            columns = [np.diff(first), count(gone), count(begins)]
            yield pa.RecordBatch.from_arrays(
                [block.rows["doc_id"], *[pa.array(c.astype(np.int64)) for c in columns], pa.array(unit.digests(block, bounds, ~gone), pa.string())],
                names=["doc_id", "n_units", "n_removed", "n_spans", "kept_sha256"],
            )

    changed = shared.join(per_doc, "doc_id").mapInArrow(run, schema).select("doc_id", F.struct("n_removed", "n_spans", "kept_sha256").alias("new"))
    whole = docs.mapInArrow(run, schema)
    pick = lambda name: F.coalesce(F.col(f"new.{name}"), F.col(name)).alias(name)
    return whole.join(changed.dropDuplicates(["doc_id"]), "doc_id", "left").select("doc_id", "n_units", *map(pick, ["n_removed", "n_spans", "kept_sha256"]))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice."""
    result = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), WORDS)
    return result.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    result = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), BYTES)
    return result.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
