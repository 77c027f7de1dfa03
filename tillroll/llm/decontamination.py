"""Removal of benchmark passages from training documents.

The windows of ten consecutive words of every benchmark item form a hash set
that each task holds while it scans whole documents. A first hash finds
candidate positions, a second one, over other random values, verifies them.
Sets of more than `SLICE` windows are scanned slice by slice, so what a task
holds stays bounded however large the benchmark is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import LOWER, SpanHasher, TextBlock, text_blocks, word_hashes, word_windows, words

WINDOW = 10
#: Windows sent to the tasks at once, about 30 bytes each.
SLICE = 1_000_000

#: Letters, digits and all bytes of non-ASCII characters make words; A-Z count as a-z.
IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _hashed_words(block: TextBlock):
    found = words(block, IN_WORD)
    return found, [word_hashes(block, found, LOWER, seed) for seed in (1, 2)]


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per window of each item: ``item_id, size, h1, h2``.

    An item of fewer words than ``window`` is one window; one without words has none.
    """

    def run(batches):
        for block in text_blocks(batches):
            found, hashes = _hashed_words(block)
            item, starts, ends = word_windows(found, window)
            spans = [SpanHasher(h).spans(starts, ends).view(np.int64) for h in hashes]
            yield pa.RecordBatch.from_arrays(
                [block.rows["item_id"].take(pa.array(item)), pa.array(ends - starts, pa.int32()), *map(pa.array, spans)],
                names=["item_id", "size", "h1", "h2"],
            )

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, size int, h1 bigint, h2 bigint"
    )


_FOUND = "struct<n_words:bigint,hits:array<int>,items:array<string>>"


def _scan(docs: DataFrame, table: pa.Table, name: str, keep_text: bool = True) -> DataFrame:
    """Add ``name``, the positions of hit words and the ids of found items, to every row.

    What an earlier scan has put there is kept and added to.
    """
    h1, h2 = (table[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
    order = np.argsort(h1, kind="stable")
    ids = np.array(table["item_id"].to_pylist(), object)
    sent = docs.sparkSession.sparkContext.broadcast((table["size"].to_numpy()[order], h1[order], h2[order], ids[order]))
    earlier = name in docs.columns

    def run(batches):
        sizes, h1, h2, ids = sent.value
        seen = np.zeros(1 << 24, bool)  # by the hash's leading bits: most windows need no search
        seen[h1 >> np.uint64(40)] = True
        for block in text_blocks(batches):
            found, (first, second) = _hashed_words(block)
            doc_of, verify = found.text_of(), SpanHasher(second)
            steps, items = np.zeros(len(doc_of) + 1, np.int64), []
            for size in np.unique(sizes).tolist():
                hashes = SpanHasher(first).windows(size)
                maybe = np.flatnonzero(seen[hashes >> np.uint64(40)])
                maybe = maybe[doc_of[maybe] == doc_of[maybe + size - 1]]
                low = np.searchsorted(h1, hashes[maybe], "left")
                many = np.searchsorted(h1, hashes[maybe], "right") - low
                at = np.repeat(maybe, many)
                row = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(len(at))
                same = (sizes[row] == size) & (h2[row] == verify.spans(at, at + size))
                at, row = at[same], row[same]
                np.add.at(steps, at, 1)
                np.subtract.at(steps, at + size, 1)
                items += zip(doc_of[at].tolist(), ids[row], strict=True)
            hit = np.cumsum(steps[:-1]) > 0
            by_doc = [set() for _ in range(block.rows.num_rows)]
            if earlier:
                before = block.rows[name]
                for doc, (hits, known) in enumerate(zip(before.field("hits").to_pylist(), before.field("items").to_pylist(), strict=True)):
                    hit[found.first[doc] + np.array(hits, np.int64)] = True
                    by_doc[doc].update(known)
            for doc, item in set(items):
                by_doc[doc].add(item)
            hit = np.flatnonzero(hit)
            ends = np.searchsorted(hit, found.first)
            places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hit - found.first[doc_of[hit]], pa.int32()))
            named = pa.array([sorted(own) for own in by_doc], pa.list_(pa.string()))
            result = pa.StructArray.from_arrays([pa.array(np.diff(found.first), pa.int64()), places, named], ["n_words", "hits", "items"])
            rows = block.rows.drop_columns([name] * earlier + ["text"] * (not keep_text))
            yield pa.RecordBatch.from_arrays([*rows.columns, result], names=[*rows.schema.names, name])

    kept = docs.drop(name) if keep_text else docs.drop(name, "text")
    return docs.mapInArrow(run, kept.withColumn(name, F.lit(None).cast(_FOUND)).schema)


def _scanned(docs: DataFrame, items: DataFrame, name: str, window: int, limit: int, keep_text: bool) -> DataFrame:
    """Scan for all windows, at most about ``limit`` of them at a time."""
    windows = benchmark_windows(items, window).distinct().checkpoint()
    parts = -(-windows.count() // limit) or 1
    for part in range(parts):
        some = windows.where(F.pmod(F.xxhash64("h1"), F.lit(parts)) == part).toArrow()
        last = part == parts - 1
        docs = _scan(docs, some, name, keep_text or not last)
        if not last:  # done before the next windows are sent, so that only some are held
            docs = docs.checkpoint()
    return docs


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer one that is no column of ``docs``."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def find_benchmark_words(docs: DataFrame, items: DataFrame, window: int = WINDOW, limit: int = SLICE) -> DataFrame:
    """Words of each document that lie inside an occurrence of a benchmark window.

    Returns a row for each row of ``docs``: ``doc_id, n_words``, ``hits`` (word positions
    from 0, ascending) and ``items`` (found item ids, sorted as strings). NULL texts have
    no words. Without benchmark windows nothing is hit.
    """
    return _scanned(docs.select("doc_id", "text"), items, "found", window, limit, False).select("doc_id", "found.*")


def remove_benchmark_words(docs: DataFrame, items: DataFrame, most: float = 0.5, window: int = WINDOW, limit: int = SLICE) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents of which more than ``most`` is such words.

    Each row is judged by its own text, whatever its id. Rows without a hit stay
    as they are, byte for byte. Where words are cut, one space stands for the
    gap. ``n_chars``, if present, is counted anew for cut texts.
    """
    name = _free_name(docs, "found")
    found = _scanned(docs, items, name, window, limit, True)
    hits = F.size(f"{name}.hits")
    found = found.where(hits <= F.lit(most) * F.col(f"{name}.n_words"))

    def run(batches):
        for block in text_blocks(batches):
            bounds, texts = words(block, IN_WORD), block.rows["text"].to_pylist()
            for i, hit in enumerate(block.rows[name].field("hits").to_pylist()):
                if not hit:
                    continue
                raw = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes()
                base, kept, at = int(block.offsets[i]), [], 0
                for run_ in np.split(np.array(hit), np.flatnonzero(np.diff(hit) > 1) + 1):
                    word = bounds.first[i] + run_
                    kept.append(raw[at : bounds.starts[word[0]] - base])
                    at = int(bounds.ends[word[-1]]) - base
                texts[i] = " ".join([*(k.decode() for k in kept), raw[at:].decode()])
            at = block.rows.schema.get_field_index("text")
            yield block.rows.set_column(at, "text", pa.array(texts, pa.string()))

    cleaned = found.mapInArrow(run, found.schema)
    if "n_chars" in docs.columns:
        counted = F.when(hits > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", counted.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Hit words and benchmark items of every document, with a digest of the item ids."""
    found = find_benchmark_words(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        F.col("doc_id").cast("bigint"),
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
