"""Quality scores from a sparse ensemble of rules over text statistics.

A random forest proposes rules: every path from a root is a conjunction of
thresholds on statistics. A logistic regression with an L1 penalty weighs the
rules and drops most of them. What is left is one Spark column expression.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import text_blocks, word_hashes, words

#: Labelled texts the rules are learned from, those first in an order by hash.
TRAINING_TEXTS = 10_000
TREES, DEPTH, PENALTY = 20, 3, 0.0003
#: A text counts as good from this score on.
THRESHOLD = 0.3

STATISTICS = ["log_words", "word_length", "capitals", "digits", "marks", "symbols", "breaks", "distinct", "repeats"]

_in = lambda chars: np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
_CAPITALS = _in(bytes(range(ord("A"), ord("Z") + 1)))
_LETTERS = _CAPITALS | _in(bytes(range(ord("a"), ord("z") + 1)))
_KINDS = [_in(b"0123456789"), _in(b".,;:!?'\"()-"), _in(b"#$%&*+/<=>@[\\]^_`{|}~"), _in(b"\n")]


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns of `STATISTICS`, counted over each whole text; all are 0 for empty and NULL texts.

    Shares are of bytes (``capitals``: of ASCII letters), ``distinct`` and
    ``repeats`` (same as the word before) of words.
    """
    kept = docs.drop(*STATISTICS)
    schema = kept.select("*", *[F.lit(0.0).alias(s) for s in STATISTICS]).schema

    def run(batches):
        for block in text_blocks(batches):
            found = words(block)
            hashes, of = word_hashes(block, found), found.text_of()
            n_bytes, n_words = np.diff(block.offsets), np.diff(found.first)
            sums = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
            share = lambda part, whole: part / np.maximum(whole, 1)
            unique = np.unique(hashes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
            again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])])[: len(hashes)]
            statistics = [
                np.log1p(n_words),
                share(sums(found.ends - found.starts, found.first), n_words),
                share(sums(_CAPITALS[block.data], block.offsets), sums(_LETTERS[block.data], block.offsets)),
                *[share(sums(kind[block.data], block.offsets), n_bytes) for kind in _KINDS],
                share(np.bincount(of[unique], minlength=len(n_words)), n_words),
                share(sums(again, found.first), n_words),
            ]
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, *[pa.array(s.astype(np.float64)) for s in statistics]],
                names=[*block.rows.schema.names, *STATISTICS],
            )

    return kept.mapInArrow(run, schema)


def tree_rules(forest) -> list[tuple]:
    """Every path from a root as a sorted tuple of ``(statistic, above, threshold)``, each once."""
    rules = set()

    def walk(node, path):
        if path:
            rules.add(tuple(sorted(path)))
        if node.subtreeDepth():
            name, cut = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), {*path, (name, False, cut)})
            walk(node.rightChild(), {*path, (name, True, cut)})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), set())
    return sorted(rules)


def rule_column(rule: tuple) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    tests = [F.col(name) > cut if above else F.col(name) <= cut for name, above, cut in rule]
    return F.when(reduce(lambda a, b: a & b, tests), F.lit(1.0)).otherwise(F.lit(0.0))


def fit(labelled: DataFrame) -> Column:
    """Learn from rows with a text and a 0/1 ``label``; returns the score as a column over `STATISTICS`.

    With one kind of label, or none, the score is the constant share of label 1 (0.5 for no rows).
    """
    rows = add_statistics(labelled.select("text", F.col("label").cast("double"))).select("label", *STATISTICS)
    rows = rows.withColumn("features", array_to_vector(F.array(*STATISTICS))).checkpoint()
    n, good = rows.agg(F.count("label"), F.sum("label")).first()
    if not n or good in (0, n):
        return F.lit(float(good / n) if n else 0.5)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    rules = tree_rules(forest)
    facts = rows.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features")).checkpoint()
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=40, standardization=False).fit(facts)
    kept = [(w, r) for w, r in zip(model.coefficients.toArray().tolist(), rules, strict=True) if w]
    total = reduce(lambda a, b: a + b, [F.lit(w) * rule_column(r) for w, r in kept], F.lit(float(model.intercept)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of a fifth of them, by id, are never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("bigint"), "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col("quality").isNotNull() & ~_held_out())
    sample = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    score = fit(docs.join(F.broadcast(sample), "doc_id"))  # at most TRAINING_TEXTS rows of two numbers
    scored = add_statistics(docs).select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
