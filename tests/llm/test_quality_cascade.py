"""Counts and verdicts of the quality rules against plain versions, on texts made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import quality_cascade as cascade

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def made_up_texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() + rng.choice(["", "", "", "\n", "\t", " #", " "]) for _ in range(rng.randint(1, 200))) for _ in range(80)]
    texts += ["same line\n" * 40 + "\n \n", "one two " * 2000, "a\rb\vc\fd", "WORDS IN CAPITALS! " * 9 + " ".join(str(i) for i in range(80))]
    return [*texts, None, "", " \n\t", "one", "one two three", "x x x x"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    held = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if held[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts_equal_plain_ones(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("kept", F.lit("a column of that name")).repartition(3)
    found = {r.doc_id: r for r in cascade.judge(docs, COUNTS).collect()}
    assert {i: tuple(found[i][c] for c in COUNTS) for i in found} == {i: plain_counts(t) for i, t in enumerate(texts)}
    tests = cascade.rules()
    alone = cascade.add_words(docs).select("doc_id", *[t.alias(name) for name, t in tests.items()]).collect()
    for r in alone:
        failed = {name for name in tests if r[name]}
        assert found[r.doc_id].kept == (not failed)
        assert found[r.doc_id].rejected_by in (failed or {None})


def test_rules_that_reject_most_per_cost_go_first():
    costs = {"dear": 10.0, "cheap": 1.0, "same": 1.5, "idle": 0.5}
    rejected = {"dear": set(range(50)), "cheap": set(range(10)), "same": set(range(9)), "idle": set()}
    assert cascade.by_rejection_per_cost(costs, rejected) == ["cheap", "dear", "idle", "same"]


def test_an_empty_table_stays_empty(spark):
    assert cascade.judge(spark.createDataFrame([], "doc_id bigint, text string"), COUNTS).count() == 0
