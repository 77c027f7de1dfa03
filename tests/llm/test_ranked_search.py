"""Ranked search against scores of all pairs, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import ranked_search

ODD = [None, "", " \n- -", "one", "É é ß 1,2", "For " * 3000, "for " * 20, "for " * 20, "FOR for_for"]


def terms(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, n = sum(sum(c.values()) for _, c in counts), len(counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            size = 10 + (90 * sum(c.values()) * n) // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in set(terms(text))}
            score = sum(w * ((10**9 * c[t]) // (1000 * c[t] + 8 * size)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        yield from ((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3)))
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 80)))) for i in range(300)]
    docs += [(1000 - i, docs[5][1]) for i in range(100)] + [(2000 + i, t) for i, t in enumerate(ODD)] + [(None, docs[7][1])] * 2
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 30)))) for i in range(20)]
    return docs, items + [(None, docs[5][1]), (3, docs[7][1]), (98, None), (99, "never"), (97, "for FOR")]


@pytest.mark.parametrize(("k", "batch"), [(10, ranked_search.BATCH), (3, 40)])
def test_ranking_equals_that_of_all_pairs(spark, tables, k, batch):
    docs, items = tables
    found = ranked_search.search(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), spark.createDataFrame(items, "item_id bigint, text string"), k, batch
    )
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_ranking(docs, items, k)))


def test_bounds_spare_most_exact_scores():
    rng = np.random.default_rng(0)
    n, vocabulary = 2000, np.sort(rng.integers(0, 2**63, 5000).astype(np.uint64))
    first = np.arange(n + 1) * 30
    hashes = np.concatenate([np.sort(rng.choice(vocabulary, 30, replace=False)) for _ in range(n)])
    found = ranked_search.Terms(hashes, np.ones(len(hashes), np.int64), first, np.full(n, 30))
    own = hashes[:20]
    queries = ranked_search.Queries(np.array([0]), own, np.full(20, 1000), np.array([0, 20]))
    best = ranked_search.Best(1, 10)
    scored = ranked_search.rank_block(found, np.full(len(hashes), 500), np.arange(n), queries, best)
    assert best.rows[0][-1] == (20 * 1000 * 500, 0) and scored < n / 4


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{i} bigint, text string") for i in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(docs, some).count() == 0
    assert ranked_search.search(some.withColumnRenamed("item_id", "doc_id"), items).count() == 0
