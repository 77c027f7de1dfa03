"""All stages in a row, on documents made up for the test."""

import random
from tillroll.llm import decontamination

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def say(seed, n=80, parts=("the", "ing", "and", "ou", "er")):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))


def test_windows_sent_in_parts_find_the_same(spark):
    items = spark.createDataFrame([(i, say(i, 25)) for i in range(8)], "item_id bigint, text string")
    docs = spark.createDataFrame([(i % 3, f"{say(50 + i)} {say(i, 25)} end") for i in range(8)] + [(None, None)], "found long, text string")
    cleaned = [decontamination.remove_benchmark_words(docs, items, limit=limit).collect() for limit in (decontamination.SLICE, 30)]
    assert sorted(map(str, cleaned[0])) == sorted(map(str, cleaned[1]))
    assert sorted(r.text.split() for r in cleaned[0] if r.text) == sorted([*say(50 + i).split(), "end"] for i in range(8))
