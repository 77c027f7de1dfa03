"""Quality rules for texts, applied as a cascade that stops at the first failure.

A text is kept if no rule rejects it, so the order of the rules changes only the
work. On a sample each rule is timed and its rejections are noted; then the rule
goes first that rejects most per second, next the one that rejects most of what
is left, and so on. Statistics are column expressions, computed only for texts
that reach a rule in need of them.
"""

from __future__ import annotations

import time
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts on which rules are timed, about.
SAMPLE = 2000
#: Consecutive words that count as repeated when a text has them twice.
WINDOW = 3

_SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column | str) -> Column:
    """Words between spaces and ASCII control spaces; none for NULL."""
    spaced = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    for space in _SPACES[1:]:  # splitting at a single character needs no regular expression
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def add_words(docs: DataFrame) -> DataFrame:
    """Add what `statistics` reads: ``_text``, its ``_words`` and a hash of each window of `WINDOW` words."""
    found = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", words_of("_text"))
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))
    return found.withColumn("_windows", F.when(F.size("_words") >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))


def _repeated_words() -> Column:
    """Words inside a window that the text has more than once: equal windows are neighbours once sorted."""
    windows = F.sort_array(F.arrays_zip(F.col("_windows").alias("hash"), F.sequence(F.lit(0), F.size("_windows") - 1).alias("at")))

    def places(s: Column) -> Column:
        equal = lambda x, i: F.get(s, i)["hash"].eqNullSafe(x["hash"])
        return F.filter(s, lambda x, i: equal(x, i - 1) | equal(x, i + 1))["at"]

    # The one-element array binds the sorted windows to a name, so they are sorted once.
    found = F.get(F.transform(F.array(windows), places), F.lit(0))
    covered = F.size(F.array_distinct(F.flatten(F.transform(found, lambda at: F.sequence(at, at + WINDOW - 1)))))
    return F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0)).otherwise(covered)


def statistics() -> dict[str, Column]:
    """Counts over a text and its words, by name, for rows with the columns of `add_words`."""
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    return {
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("bigint"),
        "n_dup_lines": F.aggregate(F.array(lines), F.lit(0), lambda _, x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": _repeated_words().cast("bigint"),
        "n_lines": F.regexp_count("_text", F.lit(r"[^ \t-\r][^\n]*")).cast("bigint"),
        "n_signs": F.regexp_count("_text", F.lit(r"[^\p{L}\p{M} \t-\r]")).cast("bigint"),
        "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint"),
    }


def rules(known: Collection[str] = ()) -> dict[str, Column]:
    """Whether a text fails, by rule; statistics in ``known`` are read from columns of their name."""
    s = {name: F.col(name) if name in known else value for name, value in statistics().items()}
    return {
        "few words": s["n_words"] < 50,
        "repeated words": 100 * s["n_repeat_words"] > 50 * s["n_words"],
        "word length": (s["word_chars"] < 3 * s["n_words"]) | (s["word_chars"] > 10 * s["n_words"]),
        "symbols": 100 * s["n_symbols"] > 10 * s["n_words"],
        "repeated lines": 2 * s["n_dup_lines"] > s["n_lines"],
        "few letters": 100 * s["n_signs"] > 40 * s["word_chars"],
        "capitals": 2 * s["n_capitals"] > s["word_chars"],
    }


def by_rejection_per_cost(costs: dict[str, float], rejected: dict[str, set]) -> list[str]:
    """Order rules by what each rejects of the texts left over by those before it, per cost."""
    order, left = [], dict(costs)
    gone: set = set()
    while left:
        best = max(sorted(left), key=lambda name: (len(rejected[name] - gone) / left[name], -left[name]))
        order.append(best)
        gone |= rejected[best]
        del left[best]
    return order


def cheapest_order(docs: DataFrame, tests: dict[str, Column], sample: int = SAMPLE) -> list[str]:
    """Names of ``tests`` in the order in which a cascade over ``docs`` does least work.

    Each test runs alone on about ``sample`` rows, whose verdicts are collected.
    """
    n = docs.count()
    some = docs.select("text").sample(min(1.0, sample / max(n, 1)), seed=1).repartition(1)
    some = add_words(some.checkpoint()).checkpoint()

    def seconds(test: Column) -> float:
        began = time.perf_counter()
        some.agg(F.count_if(test)).collect()
        return time.perf_counter() - began

    nothing = min(seconds(F.col("_text").isNull()) for _ in range(3))
    costs = {name: max(min(seconds(test) for _ in range(2)) - nothing, 1e-4) for name, test in tests.items()}
    verdicts = some.select(*[F.coalesce(test, F.lit(False)).alias(name) for name, test in tests.items()]).toArrow()
    rejected = {name: {i for i, fails in enumerate(verdicts[name].to_pylist()) if fails} for name in tests}
    return by_rejection_per_cost(costs, rejected)


def rejected_by(tests: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that a text fails, NULL if none; later rules are not computed."""
    return F.coalesce(*[F.when(tests[name], F.lit(name)) for name in order])


def judge(docs: DataFrame, known: Collection[str] = ()) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` to every row, by all rules in their cheapest order.

    ``known`` names the statistics that are also added as columns; they are
    computed for every text, the others only where a rule needs them. NULL and
    empty texts have no words and fail. Columns of the added names are replaced.
    """
    order = cheapest_order(docs, rules())
    counted = add_words(docs).withColumns({name: value for name, value in statistics().items() if name in known})
    judged = counted.withColumn("rejected_by", rejected_by(rules(known), order))
    return judged.withColumn("kept", F.col("rejected_by").isNull()).drop("_text", "_words", "_windows")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it passes all quality rules."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("bigint"), "text")
    base = [rules(counts)[name] for name in ("few words", "repeated words")]
    return judge(docs, counts).select("doc_id", *counts, (base[0] | base[1]).alias("base_failed"), "kept", "rejected_by")
