"""Bottom-k fingerprints of texts, computed by column expressions alone.

A fingerprint is the sorted array of the `SIZE` smallest distinct 64-bit hashes
of a text's shingles (five consecutive words, or all words of a shorter text).
Fingerprints of parts merge into that of the whole, and two of them estimate
resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import dense_positions

SHINGLE = 5
SIZE = 64

_SPACES = " \t\n\x0b\x0c\r"


def add_fingerprint(df: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``; NULL and wordless texts have an empty one."""
    stripped = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_SPACES))
    words = F.when(stripped != "", F.split(stripped, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))
    hashed = df.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_hashes") - SHINGLE, F.lit(0))
    shingles = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(SHINGLE)])
    )
    smallest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)
    return hashed.withColumn(name, F.when(F.size("_hashes") > 0, smallest).otherwise(F.array().cast("array<bigint>"))).drop("_hashes")


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 for two empty sets."""
    union = merged(a, b, size)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union)).cast("double")


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string of 16 hexadecimal digits per hash."""
    return F.concat_ws("", F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare it with the next document.

    The next document is the one with the next smaller ``doc_id``; after the
    smallest comes the largest. The edited text has the last third of its
    characters replaced by as many from the start of the next document.
    ``doc_id`` is taken as unique; rows without one have no next document and
    count as unedited, with a ``near_next`` of NULL.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    ids = docs.where(F.col("doc_id").isNotNull()).select("doc_id", third.alias("wanted"), (-F.col("doc_id")).alias("_falling"))
    ordered = dense_positions(ids, ["_falling"], "place").select("doc_id", "wanted", "place").checkpoint()
    n = ordered.count()
    before = ordered.select(F.col("doc_id").alias("next_id"), F.when(F.col("place") == 1, F.lit(n)).otherwise(F.col("place") - 1).alias("place"))
    links = ordered.join(before, "place").select(F.col("doc_id").alias("for_id"), "wanted", "next_id")
    # Both joins read this one shuffle of the texts.
    known = add_fingerprint(docs.where(F.col("doc_id").isNotNull()).repartition("doc_id"), "text", "sketch")
    givers = known.join(links, F.col("doc_id") == F.col("next_id")).select(
        "for_id", F.substring(F.col("text"), F.lit(1), F.col("wanted")).alias("given"), F.col("sketch").alias("next_sketch")
    )
    kept = F.substring(F.col("text"), F.lit(1), F.char_length("text") - third)
    edited = known.join(givers, F.col("doc_id") == F.col("for_id")).select(
        "doc_id", F.char_length("text").alias("n_chars"), "sketch", "next_sketch", F.concat(kept, "given").alias("edited")
    )
    unknown = add_fingerprint(docs.where(F.col("doc_id").isNull()), "text", "sketch").select(
        "doc_id", F.char_length("text").alias("n_chars"), "sketch", F.lit(None).cast("array<bigint>").alias("next_sketch"), F.col("text").alias("edited")
    )
    return add_fingerprint(edited.unionByName(unknown), "edited", "edited_sketch").select(
        F.col("doc_id").cast("bigint"),
        F.col("n_chars").cast("bigint"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        F.when(F.col("next_sketch").isNotNull(), resemblance(F.col("sketch"), F.col("next_sketch"))).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how near each is to its edited text and to the next document."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
