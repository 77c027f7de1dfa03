"""Conversations from messages that quote what they answer.

Quoted lines begin with one ``>`` per level. Each passage quoted in one piece
is looked up in what others wrote before: as a whole, and by its paragraphs,
lines and sentences, all by hashes of their text without case and spacing. So
parts of a message, answers between quotes and quotes from several messages are
found too. Replies are then ordered behind what they answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKS = r"^\s*(?:>\s*)+"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    marks = F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"\s", ""))
    return F.when(F.contains(line, F.lit(">")), marks).otherwise(F.when(line.isNotNull(), 0))


def at_level(text: Column, level: int) -> Column:
    """The lines quoted at ``level`` without their marks; level 0 is what the author wrote."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: quote_level(line) == level)
    return F.btrim(F.array_join(F.transform(lines, lambda line: F.regexp_replace(line, _MARKS, "")), "\n"), F.lit(" \n"))


def passages(text: Column) -> Column:
    """Lines of the same level that follow each other, as ``level, passage`` in the order of the text."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), "\x01\x02", ""), "\r?\n")
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice(lines, F.lit(1), F.size(lines) - 1))

    def marked(line, last):
        level = quote_level(line)
        begins = F.when(level.eqNullSafe(quote_level(last)), "").otherwise(F.concat(F.lit("\x01"), level.cast("string"), F.lit("\x02")))
        return F.concat(begins, F.regexp_replace(line, _MARKS, ""))

    parts = F.split(F.array_join(F.zip_with(lines, before, marked), "\n"), "\x01")
    return F.transform(
        F.filter(parts, lambda part: part != ""),
        lambda part: F.struct(F.substring_index(part, "\x02", 1).cast("int").alias("level"), F.substring_index(part, "\x02", -1).alias("passage")),
    )


def plain(text: Column) -> Column:
    """Text without case and spacing."""
    return F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "))


def pieces(passage: Column) -> Column:
    """The passage, its paragraphs, lines and sentences without case and spacing, each once."""
    ends = [r"\n\s*\n", r"\n", r"\n\s*\n|(?<=[.!?…;])\s+|(?<=[。！？])"]
    parts = F.flatten(F.array(F.array(passage), *[F.split(passage, end) for end in ends]))
    return F.array_distinct(F.transform(F.array_distinct(parts), plain))


def answered(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, reply_to``: the latest earlier turn whose own text is quoted, or NULL.

    Of each quoted passage, the longest piece that someone wrote before tells
    whom it is from. Deeper levels count only where the levels above them lead
    to nobody. If all that is quoted at a level is one message, that one is
    taken. One pass over the pieces with the same key finds the latest
    turn, however often a text was sent.
    """
    whole = lambda level: F.struct(F.lit(level).alias("level"), at_level(F.col("text"), level).alias("passage"))
    parts = messages.select("conv_id", "turn", F.posexplode_outer(F.concat(F.array(whole(0), whole(1)), passages(F.col("text")))).alias("at", "part"))
    # The outer forms keep Spark from computing each array a second time, to filter by its size.
    # Positions 0 and 1 hold all that stands at a level; there only the whole counts, as its parts follow.
    found = parts.select(
        "conv_id", "turn", "at", "part.level", F.explode_outer(F.when(F.col("at") < 2, F.array(plain(F.col("part.passage")))).otherwise(pieces(F.col("part.passage")))).alias("piece")
    )
    found = found.select("conv_id", "turn", "at", "level", F.length("piece").alias("size"), F.unhex(F.md5(F.col("piece").cast("binary"))).alias("key")).where("size > 0")
    latest = F.expr(
        "max(if(level = 0, turn, null)) over (partition by conv_id, key order by turn range between unbounded preceding and 1 preceding)"
    )
    sources = found.withColumn("source", latest).where("level > 0 and source is not null")
    best = sources.groupBy("conv_id", "turn", "level", "at").agg(F.max(F.struct("size", "source")).alias("best"))
    nearest = F.max(F.struct(-F.col("level"), F.col("at") == 1, "best.source"))
    return best.groupBy("conv_id", "turn").agg(nearest.alias("nearest")).select("conv_id", "turn", F.col("nearest.source").alias("reply_to"))


def reply_chains(links: DataFrame) -> DataFrame:
    """``conv_id, turn, thread, place``: the first turn of each reply chain and the distance from it.

    Each pass doubles the distance looked back, so long chains need few passes.
    """
    chains = links.select(
        "conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"), F.col("reply_to").isNotNull().cast("bigint").alias("place")
    ).checkpoint()
    while True:
        back = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("earlier"), F.col("place").alias("more")).where("more > 0")
        longer = chains.join(back, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("earlier", "thread").alias("thread"), (F.col("place") + F.coalesce("more", F.lit(0))).alias("place"), F.col("more").isNotNull().alias("moved")
        ).checkpoint()
        chains = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return chains


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, each with what it answers and its place in the conversation.

    Takes ``conv_id, turn, role, text``. Returns ``conv_id, thread, place, turn,
    reply_to, role, content, formatted``; ordered by ``thread, place, turn``, a
    conversation reads in reply order. One row comes back per row, repeated
    ones too. Messages without a text, quote or known original begin a thread;
    those without ``conv_id`` or ``turn`` have neither thread nor answer.
    """
    known = messages.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
    turns = known.select("conv_id", "turn").distinct()
    links = turns.join(answered(known), ["conv_id", "turn"], "left").checkpoint()
    placed = reply_chains(links).join(links, ["conv_id", "turn"])
    content = at_level(F.col("text"), 0)
    return messages.select("conv_id", "turn", "role", content.alias("content")).join(placed, ["conv_id", "turn"], "left").select(
        "conv_id", "thread", "place", "turn", "reply_to", "role", "content",
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.col("content"), F.lit("\n<|end|>\n")).alias("formatted"),
    )
