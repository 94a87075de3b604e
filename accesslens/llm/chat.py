"""Chat logs reduced to whole conversations and rendered as training text.

Chat systems log a conversation again after every turn.  Each logged prefix
of a longer conversation is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that are hashed, and rendered, together; longer conversations are joined from such parts.
TURNS = 1024


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each turn, ``n``, ``h1`` and ``h2`` of all turns up to it.

    The hashes of single turns, which cover their number, combine by exclusive
    or.  Totals of ``TURNS`` turns come first, so that a very long conversation
    is spread over tasks.
    """
    one = {"h1": F.xxhash64("turn", "role", "text"), "h2": F.xxhash64("text", "role", "turn", F.lit(1))}
    rows = turns.withColumns(one).select("conv_id", "turn", "part", "h1", "h2")
    up_to = Window.partitionBy("conv_id", "part").orderBy("turn")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(
        F.count("*").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")
    )
    parts = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
        *(F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}_0") for h in one),
    )
    rolled = rows.select(
        "conv_id", "turn", "part", F.count("*").over(up_to).alias("n"), *(F.bit_xor(h).over(up_to).alias(h) for h in one)
    )
    return rolled.join(parts, ["conv_id", "part"]).select(
        "conv_id", "turn", (F.col("n") + F.col("n0")).alias("n"), *(F.col(h).bitwiseXOR(F.col(f"{h}_0")).alias(h) for h in one)
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``copies`` of each conversation that no longer one begins with.

    Of equal conversations the one with the smallest id stands for all.
    """
    prefixes = prefix_hashes(turns)
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("n", "h1", "h2"), "turn").alias("all"))
    whole = last.groupBy("all.n", "all.h1", "all.h2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = prefixes.join(last, "conv_id").where(F.col("n") < F.col("all.n")).select("n", "h1", "h2").distinct()
    return whole.join(inner, ["n", "h1", "h2"], "left_anti").select("conv_id", "copies")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """The text of each maximal conversation, one row each: ``conv_id``, ``turns``, ``copies``, ``text``.

    ``conversations`` has a row per turn: conv_id, turn, role, text.  Rows
    without conv_id belong to no conversation.  Repeated rows count once, a null
    turn comes last, different rows with one turn number follow each other by
    role and text, a null role is "unknown" and a null text empty.  Turn markers
    within a text are broken up, so no text can open or close a turn.  Other
    columns are ignored.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.distinct().withColumn("part", F.floor(F.col("turn") / TURNS).cast("long"))
    said = F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))),
        lambda t: F.concat(
            F.lit("<|im_start|>"), t["role"], F.lit("\n"), F.replace(t["text"], F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n")
        ),
    )
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("part", "text"))), lambda p: p["text"])
    return (
        turns.join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", "copies", "part")
        .agg(F.count("*").alias("turns"), F.array_join(said, "").alias("text"))
        .groupBy("conv_id", "copies")
        .agg(F.sum("turns").alias("turns"), F.array_join(in_order, "").alias("text"))
        .select("conv_id", "turns", "copies", "text")
    )
