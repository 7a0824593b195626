"""Preference pairs of conversations as one prompt and two masked completions, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written as BEGIN, role, line break, text, END, line break.
BEGIN, END = "<|im_start|>", "<|im_end|>"


def conversation_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key and its turns in order, each with role and text."""
    written = F.struct(F.col(turn).alias("turn"), F.coalesce(F.lower(role), F.lit("user")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_set(written))
    short = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(short.alias("turns"))


def _plain(text: Column) -> Column:
    """Text that cannot be mistaken for turn marks."""
    return F.replace(F.replace(text, F.lit(BEGIN), F.lit("<| im_start |>")), F.lit(END), F.lit("<| im_end |>"))


def _segments(turn: Column) -> Column:
    """A turn as text to read and text to learn: only what an assistant says, and its end, is learned."""
    learned = turn["role"] == "assistant"
    head = F.struct(F.concat(F.lit(BEGIN), _plain(turn["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("learned"))
    body = F.struct(F.concat(_plain(turn["text"]), F.lit(END)).alias("text"), learned.alias("learned"))
    return F.array(head, body, F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learned")))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format pairs of conversations for preference training.

    Both inputs have one row per turn: ``key``, turn, role, text; equal keys make a pair. Returns one row per
    pair: ``key``, n_common, prompt, chosen and rejected. The longest common prefix of turns is written once
    as ``prompt``. A completion is a list of (text, learned) segments of the turns after it; joined, they
    are its text, and ``learned`` says which parts count in training.

    A conversation without a partner makes no pair. Equal conversations have all turns in the prompt and
    empty completions. Turns go by their number, then role and text; exact repeats of a turn count once. A
    null role is a user's, a null text is empty, a null turn number comes first, and rows with a null key
    are left out. Other columns are ignored.
    """
    a = conversation_turns(chosen, key).withColumnRenamed("turns", "a")
    b = conversation_turns(rejected, key).withColumnRenamed("turns", "b")
    same = F.transform(F.arrays_zip("a", "b"), lambda t: t["a"].eqNullSafe(t["b"]))
    first_other = F.array_position(same, F.lit(False))
    pairs = a.join(b, "key").withColumn("n_common", F.when(first_other > 0, first_other - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda side: F.flatten(F.transform(F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side) - F.col("n_common"), F.lit(0))), _segments))
    prompt = F.array_join(F.transform(F.flatten(F.transform(F.slice("a", F.lit(1), F.col("n_common")), _segments)), lambda s: s["text"]), "")
    return pairs.select(F.col("key").alias(key), "n_common", prompt.alias("prompt"), rest("a").alias("chosen"), rest("b").alias("rejected"))
