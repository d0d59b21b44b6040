"""Turns pairs of conversations, one preferred to the other, into training rows.

Both conversations of a pair begin alike.  What they share is rendered once, as
the prompt; what follows is rendered for each, with the places that a model is to
learn from: what the assistant says, not the markers and not other speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|{role}|>\n"
TURN_END = "<|end|>\n"
LEARNED_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """``conv_id`` and its turns in order, each once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        conversations.where("conv_id is not null and turn is not null")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(turn)).alias(name))
    )


def _rendered(turn: Column) -> Column:
    opening, closing = TURN_START.split("{role}")
    return F.concat(F.lit(opening), turn["role"], F.lit(closing), turn["text"], F.lit(TURN_END))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _learned_spans(turns: Column) -> Column:
    """Character ranges, from 0 and without their ends, of the assistant's texts in the rendered turns."""
    place = "struct<at:int,spans:array<struct<begin:int,end:int>>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans")).cast(place)

    def step(done: Column, turn: Column) -> Column:
        text_end = done["at"] + F.length(_rendered(turn)) - len(TURN_END)
        span = F.struct((text_end - F.length(turn["text"])).alias("begin"), text_end.alias("end"))
        learned = F.when(turn["role"] == LEARNED_ROLE, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((text_end + len(TURN_END)).alias("at"), learned.alias("spans")).cast(place)

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One training row for each ``conv_id`` that both tables have.

    The tables have ``conv_id, turn, role, text``; other columns are left out.
    Returns ``conv_id, prompt_turns, prompt, chosen, chosen_spans, rejected,
    rejected_spans``.  The prompt is the longest run of leading turns with equal
    roles and texts.  Turn numbers only give the order.  A null role or text
    counts as empty, a turn that is repeated word for word counts once, turns with
    one number follow each other by role and text, and rows without a conversation
    or turn number are left out.  Equal conversations give empty completions.
    """
    said = lambda turn: F.struct(turn["role"], turn["text"])
    pairs = _turns(chosen, "chosen_turns").join(_turns(rejected, "rejected_turns"), "conv_id")
    same = F.zip_with("chosen_turns", "rejected_turns", lambda a, b: F.coalesce(said(a) == said(b), F.lit(False)))
    first_other = F.array_position(same, F.lit(False))
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen_turns")).cast("int")
    pairs = pairs.withColumn("prompt_turns", shared)

    def rest(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.size(name))

    return pairs.select(
        "conv_id",
        "prompt_turns",
        _text(F.slice("chosen_turns", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _text(rest("chosen_turns")).alias("chosen"),
        _learned_spans(rest("chosen_turns")).alias("chosen_spans"),
        _text(rest("rejected_turns")).alias("rejected"),
        _learned_spans(rest("rejected_turns")).alias("rejected_spans"),
    )
