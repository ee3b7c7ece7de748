"""Preference pairs for training on chosen and rejected conversations.

The turns that both conversations of a pair begin with are rendered once, as the
prompt.  The turns from the first difference on become two completions, made of
segments that say whether the loss counts: it does for what the assistant says
and for the sign that ends its turn.

A turn is named by its number.  Repeated rows count once; different texts with
the same number belong to the same turn, ordered by role and text.  Null roles
and texts count as empty, turns without a number come last, and pairs without an
id are taken as one pair.  Conversations that are equal have two empty
completions; where one side is missing the prompt is empty.  Long conversations
come in parts of ``PART_TURNS`` turn numbers, so no row and no task has to hold
an unbounded one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 512
_LAST = (1 << 62) - 1


def _heading(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _said(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def _segments(turn: Column) -> Column:
    return F.array(
        F.struct(_heading(turn).alias("text"), F.lit(False).alias("loss")),
        F.struct(_said(turn).alias("text"), (turn["role"] == "assistant").alias("loss")),
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair and part: ``pair_id``, ``part``, ``prompt``, ``chosen``, ``rejected``.

    ``turns`` has ``pair_id``, ``side`` ('chosen' or 'rejected'; other rows are
    ignored), ``turn``, ``role`` and ``text``.  The completions are arrays of
    (text, loss); their texts joined follow the prompt.
    """
    empty = F.lit("")
    rows = turns.where(F.col("side").isin("chosen", "rejected")).select(
        "pair_id",
        "side",
        F.coalesce("turn", F.lit(_LAST)).alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    )
    said = rows.groupBy("pair_id", "turn", "role", "text").agg(
        F.max(F.col("side") == "chosen").alias("in_chosen"), F.max(F.col("side") == "rejected").alias("in_rejected")
    )
    differs = said.where("in_chosen != in_rejected").groupBy(F.col("pair_id").alias("pair")).agg(F.min("turn").alias("first"))
    placed = said.join(differs, F.col("pair_id").eqNullSafe(F.col("pair")), "left")
    shared = F.coalesce(F.col("turn") < F.col("first"), F.lit(True))

    turn = F.struct("turn", "role", "text", "in_chosen", "in_rejected", shared.alias("shared"))
    parts = placed.groupBy("pair_id", F.floor(F.col("turn") / PART_TURNS).alias("part")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    prompt = F.transform(F.filter("turns", lambda t: t["shared"]), lambda t: F.concat(_heading(t), _said(t)))
    return parts.select(
        "pair_id",
        "part",
        F.array_join(prompt, "").alias("prompt"),
        F.flatten(F.transform(F.filter("turns", lambda t: ~t["shared"] & t["in_chosen"]), _segments)).alias("chosen"),
        F.flatten(F.transform(F.filter("turns", lambda t: ~t["shared"] & t["in_rejected"]), _segments)).alias("rejected"),
    )
