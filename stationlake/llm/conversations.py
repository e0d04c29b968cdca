"""Chat conversations collapsed to the longest logged snapshots, and rendered as text.

Logs often store a conversation again after every turn. Each conversation's
turn prefixes get rolling hashes; one whose whole hash is a proper prefix of
another is a snapshot of it and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Per ``conv_id`` the hash of every turn prefix, shortest first, as ``prefixes``."""
    content = F.md5(F.to_json(F.struct("role", "text")).cast("binary"))
    ordered = F.sort_array(F.collect_set(F.struct("turn", content.alias("content"))))
    rolled = F.aggregate(
        "turns",
        F.array().cast("array<string>"),
        lambda done, turn: F.concat(
            done,
            F.array(F.md5(F.concat(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit("")), turn["content"]).cast("binary"))),
        ),
    )
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", rolled.alias("prefixes"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one continues.

    Turns are compared by role and text, in the order of ``turn``. Of equal
    conversations the smallest ``conv_id`` stays, and ``copies`` says how many
    there are. Exactly repeated turns count once. Turns without a ``conv_id``
    belong to no conversation and are left out.
    """
    known = turn_prefixes(turns.where("conv_id IS NOT NULL"))
    whole = known.select("conv_id", F.element_at("prefixes", -1).alias("whole"), F.size("prefixes").alias("n_turns"))
    distinct = whole.groupBy("whole").agg(
        F.min("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"), F.count(F.lit(1)).alias("copies")
    )
    continued = known.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    return distinct.join(continued, "whole", "left_anti").select("conv_id", "n_turns", "copies")


def render_chats(turns: DataFrame) -> DataFrame:
    """The longest conversations as training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``n_turns``, ``copies`` and ``chat``: per turn a line with its
    role between ``<|`` and ``|>``, its text, and a line ``<|end|>``. Null roles
    and texts are rendered empty.
    """
    line = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n")
    )
    content = F.to_json(F.struct("role", "text"))
    return (
        turns.join(longest_conversations(turns), "conv_id")
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.sort_array(F.collect_set(F.struct("turn", F.md5(content.cast("binary")).alias("content"), line.alias("line")))).alias("lines"))
        .select("conv_id", "n_turns", "copies", F.array_join("lines.line", "").alias("chat"))
    )
