"""Preference pairs for training: one shared prompt, a chosen and a rejected completion.

Two conversations of a pair are compared turn by turn. Their longest common beginning is
rendered once, as the prompt; what follows becomes the two completions. A completion's mask
lists the characters to learn from, those of assistant turns, as later turns of a user may
stand between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _clean(text: Column) -> Column:
    """Text without the template's own marks, which could forge a turn."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(START), F.lit("")), F.lit(END), F.lit(""))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), _clean(turn["role"]), F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _clean(t["text"]), F.lit(f"{END}\n"))), "")


def _mask(turns: Column) -> Column:
    """Spans of the assistant's words and end marks in the rendered turns."""
    none = F.array().cast("array<struct<start: int, end: int>>")

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_head(turn))
        end = start + F.length(_clean(turn["text"])) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        own = F.coalesce(turn["role"] == "assistant", F.lit(False))
        spans = F.concat(done["spans"], F.when(own, span).otherwise(none))
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame, pair_col: str = "conv_id") -> DataFrame:
    """One row a pair: ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``, ``prompt_turns``.

    Both inputs have a row a turn: ``pair_col``, ``turn``, ``role``, ``text``. Turns come in the
    order of ``turn``, null first, then of role and text; equal rows count once. Null roles
    and texts are empty and equal each other. A pair needs both sides and a difference between
    them: others are left out, as are rows without a pair.
    """
    side = lambda rows, name: rows.select(
        F.col(pair_col).alias("pair"), F.lit(name).alias("side"), F.struct("turn", "role", "text").alias("said")
    )
    turns = side(chosen, "chosen").unionByName(side(rejected, "rejected")).where("pair is not null")
    own = lambda name: F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == name, F.col("said"))))).alias(name)
    pairs = turns.groupBy("pair").agg(own("chosen"), own("rejected")).where((F.size("chosen") > 0) & (F.size("rejected") > 0))
    same = lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
    differs = F.array_position(F.zip_with("chosen", "rejected", same), False)
    pairs = pairs.withColumn("prompt_turns", (differs - 1).cast("int")).where("prompt_turns >= 0")
    after = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    return pairs.select(
        F.col("pair").alias(pair_col), "prompt_turns", _render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _render(after("chosen")).alias("chosen"), _mask(after("chosen")).alias("chosen_mask"),
        _render(after("rejected")).alias("rejected"), _mask(after("rejected")).alias("rejected_mask"),
    )
