"""Preference pairs as prompt and completions.

A pair holds two conversations, one preferred over the other. The turns that both begin with are
rendered once, as the prompt. What follows in each is a completion with a mask that says which
characters a model is trained on: what the assistant says and the end of its turn, not turn
headers and not what others say.

Defined results: a conversation that is null or has no turns is an empty one; null roles and
texts are empty; equal conversations leave two empty completions; with nothing in common the
prompt is empty. The opening of a marker inside a text gets a space, so no text can pose as a turn.
Other columns of the input are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): conv_id and turns.

    Repeated rows count once; turns with one number follow by role and text. Rows without a
    conv_id belong to no conversation.
    """
    row = F.struct("turn", "role", "text")
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_set(row)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _plain(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(END))


def rendered(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def mask(turns: Column, trained_role: str = "assistant") -> Column:
    """Runs of characters that cover the rendered turns, each trained on or not."""

    def runs(turn: Column) -> Column:
        trained = F.coalesce(turn["role"] == trained_role, F.lit(False))
        return F.array(F.struct(F.length(_head(turn)).alias("chars"), F.lit(False).alias("trained")),
                       F.struct(F.length(_body(turn)).alias("chars"), trained.alias("trained")))

    return F.flatten(F.transform(turns, runs))


def preference_completions(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two columns of turns by prompt, chosen, chosen_mask, rejected and rejected_mask.

    Columns of the input with one of these names are replaced too.
    """
    made = ["prompt", "chosen", "chosen_mask", "rejected", "rejected_mask"]
    others = [pairs[f"`{c}`"] for c in pairs.columns if c.lower() not in {*made, chosen.lower(), rejected.lower()}]
    a, b = (F.coalesce(pairs[c].cast(TURNS), F.array().cast(TURNS)) for c in (chosen, rejected))
    # The shorter array is padded with nulls, which equal no turn.
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x.isNotNull() & y.isNotNull() & x.eqNullSafe(y), F.lit(False)))
    differs = F.array_position(same, F.lit(False)).cast("int")
    split = pairs.select(*others, F.struct(a.alias("a"), b.alias("b"), F.when(differs > 0, differs - 1).otherwise(F.size(a)).alias("n")).alias("split"))
    a, b, n = (F.col(f"split.{c}") for c in "abn")
    rest = {"chosen": F.slice(a, n + 1, F.size(a)), "rejected": F.slice(b, n + 1, F.size(b))}
    return split.withColumns(
        {"prompt": rendered(F.slice(a, F.lit(1), n))} | {k: v for c, turns in rest.items() for k, v in
                                                        ((c, rendered(turns)), (f"{c}_mask", mask(turns)))}).drop("split")
