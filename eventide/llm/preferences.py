"""Preference records for training on chosen and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: before its text, and after it.
HEADER, FOOTER = "<|{role}|>\n", "\n<|end|>\n"


def _render(turns: Column) -> Column:
    return F.concat_ws("", F.transform(turns, lambda t: t["text"]))


def _trained(turns: Column) -> Column:
    """Character spans ``(start, length)`` of the assistant's words and turn ends in a completion."""
    ends = F.aggregate(turns, F.array(F.lit(0).cast("long")),
                       lambda done, t: F.concat(done, F.array(F.element_at(done, -1) + F.char_length(t["text"]))))
    spans = F.transform(turns, lambda t, i: F.struct(
        t["trained"].alias("trained"), (F.get(ends, i) + t["header"]).alias("start"),
        (F.char_length(t["text"]) - t["header"]).cast("long").alias("length")))
    return F.transform(F.filter(spans, lambda s: s["trained"]),
                       lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))


def preference_records(turns: DataFrame, id_col: str = "pair_id", trained_role: str = "assistant") -> DataFrame:
    """Render pairs of conversations as one prompt and two completions.

    ``turns`` has a row per turn: ``id_col``, ``chosen`` (true for the preferred conversation), ``turn``,
    ``role`` and ``text``. The prompt is the longest run of first turns that both
    conversations share in role and text; each completion is what follows in its own
    conversation. ``chosen_mask`` and ``rejected_mask`` list the character spans to train on: the
    trained role's texts with their end marks. All else in a completion is context.

    Turns follow ``turn``, null first; turns that tie are ordered by role and text, and rows
    that repeat a turn exactly count once. Null roles and texts are rendered as empty. A pair
    with only one of its conversations, or whose conversations are equal, teaches no preference and
    is returned with ``usable`` false. Rows with a null id or a null ``chosen`` belong to no pair and are left out.
    A conversation's turns are gathered into one row, as the rendered record needs.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    before, after = HEADER.split("{role}")
    header = F.concat(F.lit(before), role, F.lit(after))
    turn = F.struct("turn", role.alias("role"), F.concat(header, text, F.lit(FOOTER)).alias("text"),
                    F.char_length(header).alias("header"), (role == trained_role).alias("trained"))

    def side(chosen: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, turn)))

    pairs = (turns.where(F.col(id_col).isNotNull() & F.col("chosen").isNotNull()).groupBy(id_col)
             .agg(side(True).alias("yes"), side(False).alias("no")))
    differs = F.transform(F.arrays_zip("yes", "no"),
                          lambda both: ~both["yes"]["text"].eqNullSafe(both["no"]["text"]))
    first = F.array_position(differs, True)
    pairs = pairs.withColumn("_shared", F.when(first > 0, first - 1).otherwise(F.size("yes")).cast("int"))
    rest = {c: F.slice(c, F.col("_shared") + 1, F.greatest(F.size(c), F.lit(1))) for c in ("yes", "no")}
    return pairs.select(
        id_col, F.col("_shared").alias("shared_turns"), _render(F.slice("yes", 1, F.col("_shared"))).alias("prompt"),
        _render(rest["yes"]).alias("chosen"), _trained(rest["yes"]).alias("chosen_mask"),
        _render(rest["no"]).alias("rejected"), _trained(rest["no"]).alias("rejected_mask"),
        ((F.size("yes") > 0) & (F.size("no") > 0) & (first > 0)).alias("usable"))
