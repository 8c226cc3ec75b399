"""Preference pairs of conversations as training examples.

The turns that a chosen and a rejected conversation have in common at their start
are rendered once, as the prompt. What follows in each is its completion, split
into segments that say whether they are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """A turn as text; the markers are not tokens of any particular vocabulary."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def format_pairs(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``pair_id``: ``prompt``, ``n_shared``, ``chosen`` and ``rejected``.

    ``turns`` has ``pair_id``, ``chosen`` (boolean: which of the two conversations),
    ``turn``, ``role`` and ``text``. Both completions are arrays of ``text`` and
    ``trained``; only turns of ``trained_role`` are trained on, and of those only
    the text and its end marker, not the role's marker.

    Turns follow their number, then role and text, nulls first; exactly repeated
    rows count once. Null roles and texts are rendered as empty. A conversation
    that is missing or wholly shared has an empty completion. Rows with a null
    ``pair_id`` or ``chosen`` belong to no pair and are left out.
    """
    rows = turns.filter("pair_id is not null and chosen is not null").select("pair_id", "chosen", "turn", "role", "text").distinct()
    turn = F.struct("turn", "role", "text")
    pairs = rows.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("good"),
                                        F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("bad"))
    same = F.zip_with("good", "bad", lambda a, b: F.coalesce(a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                                                            & a.isNotNull() & b.isNotNull(), F.lit(False)))
    first_other = F.array_position(same, F.lit(False))  # 0 if there is none
    pairs = pairs.withColumn("n_shared", F.when(first_other == 0, F.size("good")).otherwise(first_other - 1).cast("int"))

    def completion(side: str) -> Column:
        rest = F.slice(F.col(side), F.col("n_shared") + 1, F.size(side))

        def segments(turn: Column) -> Column:
            trained = F.coalesce(turn["role"] == trained_role, F.lit(False))
            marker = F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))
            body = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))
            return F.array(F.struct(marker.alias("text"), F.lit(False).alias("trained")), F.struct(body.alias("text"), trained.alias("trained")))

        return F.flatten(F.transform(rest, segments))

    prompt = F.array_join(F.transform(F.slice("good", F.lit(1), F.col("n_shared")), render), "")
    return pairs.select("pair_id", prompt.alias("prompt"), "n_shared", completion("good").alias("chosen"), completion("bad").alias("rejected"))
