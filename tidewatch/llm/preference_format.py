"""Training examples from pairs of a chosen and a rejected conversation.

The turns that both share from the start are rendered once, as the prompt. What
follows is rendered for each side, with the spans on which a loss is taken: the
text of assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.quality_rules import let
from tidewatch.sources.tables import read_table

TURN = "struct<role:string,text:string>"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns``, an array of (role, text) in turn order.

    Turns with equal numbers are ordered by role and text; exact repeats of a
    turn count once.
    """
    listed = F.sort_array(F.collect_set(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    return turns.groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """The text of a run of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("\n"))), "")


def answer_spans(turns: Column) -> Column:
    """Where in the rendered text the assistant's words stand: array of (start, end), in characters."""
    spans = "array<struct<start:int,end:int>>"

    def step(acc: Column, t: Column) -> Column:
        begin = acc["at"] + F.char_length(_header(t))
        end = begin + F.char_length(t["text"])
        added = F.array_append(acc["spans"], F.struct(begin.alias("start"), end.alias("end"))).cast(spans)
        return F.struct((end + 1).alias("at"), F.when(t["role"] == "assistant", added).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), step,
                       lambda acc: acc["spans"])


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations share from the start."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    return let(same, lambda s: F.when(F.array_contains(s, False), F.array_position(s, False) - 1)
               .otherwise(F.size(s)).cast("int"))


def clean_turns(turns: Column) -> Column:
    """Turns ready to be rendered: roles in lower case, null as empty, and no text that looks like a header.

    A text may hold the sign that opens a header, by chance or to pose as another speaker; a
    space inside it takes its meaning away.
    """
    def plain(text: Column) -> Column:
        return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))

    return F.transform(F.coalesce(turns, F.array().cast(f"array<{TURN}>")), lambda t: F.struct(
        F.lower(F.trim(plain(t["role"]))).alias("role"), plain(t["text"]).alias("text")))


def preference_examples(pairs: DataFrame, key: str) -> DataFrame:
    """Format ``pairs``, with ``chosen`` and ``rejected`` as arrays of (role, text).

    Returns ``key``, prompt_turns, prompt, and for each side its completion and
    mask, the spans of the completion to train on. A null conversation or one without turns gives an empty
    completion, as do two equal conversations; null roles and texts count as empty. ``usable`` tells whether
    both sides have an answer to train on, which also needs the two to differ. Rows that repeat stay, no rows
    give no rows, and other columns are ignored.
    """
    sides = pairs.select(key, *(clean_turns(F.col(side)).alias(side) for side in ("chosen", "rejected")))
    cut = sides.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in ("chosen", "rejected")}
    return cut.select(
        key, "prompt_turns", rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *(column for side, turns in rest.items() for column in (
            rendered(turns).alias(side), answer_spans(turns).alias(f"{side}_mask")))
    ).withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))


def format_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format all preference pairs of a table folder for training."""
    return preference_examples(read_table(spark, tables_dir, "preference_pairs"), "pair_id")
