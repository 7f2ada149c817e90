"""Render a dialogue once per participant, with that participant as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
UNNAMED = "unknown"


def _harmless(text: Column) -> Column:
    """A text whose turn marks open or close nothing, because a blank follows their ``<``."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def render_perspectives(turns: DataFrame) -> DataFrame:
    """One row per dialogue and participant: ``conv_id, perspective, n_turns, text, trained``.

    Reads ``conv_id, turn, role, text`` and ignores other columns; every distinct ``role``
    but ``system`` is a participant. In ``text``, the participant's turns are the
    assistant's, all others are users named after their role, and system turns stay.
    ``trained`` lists the spans of ``text`` (code points, end exclusive) that a model
    learns from: what the assistant says, with the closing mark. A dialogue of system
    turns only has one row, with a null perspective.

    Turns are ordered by number, then role and text; those without a number come first, a
    missing role is ``unknown``, a missing text is empty and repeated rows stay. Turn marks
    inside a text or a name are made harmless, and line breaks in a name become blanks, so neither can
    start a turn. Only built-in functions are used. Places in the text are running sums, so
    the work on a long dialogue grows with its length.
    """
    rows = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**62))).alias("turn"),
        F.coalesce("role", F.lit(UNNAMED)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    participants = rows.where("role <> 'system'").select(F.col("conv_id").alias("conv"), F.col("role").alias("perspective")).distinct()
    views = rows.join(participants, rows["conv_id"].eqNullSafe(participants["conv"]), "left")

    own = F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    name = F.regexp_replace(_harmless(F.col("role")), r"[\n\r\x{85}\x{2028}\x{2029}]", " ")
    speaker = F.when(F.col("role") == "system", "system").when(own, "assistant").otherwise(F.concat(F.lit("user name="), name))
    header = F.concat(F.lit(OPEN), speaker, F.lit("\n"))
    views = views.select("conv_id", "perspective", "turn", "role", "text", own.alias("own"), header.alias("header"))
    views = views.withColumn("part", F.concat("header", _harmless(F.col("text")), F.lit(CLOSE)))

    said = Window.partitionBy("conv_id", "perspective").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = views.withColumns({"at": F.count(F.lit(1)).over(said), "end": F.sum(F.length("part")).over(said).cast("int")})
    start = F.col("end") - F.length("part") + F.length("header")
    span = F.when(F.col("own"), F.struct(start.alias("start"), F.col("end").alias("end")))
    dialogues = placed.groupBy("conv_id", "perspective").agg(
        F.count(F.lit(1)).cast("int").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"),
        F.array_sort(F.collect_list(span)).alias("trained"),
    )
    return dialogues.select("conv_id", "perspective", "n_turns", F.array_join("parts.part", "").alias("text"), "trained")
