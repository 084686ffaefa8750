"""Dialogues rendered from every participant's point of view.

A conversation between several people is one training example per person: that
person's turns become the assistant's, which a model learns to write, and all
other turns come from users who carry their names.  ``context`` speakers, such
as a system message, are shown in every view and never trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = ("system",)
UNNAMED = "unknown"
# Turns of one conversation that are rendered together.
PART_TURNS = 1000


def _header(role: Column, name: Column) -> Column:
    named = F.when(name.isNotNull(), F.concat(F.lit(" name="), name)).otherwise("")
    return F.concat(F.lit("<|"), role, named, F.lit("|>\n"))


def perspectives(
    turns: DataFrame, context: tuple[str, ...] = CONTEXT, part_turns: int = PART_TURNS
) -> DataFrame:
    """One row per conversation and participant of ``turns(conv_id, turn, role,
    text)``: ``conv_id``, ``part``, ``speaker``, ``messages``, ``text`` and
    ``trained``.

    ``messages`` holds role, name, content and ``train`` of each turn; ``text``
    is the dialogue as one string; ``trained`` lists the character ranges
    (start, end) of the assistant's words in it, end marks included.

    Turns are ordered by number, then speaker and text; exact repeats count
    once.  A NULL speaker is called ``unknown``, a NULL text is empty, a NULL
    turn comes first.  ``<|`` inside a text or name becomes ``< |``, so no
    speaker can forge a turn.  Conversations are cut into parts of
    ``part_turns`` turn numbers.  Every part has a view for each speaker of the whole
    conversation, so that the parts of one speaker are the full dialogue; a
    conversation that only holds context has none.
    """
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    rows = turns.select(
        "conv_id",
        F.floor(F.coalesce("turn", F.lit(0)) / part_turns).alias("part"),
        F.struct(
            F.col("turn"),
            safe(F.coalesce("role", F.lit(UNNAMED))).alias("speaker"),
            safe(F.coalesce("text", F.lit(""))).alias("content"),
        ).alias("said"),
    )
    dialogues = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    speaking = rows.where(~F.col("said.speaker").isin(*context))
    people = speaking.groupBy(F.col("conv_id").alias("of")).agg(F.collect_set("said.speaker").alias("people"))
    joined = dialogues.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
    views = joined.select("conv_id", "part", "said", F.explode("people").alias("speaker"))

    def message(said: Column) -> Column:
        own, shared = said["speaker"] == F.col("speaker"), said["speaker"].isin(*context)
        role = F.when(own, "assistant").when(shared, said["speaker"]).otherwise("user")
        name = F.when(~own & ~shared, said["speaker"])
        return F.struct(
            role.alias("role"), name.alias("name"), said["content"].alias("content"), own.alias("train")
        )

    views = views.select("conv_id", "part", "speaker", F.transform("said", message).alias("messages"))
    heads = F.transform("messages", lambda m: _header(m["role"], m["name"]))
    bodies = F.transform("messages", lambda m: F.concat(m["content"], F.lit("<|end|>\n")))
    # Where each turn's words start and end in the whole text.
    lengths = F.arrays_zip(F.transform(heads, F.length).alias("head"), F.transform(bodies, F.length).alias("body"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(state: Column, size: Column) -> Column:
        begin = state["at"] + size["head"]
        span = F.struct(begin.alias("start"), (begin + size["body"]).alias("end"))
        return F.struct((begin + size["body"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(lengths, start, place, lambda s: s["spans"])
    own_spans = F.filter(spans, lambda span, i: F.get("messages.train", i))
    text = F.array_join(F.zip_with(heads, bodies, lambda a, b: F.concat(a, b)), "")
    return views.select(
        "conv_id", "part", "speaker", "messages", text.alias("text"), own_spans.alias("trained")
    )
