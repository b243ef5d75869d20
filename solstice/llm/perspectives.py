"""Multi-party dialogues rendered from every participant's point of view.

For each speaker of a dialogue the whole dialogue is written as a chat in which that speaker is the
assistant and everyone else is a user with a name; the spans to train on are the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns in one rendered part. Dialogues up to this length are one part; longer ones continue in
# numbered parts, so no row or task ever holds a dialogue of unlimited length. Each later part begins with
# the turns of the first one that set the scene.
PART_TURNS = 512


def escaped(text: Column) -> Column:
    """Text in which nothing reads as a turn marker; dropping one backslash after each ``<`` undoes it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate(turns: DataFrame, context_roles: tuple[str, ...] = ("system",), part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, participant and part: ``turns`` has conv_id, turn, role (speaker), text.

    Returns conv_id, perspective, part, rendered, train_spans (start and end of what to learn, in
    characters of ``rendered``, end exclusive), messages (role, name, content, train) and n_turns.
    ``context_roles`` set the scene: they keep their role and get no perspective of their own; a
    dialogue of nothing else gives no row. A null speaker is the participant "unknown", a null text is
    empty, a null turn comes first. Rows repeated in full count once; different rows of one turn are
    ordered by speaker and text. A dialogue beyond ``part_turns`` turns continues in further parts; each of them
    begins with the scene-setting turns of part 0, which count in its ``n_turns`` and are never trained on.
    """
    clean = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).distinct().withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "speaker", "text")))
    parts = clean.groupBy("conv_id", "part").agg(in_order.alias("said"))
    scenes = clean.filter((F.col("part") == 0) & F.col("speaker").isin(*context_roles)).groupBy(
        F.col("conv_id").alias("__conv")).agg(in_order.alias("scene"))
    later = parts.filter("part > 0").join(scenes, F.col("conv_id").eqNullSafe(F.col("__conv")), "left").select(
        "conv_id", "part", F.when(F.col("scene").isNull(), F.col("said")).otherwise(F.concat("scene", "said")).alias("said"))
    parts = parts.filter("part <= 0").unionByName(later)
    people = clean.filter(~F.col("speaker").isin(*context_roles)).select(
        F.col("conv_id").alias("__conv"), F.col("speaker").alias("perspective")).distinct()
    joined = parts.join(people, F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")

    me = F.col("perspective")

    def message(said: Column) -> Column:
        mine, scene = said["speaker"] == me, said["speaker"].isin(*context_roles)
        return F.struct(
            F.when(mine, "assistant").when(scene, said["speaker"]).otherwise("user").alias("role"),
            F.when(~mine & ~scene, said["speaker"]).alias("name"),
            said["text"].alias("content"), mine.alias("train"),
        )

    def head(m: Column) -> Column:
        name = F.when(m["name"].isNotNull(), F.concat(F.lit(" name="), escaped(m["name"]))).otherwise("")
        return F.concat(F.lit("<|im_start|>"), m["role"], name, F.lit("\n"))

    end = F.lit("<|im_end|>\n")
    with_messages = joined.withColumn("messages", F.transform("said", message))
    pieces = with_messages.withColumn("pieces", F.transform("messages", lambda m: F.struct(
        head(m).alias("head"), F.concat(escaped(m["content"]), end).alias("body"), m["train"].alias("train"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def walk(state: Column, p: Column) -> Column:
        begin = state["at"] + F.char_length(p["head"])
        stop = begin + F.char_length(p["body"])
        # What is learned ends with the end marker, without the line break after it.
        span = F.array(F.struct(begin.cast("long").alias("start"), (stop - 1).cast("long").alias("end")))
        return F.struct(stop.cast("long").alias("at"), F.when(p["train"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return pieces.select(
        "conv_id", "perspective", "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
        F.aggregate("pieces", start, walk, lambda s: s["spans"]).alias("train_spans"),
        "messages", F.size("messages").alias("n_turns"),
    )
