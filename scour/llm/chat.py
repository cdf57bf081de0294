"""Chat formatting: every participant's view of a conversation.

A dialogue between several speakers is turned into one training dialogue per speaker:
that speaker's messages become the assistant's, everybody else becomes a named user,
and only the assistant's words bear loss. Messages of narrators (``system``) stay what
they are in every view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|im_end|>\n"


def rotate_perspectives(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrators: Sequence[str] = ("system",),
    unnamed: str = "unknown",
) -> DataFrame:
    """One row per message and participant of its conversation.

    ``rendered`` of the rows of one (conversation, perspective), read by turn and then
    ``rendered``, is the whole dialogue as that participant's assistant; a conversation is
    never gathered into one value, so its length has no limit. ``loss_start`` and
    ``loss_length`` mark, in characters of ``rendered``, what bears loss: the
    assistant's words and their end mark, nothing in other messages.

    A null speaker is the participant ``unnamed``, a null text an empty message, and
    messages with a null conversation form one conversation. Repeated messages are kept.
    A conversation in which only narrators speak has one view, with a null perspective.
    """
    told = messages.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit(unnamed)).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("content"),
    )
    views = (
        told.where(~F.col("speaker").isin(*narrators))
        .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective"))
        .distinct()
    )
    role = (
        F.when(F.col("speaker").isin(*narrators), F.lit("system"))
        .when(F.col("speaker") == F.col("perspective"), F.lit("assistant"))
        .otherwise(F.lit("user"))
    )
    head = F.concat(
        F.lit("<|im_start|>"), F.col("role"),
        F.when(F.col("role") == "user", F.concat(F.lit(" name="), F.col("speaker"))).otherwise(F.lit("")), F.lit("\n"),
    )
    bears_loss = F.col("role") == "assistant"
    return (
        told.join(views, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
        .withColumn("role", role)
        .withColumn("_head", head)
        .select(
            "conv_id", "perspective", "turn", "role",
            F.when(F.col("role") == "user", F.col("speaker")).alias("name"),
            F.concat("_head", "content", F.lit(END)).alias("rendered"),
            F.when(bears_loss, F.length("_head")).otherwise(0).alias("loss_start"),
            F.when(bears_loss, F.length("content") + len(END)).otherwise(0).alias("loss_length"),
        )
    )
