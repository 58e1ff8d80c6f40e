"""Chat formatting: every dialogue once for each speaker, with that speaker as the assistant.

The result has a row for each turn of each rendering rather than one long string, so a conversation
of any length is spread over tasks; the rendered segments in order of turn are the dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"


def _escape(text: Column) -> Column:
    """``text`` with a backslash inside each ``<|`` and ``|>``, and one more where backslashes stand there already."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def unescape(text: Column) -> Column:
    """What a speaker said or is called, from its form in a segment."""
    return F.regexp_replace(F.regexp_replace(text, r"<\\(\\*)\|", "<$1|"), r"\|\\(\\*)>", "|$1>")


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """Renders each conversation from the view of each of its speakers.

    A segment reads ``<|assistant|>``, ``<|user:NAME|>`` or ``<|system|>``, a line feed, the text,
    ``<|end|>`` and a line feed. Only what the chosen speaker says is learned: ``learn_from`` and
    ``learn_to`` give the characters of the segment (from 0, end exclusive) that count in the loss,
    its text and end mark; both are 0 for the others. System turns belong to every view and have
    none of their own. Marks inside texts and names are escaped (``unescape`` restores them), so
    nobody can forge a turn.

    Null speakers are one speaker called ``unknown``, null texts are empty, turns without a
    conversation id form one conversation. Repeated rows are repeated turns; turns of equal number
    follow each other by speaker and segment. Further columns are left out. An empty table
    gives an empty one. ``turn``, ``speaker`` and ``segment`` give the order of segments.
    """
    said = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
                        _escape(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    views = (said.where(F.col("speaker") != SYSTEM)
             .select(F.col("conversation").alias("_of"), F.col("speaker").alias("assistant")).distinct())
    own = F.col("speaker") == F.col("assistant")
    role = F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    header = F.concat(F.lit("<|"), role, F.when(role == "user", F.concat(F.lit(":"), _escape(F.col("speaker")))).otherwise(""),
                      F.lit("|>\n"))
    return (said.join(views, F.col("conversation").eqNullSafe(F.col("_of")))
            .select(F.col("conversation").alias(conversation), "assistant", F.col("turn").alias(turn), "speaker",
                    role.alias("rendered_role"), F.when(role == "user", F.col("speaker")).alias("name"),
                    F.concat(header, "text", F.lit("<|end|>\n")).alias("segment"),
                    F.when(own, F.length(header)).otherwise(0).alias("learn_from"),
                    F.when(own, F.length(header) + F.length("text") + len("<|end|>")).otherwise(0).alias("learn_to")))
