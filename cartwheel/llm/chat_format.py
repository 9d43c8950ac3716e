"""Chat transcripts as one marked-up text that reads back without loss.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each rendered
turn is parsed again and compared with its source. The grammar allows every mark
once per turn, so a text that holds any mark, even a lone ``<|im_end|>``, does not
read back. Its control strings are then escaped: a backslash goes between ``<``
and ``|``, one more than are there already. The parser takes one off again. A turn
that still differed would stop the job.

Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.line_frequency import bind

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add one backslash inside every ``<|``, ``<\\|``, ``<\\\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns, as an array of (role, text), of any number of rendered turns.

    A turn whose marks are missing, repeated or out of order has a null text,
    which equals no source text.
    """

    def turn(role: Column, rest: Column, well_formed: Column) -> Column:
        return F.struct(
            unescape(role).alias("role"),
            F.when(well_formed & (F.size(rest) == 2) & (rest[1] == ""), unescape(rest[0])).alias("text"),
        )

    return F.transform(
        # What stands before the first mark is no turn.
        F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0),
        lambda marked: bind(
            F.split(marked, r"<\|im_sep\|>"),
            lambda parts: bind(
                F.split(F.get(parts, F.lit(1)), r"<\|im_end\|>"),
                lambda rest: turn(parts[0], rest, (F.size(parts) == 2) & ~parts[0].contains(END)),
            ),
        ),
    )


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``segments`` with the loss mask.

    ``segments`` cuts ``formatted`` into consecutive parts (``text``, ``learn``);
    ``learn`` is true for exactly the assistant's texts.

    Turns are ordered by ``order``, then role and text; a null comes first. A null
    role or text counts as empty, a null conversation id is a conversation of its
    own, and repeated rows are repeated turns. An empty table gives no rows, and
    other columns are ignored.
    """
    source = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(order).alias("place"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )

    def reads_back(r: Column, t: Column) -> Column:
        return parse(render(r, t)) == F.array(F.struct(F.col("role").alias("role"), F.col("text").alias("text")))

    written = source.withColumn("plain", F.coalesce(reads_back(F.col("role"), F.col("text")), F.lit(False))).select(
        "*",
        F.when(F.col("plain"), F.col("role")).otherwise(escape("role")).alias("safe_role"),
        F.when(F.col("plain"), F.col("text")).otherwise(escape("text")).alias("safe_text"),
    )
    checked = F.when(
        ~F.col("plain") & ~F.coalesce(reads_back(F.col("safe_role"), F.col("safe_text")), F.lit(False)),
        F.raise_error(F.lit("a turn does not read back")).cast("string"),
    ).otherwise(F.col("safe_text"))
    grouped = written.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "safe_role", checked.alias("safe_text")))).alias("turns")
    )
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), t["safe_role"], F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("learn")),
                F.struct(t["safe_text"].alias("text"), (t["role"] == LEARNED_ROLE).alias("learn")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")),
            ),
        )
    )
    return grouped.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )
