"""Chat conversations as training text, and back.

A prompt is ``[INST]role`` and a line feed, its text, then ``[/INST]``; a reply
of the assistant is its text, then ``</s>``. Where a text holds one of these
control strings, a backslash is put after the string's first character, and one
more where it already has some. Reading takes one away, so every text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\[)(\\*/?INST\])|(<)(\\*/s>)", r"$1$3\\$2$4")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"(\[)\\(\\*/?INST\])|(<)\\(\\*/s>)", r"$1$3$2$4")


def _rendered(role: Column, text: Column) -> Column:
    prompt = F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"), text, F.lit(CLOSE))
    return F.when(role == REPLY_ROLE, F.concat(text, F.lit(END))).otherwise(prompt)


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs of role and text."""
    turns = F.regexp_extract_all(formatted, F.lit(r"(?s)\[INST\].*?\[/INST\]|.*?</s>"), F.lit(0))

    def turn(t: Column) -> Column:
        head = F.instr(t, "\n")
        prompt = F.struct(
            F.url_decode(F.substring(t, F.lit(len(OPEN) + 1), head - len(OPEN) - 1)).alias("role"),
            _plain(F.substring(t, head + 1, F.length(t) - head - len(CLOSE))).alias("text"),
        )
        reply = F.struct(F.lit(REPLY_ROLE).alias("role"), _plain(F.left(t, F.length(t) - len(END))).alias("text"))
        return F.when(F.startswith(t, F.lit(OPEN)), prompt).otherwise(reply)

    return F.transform(turns, turn)


def format_chats(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row (conv_id, formatted) for each conversation, read back before it is returned.

    Every turn is rendered as it is and parsed again; where the parser does not
    recover the turn, its control strings are escaped. The whole conversation
    must then give back exactly the turns it was made of, or the job fails.

    Turns are put in order of their number, on a tie by role and text; repeated
    rows are repeated turns. A null text or role is empty. Rows with a null
    conv_id are one conversation. A conversation is one row of the result, so it
    has to fit into a task.
    """
    role, text = F.coalesce(turns[role], F.lit("")), F.coalesce(turns[text], F.lit(""))
    rows = turns.select(turns[conv_id].alias("conv_id"), turns[turn].alias("turn"), role.alias("role"), text.alias("text"))
    as_is = _rendered(F.col("role"), F.col("text"))
    same = parse_chat(as_is) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("out", F.when(same, as_is).otherwise(_rendered(F.col("role"), _escaped(F.col("text")))))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "out"))).alias("t"))
    chats = chats.select("conv_id", "t", F.array_join("t.out", "").alias("formatted"))
    source = F.transform("t", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    lost = F.raise_error(F.concat(F.lit("not recovered from its formatted text: conversation "), F.col("conv_id").cast("string")))
    return chats.select("conv_id", F.when(parse_chat(F.col("formatted")) == source, F.col("formatted")).otherwise(lost).alias("formatted"))


def trained_text(parsed: Column) -> Column:
    """The texts that a model is trained to write: those of the assistant, one after another."""
    return F.array_join(F.filter(parsed, lambda t: t.role == REPLY_ROLE).text, "")
