"""Chat conversations as training examples, one for each assistant turn.

An example holds all turns up to an assistant's reply, and only that reply is
trained on. Every turn is written as

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts get a backslash after their first
character, and backslashes are doubled, so a text can't fake a turn and
`unescape` gives it back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"

# What follows the first character of the control strings of common chat templates.
_CONTROL = r"([<\[])(?=\|im_(?:start|end)\|>|/?s>|/?INST\]|</?SYS>>|\|(?:system|user|assistant|endoftext)\|>)"
_TURN = r"(?s)<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Examples of every conversation.

    Returns `conv_id`, `last_turn` (how many turns the example holds), `n_turns`
    of the whole conversation, `text`, and the trained span as `loss_start`
    (from 1) and `loss_length` in characters. Turns after the last reply form an
    example with nothing to train on (`loss_length` 0), so that no turn is lost;
    so does a conversation without any reply.

    Null roles and texts count as empty. Turns of equal number are ordered by
    role and text, and repeated rows are kept. The longest example holds its
    whole conversation, so a conversation is put together in one task.
    """
    plain = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply = F.col("role") == ASSISTANT
    body = escape(F.col("text"))
    header = F.regexp_replace(escape(F.col("role")), "\n", "\\\\\n")
    written_turns = (
        plain.select("*", body.alias("body"), F.concat(F.lit(START), header, F.lit("\n"), body, F.lit(END + "\n")).alias("written"))
        .select(
            "conv_id", "written", F.row_number().over(in_order).alias("place"), F.sum(F.length("written")).over(so_far).alias("end"),
            F.when(is_reply, F.length("body")).otherwise(0).alias("loss_length"), is_reply.alias("is_reply"),
        )
    )
    transcripts = written_turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", "written"))).alias("turns"),
        F.collect_list(F.struct("place", "end", "loss_length", "is_reply")).alias("targets"),
    )
    return (
        transcripts.select("conv_id", "n_turns", F.array_join("turns.written", "").alias("transcript"), F.explode("targets").alias("t"))
        .where("t.is_reply OR t.place = n_turns")
        .select(
            F.col("conv_id").alias(conv_id), F.col("t.place").cast("long").alias("last_turn"), "n_turns",
            F.substring("transcript", F.lit(1), F.col("t.end").cast("int")).alias("text"),
            (F.col("t.end") - len(END + "\n") - F.col("t.loss_length") + 1).cast("int").alias("loss_start"), "t.loss_length",
        )
    )


def read_back(examples: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """What the examples of each conversation say, read from their texts.

    Returns per conversation `n_turns` and a digest of all roles and texts, each
    followed by a line feed; the length and digest of everything trained on; and
    `formatted_chars`, the length of all examples together.
    """
    roles, texts = (F.regexp_extract_all("text", F.lit(_TURN), F.lit(group)) for group in (1, 2))
    is_whole = F.col("last_turn") == F.col("n_turns")
    said = F.zip_with(roles, texts, lambda r, t: F.concat(unescape(r), F.lit("\n"), unescape(t), F.lit("\n")))
    read = examples.select(
        F.col(conv_id).alias("conv_id"), "last_turn", F.length("text").alias("chars"),
        unescape(F.substring("text", F.col("loss_start"), F.col("loss_length"))).alias("loss"), F.when(is_whole, said).alias("said"),
    )
    return (
        read.groupBy("conv_id").agg(
            F.max(F.struct(F.size("said").cast("long").alias("n"), F.sha2(F.array_join("said", ""), 256).alias("digest"))).alias("turns"),
            F.array_join(F.array_sort(F.collect_list(F.struct("last_turn", "loss")))["loss"], "").alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            F.col("conv_id").alias(conv_id), F.col("turns.n").alias("n_turns"), F.col("turns.digest").alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
        )
    )
