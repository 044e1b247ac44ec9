"""Turn conversations into training text with a loss mask, and read them back.

Everything is a DataFrame expression. A conversation is one output row, so its whole text
must fit into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, SAYS, NEXT, END = "<|im_start|>", "<|im_says|>", "<|im_next|>", "<|im_end|>"
"""`START role SAYS text (NEXT text)* END` is a block of one speaker's adjacent turns."""


def escape(text: Column) -> Column:
    """Put one backslash more between each `<` and `|` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conv_id: its training text and the pieces that the loss counts.

    Turns are ordered by turn; equal turn numbers by role, then text; a NULL turn comes
    first. Adjacent turns of one role share a block. NULL roles and texts become empty, and
    rows with a NULL conv_id form one conversation. `pieces` cut `formatted` without gaps:
    `learn` marks the texts of `learn_role`, which are what the loss mask covers. Repeated
    rows are turns of their own. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    said, n = F.col("turns"), F.size("turns")
    starts = F.filter(F.sequence(F.lit(0), n - 1),
                      lambda i: (i == 0) | (F.get(said, i).role != F.get(said, i - 1).role))
    runs = sorted_turns.withColumn("starts", starts)

    def block(start: Column, k: Column) -> Column:
        upto = F.coalesce(F.get("starts", k + 1), n)
        return F.struct(F.get(said, start).role.alias("role"), F.slice("turns", start + 1, upto - start).alias("turns"))

    merged = runs.select("conv_id", F.transform("starts", block).alias("blocks"))

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def pieces(b: Column) -> Column:
        opening = F.concat(F.lit(START), escape(b.role), F.lit(SAYS))
        texts = F.transform(b.turns, lambda t, i: F.array(
            piece(F.when(i == 0, opening).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(escape(t.text), b.role == learn_role)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    cut = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|im_says\|>", 2)
        role = unescape(F.substring(parts[0], len(START) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], r"<\|im_next\|>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its training text gives when it is read back."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p.learn), lambda p: unescape(p.text)), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
