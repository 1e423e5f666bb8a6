r"""Chat formatting: conversations become training windows with a loss mask.

A turn is written as ``<|role|>user<|text|>Hello<|end|>``.  Control strings
inside roles and texts, also those of other common templates, get a backslash
after their first character, and lose it again when read back.

Turn tokens are summed along each conversation.  Every window opens with the
conversation's system turn, wherever that stood, and with the last turns before
the window, up to ``history`` tokens.  What they leave of the budget is the
length of a stretch: a window takes the turns that lie in one stretch, and a
turn across the border of two is a window of its own.  So no turn is cut, and
no window exceeds the budget, unless the system turn and a single turn are too
long together; such a window has no history.  Only
assistant texts that are new in a window count for the loss, so each counts
once.  Everything runs on native DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

BUDGET = 1024
HISTORY = 256

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# What follows the first character of a control string.
_REST = r"(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
_TOKEN = r"\w+|[^\w\s]"


def escape(text: Column) -> Column:
    """Break control strings by one backslash after their first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) into windows.

    Returns (conv_id, window, formatted, loss_spans, repeated): ``loss_spans``
    are the character ranges [start, length] that count for the loss,
    ``repeated`` the number of leading turns that an earlier window had.
    Other columns are ignored.  Null roles and texts are empty.  Turns are
    ordered by turn (null first), then role and text; repeated rows are turns
    of their own.  Rows with a null conv_id form one conversation.
    """
    along = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("at", F.row_number().over(along))
        .withColumn("tokens", F.greatest(F.regexp_count("text", F.lit(_TOKEN)), F.lit(1)))
    )
    along, whole = W.partitionBy("conv_id").orderBy("at"), W.partitionBy("conv_id")
    head = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    rows = (
        rows.withColumn("upto", F.sum("tokens").over(along))
        .withColumn("system_tokens", F.coalesce(F.min(F.when(F.col("role") == "system", F.struct("at", "tokens"))).over(whole)["tokens"], F.lit(0)))
        .withColumn("history", F.expr(f"least({history}, greatest(0, ({budget} - system_tokens) div 2))"))
        .withColumn("room", F.expr(f"greatest(1, {budget} - system_tokens - history)"))
        .withColumn("stretch", F.struct(F.expr("(upto - tokens) div room").alias("a"), F.expr("(upto - 1) div room").alias("b")))
        .withColumn("opens", F.coalesce(F.col("stretch") != F.lag("stretch").over(along), F.lit(True)))
        .withColumn("window", F.sum(F.col("opens").cast("int")).over(along))
        .withColumn("turn_text", F.concat(head, body, F.lit(END)))
        .withColumn("skip", F.length(head))
        .withColumn("length", F.length(body))
        .withColumn("system", F.min(F.when(F.col("role") == "system", F.struct("at", "turn_text"))).over(whole))
    )
    # The turns at a window's end come again in the next window, if there is one.
    rows = rows.withColumn("left", F.max("upto").over(W.partitionBy("conv_id", "window")) - F.col("upto") + F.col("tokens"))
    rows = rows.withColumn("next_tokens", F.sum("tokens").over(whole.orderBy("window").rangeBetween(1, 1)))
    again = F.expr("left <= history AND next_tokens <= room")
    places = F.when(again, F.array("home", F.col("home") + 1)).otherwise(F.array("home"))
    shown = rows.withColumnRenamed("window", "home").withColumn("window", F.explode(places)).withColumn("fresh", F.expr("window = home"))
    return _assembled(shown)


def _assembled(shown: DataFrame) -> DataFrame:
    part = F.struct("at", "turn_text", "fresh", (F.col("fresh") & (F.col("role") == "assistant")).alias("loss"), "skip", "length")
    windows = shown.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(part)).alias("parts"), F.min("system").alias("system"))
    # The system turn leads, unless the window begins with it anyway.
    windows = windows.withColumn("lead", F.when(F.col("system.at") != F.get("parts", F.lit(0))["at"], F.col("system.turn_text")))
    start = F.struct(F.length(F.coalesce("lead", F.lit(""))).alias("offset"), F.expr("CAST(array() AS array<struct<start: int, length: int>>)").alias("spans"))

    def step(done, p):
        span = F.struct((done["offset"] + p["skip"]).alias("start"), p["length"].alias("length"))
        return F.struct(
            (done["offset"] + F.length(p["turn_text"])).alias("offset"),
            F.when(p["loss"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    return windows.select(
        "conv_id",
        "window",
        F.concat(F.coalesce("lead", F.lit("")), F.array_join(F.transform("parts", lambda p: p["turn_text"]), "")).alias("formatted"),
        F.aggregate("parts", start, step, lambda done: done["spans"]).alias("loss_spans"),
        (F.size(F.filter("parts", lambda p: ~p["fresh"])) + F.col("lead").isNotNull().cast("int")).alias("repeated"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations as their windows tell them.

    Returns (conv_id, turns, loss_texts, formatted_chars): the turns as
    [role, text] in order, each once, and the texts under the loss mask.
    """
    pieces = F.split("formatted", r"<\|end\|>")
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - F.col("repeated") - 1)

    def turn(piece):
        sides = F.split(F.substr(piece, F.lit(len(ROLE) + 1)), r"<\|text\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    told = windows.select(
        "conv_id",
        "window",
        F.transform(new, turn).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"]))).alias("loss"),
        F.length("formatted").cast("long").alias("chars"),
    )
    parts = F.array_sort(F.collect_list(F.struct("window", "turns", "loss")))
    return told.groupBy("conv_id").agg(parts.alias("parts"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.loss").alias("loss_texts"), "formatted_chars"
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Digests of what ``read_back`` returns, to compare with the source:
    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read_back(windows).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
