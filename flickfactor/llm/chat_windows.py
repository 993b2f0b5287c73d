"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' token counts decide where a conversation is cut, so
windows start and end with whole turns. Every window begins with the
conversation's system turn and repeats some turns of history; only assistant
texts that no earlier window held are under the loss mask. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickfactor.plans.workspace import checkpointed

# A turn is written as <|turn|>role<|says|>text<|end|>.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Control strings of common chat templates never stand in a written text: a backslash splits them.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\]|/?SYS)"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\]|/?SYS)"
BLOCK_TURNS = 1024


def escape(text: Column) -> Column:
    """The text without control strings; `unescape` gives it back exactly."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def written_turn(role: Column, text: Column) -> Column:
    """A turn as it stands in a window."""
    return F.concat(F.lit(TURN), escape(role), F.lit(SAYS), escape(text), F.lit(END))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: str | None = None) -> DataFrame:
    """Windows of each conversation: (conv_id, window, n_tokens, new_from, text, loss array<struct<start, length>>).

    `turns` has conv_id, turn, role and text. Null roles and texts are empty;
    turns are ordered by number, role and text, nulls first; repeated rows are
    turns of their own. Rows without conv_id are left out. `tokens` names a
    column with the number of tokens of each `written_turn`. Without it, and
    where it is null, a turn counts as many tokens as it has bytes, more than
    any byte-level tokenizer makes of it; windows are then shorter than they
    could be. Other columns are not read. A window stays within the budget
    unless a single turn is longer; turns are never cut. Positions count code points from
    0: `new_from` is where the turns that no earlier window held begin, `loss`
    has the spans to learn from.
    """
    counted = F.col(tokens).cast("long") if tokens else F.lit(None).cast("long")
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                    counted.alias("tokens"))
            .withColumn("tokens", F.coalesce("tokens", F.octet_length(written_turn(F.col("role"), F.col("text"))).cast("long"))))
    # Turns are numbered within blocks of turn numbers, then the blocks are added up, so that a very long
    # conversation is spread over tasks.
    block = ["conv_id", "block"]
    rows = rows.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    order = Window.partitionBy(*block).orderBy("turn", "role", "text")
    numbered = checkpointed(rows.withColumn("nth", F.row_number().over(order)).withColumn(
        "stop", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy(*block).agg(F.count("*").alias("n"), F.sum("tokens").alias("tokens"))
    before = sizes.select(F.col("conv_id").alias("c"), F.col("block").alias("b"),
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                          F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"))
    numbered = (numbered.join(before, (F.col("conv_id") == F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
                .withColumn("nth", (F.col("nth") + F.col("n_before")).cast("int"))
                .withColumn("stop", F.col("stop") + F.col("tokens_before"))
                .withColumn("start", F.col("stop") - F.col("tokens")).drop("c", "b", "block", "n_before", "tokens_before"))
    system = numbered.where("nth = 1 and role = 'system'").select("conv_id", F.col("tokens").alias("system_tokens"),
                                                                  F.col("role").alias("system_role"), F.col("text").alias("system_text"))
    # A conversation is cut at multiples of the room that a window has for new turns. A turn that crosses a
    # multiple has a window of its own, so no window outgrows the room.
    room = F.greatest(F.lit(1), budget - history - F.coalesce("system_tokens", F.lit(0)))
    cell = lambda at: F.floor(at / F.col("room"))
    cut = (numbered.join(system.select("conv_id", "system_tokens"), "conv_id", "left").withColumn("room", room)
           .withColumn("window", 2 * cell(F.col("start")) + (cell(F.col("start")) != cell(F.col("stop") - 1)).cast("int")))
    begins = cut.groupBy("conv_id", "window").agg(F.min("start").alias("window_start"), F.min("room").alias("room"))
    # A turn is history of the windows that begin at most `history` tokens after its start.
    later = (cut.where("nth > 1 or role != 'system'")
             .withColumn("window", F.explode(F.sequence(2 * cell(F.col("stop")), 2 * cell(F.col("start") + history) + 1)))
             .drop("room").join(begins, ["conv_id", "window"])
             .where((F.col("window_start") >= F.col("stop")) & (F.col("window_start") - F.col("start") <= history)))
    first = begins.where("window_start > 0").join(system, "conv_id")
    part = lambda new, nth, role, text, tokens: F.struct(
        F.lit(new).alias("new"), nth.alias("nth"), written_turn(role, text).alias("written"), tokens.alias("tokens"),
        F.when(F.lit(new) & (role == "assistant"), F.length(escape(text))).alias("learn")).alias("part")
    own = [F.col(c) for c in ("nth", "role", "text", "tokens")]
    parts = (cut.select("conv_id", "window", part(True, *own))
             .union(later.select("conv_id", "window", part(False, *own)))
             .union(first.select("conv_id", "window", part(False, F.lit(1), F.col("system_role"), F.col("system_text"), F.col("system_tokens")))))
    windows = parts.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    step = lambda acc, p: F.struct(
        (acc["at"] + F.length(p["written"])).alias("at"),
        F.when(p["learn"] > 0, F.concat(acc["loss"], F.array(F.struct(
            (acc["at"] + F.length(p["written"]) - p["learn"] - len(END)).alias("start"), p["learn"].alias("length")))))
        .otherwise(acc["loss"]).alias("loss"))
    total = lambda keep, value: F.aggregate(F.filter("parts", keep), F.lit(0).cast("long"), lambda acc, p: acc + value(p))
    return windows.select(
        "conv_id", "window", total(lambda p: F.lit(True), lambda p: p["tokens"]).alias("n_tokens"),
        total(lambda p: ~p["new"], lambda p: F.length(p["written"])).alias("new_from"),
        F.array_join(F.transform("parts", lambda p: p["written"]), "").alias("text"),
        F.aggregate("parts", state, step, lambda acc: acc["loss"]).alias("loss"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows, one row each, to compare them with their source.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of each
    turn), loss_chars, loss_sha256 (the texts under the loss mask), formatted_chars.
    """
    new = F.expr("substring(text, new_from + 1)")
    turns = F.filter(F.split(new, r"<\|turn\|>"), lambda t: t != "")
    read = F.transform(turns, lambda t: F.concat(
        unescape(F.substring_index(t, SAYS, 1)), F.lit("\n"),
        unescape(F.regexp_replace(F.regexp_replace(t, r"(?s)^.*?<\|says\|>", ""), r"<\|end\|>$", "")), F.lit("\n")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    parts = windows.select("conv_id", F.length("text").alias("chars"), F.size(turns).alias("n"), F.struct(
        "window", F.array_join(read, "").alias("turns"), learned.alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    text = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select("conv_id", "n_turns", F.sha2(text("turns"), 256).alias("turns_sha256"),
                        F.length(text("learned")).cast("long").alias("loss_chars"), F.sha2(text("learned"), 256).alias("loss_sha256"),
                        "formatted_chars")
