"""Chat conversations as training windows with a loss mask.

A conversation is formatted turn by turn and parted into windows of a token
budget.  Prefix sums of the turns' tokens choose the windows, which always
begin and end with whole turns.  Each window repeats the system turn and a
limited stretch of history, so that the model sees what a turn answers.  The
mask covers assistant texts only where they are new: repeated ones are not
learned twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BUDGET, HISTORY = 2_048, 512
#: The two control strings, one special token each, and the two line ends of a turn.
TURN_TOKENS = 4


def escape(text: Column) -> Column:
    """Double the bar of every ``<|``, so that no text contains a control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of all conversations: ``conv_id``, ``window``, ``text``, ``repeated`` and ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``tokens`` if
    the turns have been counted, role and control strings included; other columns are not
    read.  A turn without a count is taken to have as many tokens as bytes, which
    is the most a byte-level vocabulary makes of it; with counts, windows hold
    more.  A null role or text is empty; rows with equal turn numbers follow
    in order of role and text, repeated rows are all kept.  ``repeated`` counts
    the leading turns that an earlier window had as new.  ``loss`` lists start
    and length, in characters of ``text``, of each new assistant text.  No window
    exceeds the budget, except where the system turn and one other do so by
    themselves: these are kept whole and get no history.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    most_tokens = F.octet_length(F.concat(_escape_role(role), escape(text))).cast("long") + TURN_TOKENS
    counted = [F.col("tokens").cast("long")] if "tokens" in turns.columns else []
    placed = turns.select(
        "conv_id",
        F.row_number().over(order).alias("nth"),
        role.alias("role"),
        F.length(head).alias("head_chars"),
        F.length(escape(text)).alias("text_chars"),
        F.concat(head, escape(text), F.lit(END + "\n")).alias("shown"),
        F.coalesce(*counted, most_tokens).alias("tokens"),
        "turn",
        "text",
    )
    first_system = F.when((F.col("nth") == 1) & (F.col("role") == "system"), F.col("tokens"))
    summed = placed.select(
        "*",
        (F.sum("tokens").over(so_far) - F.col("tokens")).alias("before"),
        (F.sum(F.length("shown")).over(so_far) - F.length("shown")).alias("at"),
        F.coalesce(F.max(first_system).over(so_far), F.lit(0)).alias("system_tokens"),
    )
    # Turns within one block of the prefix sums share a window; one that crosses into the next stands alone.
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(1))
    blocks = F.struct(
        F.floor(F.col("before") / room), F.floor((F.col("before") + F.col("tokens") - 1) / room)
    )
    recent = Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history, 0)
    begin = F.when(F.col("tokens") > room, F.col("nth")).otherwise(F.min("nth").over(recent))
    marked = summed.select("*", blocks.alias("blocks"), begin.alias("begin"))
    marked = marked.withColumn("opens", ~F.col("blocks").eqNullSafe(F.lag("blocks").over(order)))
    turn = F.struct(
        "nth", "opens", "begin", "at", "head_chars", "text_chars", "shown", (F.col("role") == "assistant").alias("learned")
    )
    whole = marked.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), (F.max("system_tokens") > 0).alias("has_system")
    )
    return (
        whole.withColumn("opening", F.filter("turns", lambda t: t["opens"]))
        .select("conv_id", F.posexplode(F.transform("opening", _window)).alias("window", "made"))
        .select("conv_id", "window", "made.*")
    )


def _window(opening: Column, number: Column) -> Column:
    """Text, repeated turns and loss mask of the window that begins anew at ``opening``."""
    turns = F.col("turns")
    following = F.get(F.col("opening"), number + 1)["nth"]
    past = F.coalesce(following, F.size(turns) + 1)
    shown = F.slice(turns, opening["begin"], past - opening["begin"])
    kept_system = F.col("has_system") & (opening["begin"] > 1)
    system = F.when(kept_system, F.get(turns, F.lit(0))["shown"]).otherwise("")
    offset = F.length(system) - F.get(turns, opening["begin"] - 1)["at"]
    fresh = F.filter(F.slice(turns, opening["nth"], past - opening["nth"]), lambda t: t["learned"])
    return F.struct(
        F.concat(system, F.array_join(F.transform(shown, lambda t: t["shown"]), "")).alias("text"),
        (opening["nth"] - opening["begin"] + kept_system.cast("int")).alias("repeated"),
        F.transform(
            fresh,
            lambda t: F.struct(
                (offset + t["at"] + t["head_chars"]).cast("int").alias("start"), t["text_chars"].alias("length")
            ),
        ).alias("loss"),
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """The conversations back from their windows: ``conv_id``, ``turns``, ``learned`` and ``formatted_chars``.

    ``turns`` has role and text of each turn once, in order; ``learned`` is all
    text under the loss mask, unescaped.
    """
    parts = F.split(F.col("text"), r"<\|im_start\|>")
    new = F.slice(parts, F.col("repeated") + 2, F.size(parts))

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(1), F.length(part) - len(END) - 1)
        split = F.instr(body, "\n")
        return F.struct(
            _unescape_role(F.substring(body, F.lit(1), split - 1)).alias("role"),
            unescape(F.substring(body, split + 1, F.length(body))).alias("text"),
        )

    learned = F.transform(
        "loss", lambda m: unescape(F.substring(F.col("text"), m["start"] + 1, m["length"]))
    )
    read = windows.select(
        "conv_id",
        F.struct("window", F.transform(new, turn).alias("turns"), F.array_join(learned, "").alias("learned")).alias("w"),
        F.length("text").cast("long").alias("chars"),
    )
    ordered = F.array_sort(F.collect_list("w"))
    return read.groupBy("conv_id").agg(ordered.alias("w"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id",
        F.flatten(F.transform("w", lambda w: w["turns"])).alias("turns"),
        F.array_join(F.transform("w", lambda w: w["learned"]), "").alias("learned"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format all conversations, read them back and sum up each: turns, learned text and length."""
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(format_conversations(turns, budget, history)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
