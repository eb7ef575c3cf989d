"""Chat formatting with Spark expressions only.

A conversation becomes one text. Each block of it is written as

    <|turn|>role<|text|>first message<|next|>second message<|end|>

where messages of adjacent turns of the same role share a block. Inside roles and messages
every ``<|`` gets a backslash (``<\\|``, and ``<\\|`` becomes ``<\\\\|``), so no message can
forge a mark and every message can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments, formatted.

    ``turns`` has conv_id, turn, role and text. ``formatted`` is the whole text. ``segments``
    cuts it into (text, loss) pieces in order; ``loss`` marks the messages of ``learn_from``,
    without any marks, on which a model is to be trained.

    Turns are ordered by number, then role and text, so ties and repeated rows have one
    result; every row counts. Null numbers come first. A null role or text counts as empty.
    Rows whose conversation is null form one conversation. Other columns are left out.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # A block starts wherever the role differs from that of the turn before.
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    role = lambda i: F.col("turns")[i]["role"]
    heads = F.filter(places, lambda i: F.when(i == 0, True).otherwise(role(i) != role(F.greatest(i - 1, F.lit(0)))))
    talks = talks.withColumn("heads", heads)
    following = F.concat(F.slice("heads", 2, F.size("heads")), F.array(F.size("turns")))
    blocks = F.zip_with("heads", following, lambda a, b: F.slice("turns", a + 1, b - a))
    talks = talks.select("conv_id", blocks.alias("blocks"))

    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    mark = lambda text: piece(text, F.lit(False))

    def pieces(block: Column) -> Column:
        who = block[0]["role"]
        head = mark(F.concat(F.lit(TURN), escape(who), F.lit(TEXT)))
        said = F.transform(
            block,
            lambda t, i: F.array(mark(F.when(i == 0, "").otherwise(NEXT)), piece(escape(t["text"]), who == learn_from)),
        )
        return F.concat(F.array(head), F.flatten(said), F.array(mark(F.lit(END))))

    segments = F.filter(F.flatten(F.transform("blocks", pieces)), lambda s: s["text"] != "")
    talks = talks.select("conv_id", segments.alias("segments"))
    return talks.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        role = unescape(F.regexp_replace(halves[0], r"^<\|turn\|>", ""))
        texts = F.split(halves[1], r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from ``format_conversations``' output, as counts and digests.

    Per conversation: n_turns, the SHA-256 of all its turns (role, line feed, text, line
    feed), the length and SHA-256 of the text that carries loss, and the formatted length.
    """
    turns = read_back(F.col("formatted"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.filter("segments", lambda s: s["loss"])
    learnt = F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), "")
    return (
        formatted.withColumn("turns", turns)
        .withColumn("learnt", learnt)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(told, 256).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
