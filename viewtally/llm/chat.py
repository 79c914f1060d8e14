"""Format conversations of typed content parts as one marked-up text each.

A turn's content is a list of parts.  Text parts are written out with ``&`` and
``<`` escaped, so no text can imitate a mark; image, audio and document parts
become ordered placeholders such as ``<image 2>``.  The formatted conversation comes
with its attachments in order (kind, number, reference, and the tokens that the
placeholder expands to) and a loss mask: the spans of what the assistant says.

Only DataFrame functions are used.  Turns are ordered by ``turn``, null first, then by
role and content, so ties and repeated rows have a defined order.  A null role or text
is empty, and a null conversation id is a conversation of its own.  A part of
unknown kind is refused.  A conversation is one row, as long as its turns together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Attachment kinds, and the tokens one unit (image tile, second of audio, page) expands to.
TOKENS = {"image": 256, "audio": 25, "document": 600}
OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
PART = "struct<kind:string,text:string,reference:string,units:int>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units")))


def visited(part: Column) -> Column:
    """What a part contributes: written text, or the mark of a placeholder still without its number."""
    placeholder = F.when(part["kind"].isin(*TOKENS), F.lit("")).otherwise(F.raise_error(F.concat(F.lit("unknown part: "), F.coalesce(part["kind"], F.lit("null")))).cast("string"))
    return F.when(part["kind"] == "text", escaped(part["text"])).otherwise(placeholder)


def formatted(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted``, ``attachments`` and ``loss`` from ``conv_id``, ``turn``, ``role`` and ``content``."""
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.col("content").cast(f"array<{PART}>").alias("content")).alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    parts = F.flatten(F.transform("turns", lambda t: F.coalesce(t["content"], F.array().cast(f"array<{PART}>"))))
    whole = whole.withColumn("media", F.filter(parts, lambda p: p["kind"] != "text"))

    # The number of a turn's first attachment is one more than the attachments of the turns before.
    def media_before(i: Column) -> Column:
        return F.aggregate(F.slice("turns", F.lit(1), i), F.lit(0), lambda n, t: n + F.size(F.filter(F.coalesce(t["content"], F.array().cast(f"array<{PART}>")), lambda p: p["kind"] != "text")))

    def written(turn: Column, i: Column) -> Column:
        def part(p: Column, k: Column) -> Column:
            inside = F.size(F.filter(F.slice(turn["content"], F.lit(1), k), lambda q: q["kind"] != "text"))
            number = (F.when(F.size("media") > 0, media_before(i)).otherwise(0) + inside + 1).cast("string")
            return F.when(p["kind"] == "text", visited(p)).otherwise(F.concat(visited(p), F.lit("<"), p["kind"], F.lit(" "), number, F.lit(">")))

        return F.coalesce(F.array_join(F.transform(turn["content"], part), ""), F.lit(""))

    pieces = F.transform("turns", lambda t, i: F.struct(
        F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(SAYS)).alias("head"), written(t, i).alias("body"), (t["role"] == "assistant").alias("learn")))
    whole = whole.select("conv_id", "media", F.explode(F.array(pieces)).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def walk(state: Column, p: Column) -> Column:
        start, length = state["at"] + F.char_length(p["head"]), F.char_length(p["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(CLOSE)).alias("at"), F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    tokens = F.create_map(*(F.lit(x) for pair in TOKENS.items() for x in pair))
    attachments = F.transform("media", lambda p, i: F.struct(
        p["kind"].alias("kind"), (i + 1).alias("number"), p["reference"].alias("reference"), (F.coalesce(p["units"], F.lit(1)) * tokens[p["kind"]]).alias("tokens")))
    return whole.select("conv_id", text.alias("formatted"), attachments.alias("attachments"), F.aggregate("pieces", begin, walk, lambda s: s["spans"]).alias("loss"))


def parsed_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) read back from a formatted conversation."""
    closed = F.split(text, CLOSE)
    return F.transform(F.slice(closed, F.lit(1), F.size(closed) - 1), lambda t: F.struct(
        unescaped(F.substring_index(F.substring(t, F.lit(len(OPEN) + 1), F.length(t)), SAYS, 1)).alias("role"),
        unescaped(F.substring_index(t, SAYS, -1)).alias("text")))


def learned_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, without escapes."""
    return F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"])))


def read_back(chats: DataFrame) -> DataFrame:
    """Counts and digests of what a formatted conversation says and of what is learned from it."""
    rows = chats.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"), F.array_join(learned_texts(F.col("formatted"), F.col("loss")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
