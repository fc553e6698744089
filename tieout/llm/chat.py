"""Conversations with typed content parts as single training texts.

A message's content is a list of parts: text, or a reference to an image, an audio clip or a
document.  The parts are flattened in order.  Text is kept; every attachment leaves a
placeholder, its reference, and the number of tokens the placeholder expands to.

Turns are marked with control strings.  A control string inside a text gets a backslash
behind its ``<``, one more than it may have already, so that no text can open or close a
turn and every text can be had back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<type:string,text:string,ref:string,tokens:bigint>"
# Tokens an attachment expands to when its part does not say.
EXPANSION = {"image": 576, "audio": 750, "document": 1024}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at its line break, so breaks inside it are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_parts(text: Column) -> Column:
    """A plain text as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("tokens"))).cast(f"array<{PART}>")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _placeholder(kind: Column) -> Column:
    return F.when(kind.isin(*EXPANSION), F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise("<|attachment|>")


def _expansion(part: Column) -> Column:
    known = F.create_map(*[F.lit(x) for item in EXPANSION.items() for x in item])
    return F.coalesce(part["tokens"], F.element_at(known, part["type"]).cast("bigint"), F.lit(0).cast("bigint"))


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, parts``.

    ``formatted`` is the whole text.  ``turns`` has, in order, where each turn starts and ends
    in it and which characters of it are under the loss mask (null for roles that are not
    learned).  ``attachments`` lists turn, type, reference and expanded tokens in the order of
    the placeholders; ``expanded_tokens`` is their sum.

    Turns are ordered by ``turn``, null first, then by role and content.  Null roles, texts
    and parts count as empty, a part without a type as text, and an unknown type leaves
    ``<|attachment|>``.  Repeated rows are separate turns; other columns are ignored.
    """
    role, parts = F.coalesce("role", F.lit("")), F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)"))
    flat = F.array_join(F.transform(parts, lambda p: F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(_placeholder(p["type"]))), "")
    attached = F.transform(F.filter(parts, lambda p: ~_is_text(p)), lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _expansion(p).alias("tokens")))
    turns = messages.select("conv_id", "turn", role.alias("role"), flat.alias("body"), attached.alias("attached")).withColumn(
        "head", F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    )
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = turns.withColumns(
        {
            "end": F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "number": F.row_number().over(order),
        }
    ).withColumn("start", F.col("end") - F.char_length("piece"))
    learned = F.when(
        F.col("role") == learned_role,
        F.struct((F.col("start") + F.char_length("head")).alias("start"), (F.col("end") - len(END)).alias("end")),
    )
    rows = F.array_sort(F.collect_list(F.struct("number", "piece", F.struct("start", "end", learned.alias("loss")).alias("place"), "attached", "turn")))
    joined = placed.groupBy("conv_id").agg(rows.alias("rows"))
    attachments = F.flatten(F.transform("rows", lambda r: F.transform(r["attached"], lambda a: F.struct(r["turn"].alias("turn"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return joined.select(
        "conv_id",
        F.array_join(F.col("rows.piece"), "").alias("formatted"),
        F.col("rows.place").alias("turns"),
        attachments.alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]))


def read_back(formatted: DataFrame) -> DataFrame:
    """Roles and texts as ``formatted`` alone tells them, and the text under the loss mask.

    Adds ``messages``, a list of role and text (with placeholders) in order, and ``learned``,
    the unescaped text of all masked spans joined without anything between.
    """
    pieces = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.size("turns"))
    role = lambda piece: F.substring_index(piece, "\n", 1)
    body = lambda piece: F.substr(piece, F.char_length(role(piece)) + 2, F.char_length(piece) - F.char_length(role(piece)) - 1 - len(END))
    message = lambda piece: F.struct(_unescape_role(role(piece)).alias("role"), unescape(body(piece)).alias("text"))
    # A span is cut from its own turn, so that long conversations are not searched from their start each time.
    masked = lambda piece, place: F.when(
        place["loss"].isNotNull(),
        unescape(F.substr(piece, (place["loss"]["start"] - place["start"] - len(START) + 1).cast("int"), (place["loss"]["end"] - place["loss"]["start"]).cast("int"))),
    ).otherwise("")
    return formatted.withColumn("_pieces", pieces).withColumns(
        {"messages": F.transform("_pieces", message), "learned": F.array_join(F.zip_with("_pieces", "turns", masked), "")}
    ).drop("_pieces")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows and sum up what the result says.

    One row per conversation: number of turns, digest of roles and texts, length and digest
    of the learned text, and length of the formatted text, all read back from the output.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    spoken = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        "conv_id",
        F.size("messages").cast("bigint").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
