"""Chat conversations as training text with turn marks, attachments and a loss mask.

A message is a list of typed parts: text, or an image, audio or document by reference. Texts go into the
output with control strings escaped, every other part becomes a placeholder in its place, and its
reference is recorded with the number of tokens it expands to. Escaping is reversible, so the turns can
be read back from the output exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PARTS = "array<struct<type:string,text:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    r"""Make ``<|`` impossible in a text: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_code(role: Column) -> Column:
    """A role on one line without control strings: ``%``, ``<`` and line ends as percent codes."""
    for char, code in (("%", "%25"), ("<", "%3C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _role_name(code: Column) -> Column:
    for char, text in (("\n", "%0A"), ("<", "%3C"), ("%", "%25")):
        code = F.replace(code, F.lit(text), F.lit(char))
    return code


def text_part(text: Column) -> Column:
    """The parts of a message that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens"))).cast(PARTS)


def format_conversations(messages: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments and attachment_tokens.

    messages has conv_id, turn, role and parts (see PARTS); other columns are ignored. Messages are
    ordered by turn (null first), equal turns by role and content; repeated rows are kept. Null roles,
    texts and parts count as empty, and a part of null type as text. loss_spans holds offset and length,
    in characters of formatted, of the content of every turn whose role is in ``learn``. attachments lists
    type, ref and tokens in the order of the placeholders.
    """
    is_text = lambda p: F.coalesce(p["type"], F.lit("text")) == "text"
    parts = F.coalesce("parts", F.array().cast(PARTS))
    shown = F.transform(parts, lambda p: F.when(is_text(p), F.coalesce(p["text"], F.lit(""))).otherwise(F.concat(F.lit("\x00"), p["type"])))
    # Text parts are joined before escaping, so that no control string arises where two of them meet.
    joined = F.aggregate(
        F.arrays_zip(shown.alias("shown"), F.transform(parts, is_text).alias("plain")),
        F.struct(F.lit("").alias("done"), F.lit("").alias("open")),
        lambda a, p: F.when(p["plain"], F.struct(a["done"].alias("done"), F.concat(a["open"], p["shown"]).alias("open"))).otherwise(
            F.struct(F.concat(a["done"], escape(a["open"]), F.lit("<|"), _role_code(p["shown"].substr(F.lit(2), F.length(p["shown"]))), F.lit("|>")).alias("done"), F.lit("").alias("open"))
        ),
        lambda a: F.concat(a["done"], escape(a["open"])),
    )
    role = F.coalesce("role", F.lit(""))
    turns = messages.select("conv_id", "turn", role.alias("role"), joined.alias("content"), F.filter(parts, lambda p: ~is_text(p)).alias("media"))
    turns = turns.withColumn("head", F.concat(F.lit(START), _role_code(F.col("role")), F.lit("\n")))
    turns = turns.withColumn("piece", F.concat("head", "content", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("at", F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)))
    span = F.when(F.col("role").isin(*learn), F.struct((F.col("at") + F.length("head")).alias("offset"), F.length("content").cast("long").alias("length")))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "piece", span.alias("span"), "media"))).alias("turns"))
    media = F.flatten("turns.media")
    return ordered.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.transform(media, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate(media, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The role and text of each turn, read back from formatted text (placeholders stay as they are)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")
    bodies = F.transform(pieces, lambda p: p.substr(F.lit(len(START) + 1), F.length(p)))
    return F.transform(
        bodies,
        lambda b: F.struct(_role_name(F.substring_index(b, "\n", 1)).alias("role"), unescape(b.substr(F.instr(b, "\n") + F.lit(1), F.length(b))).alias("text")),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from it: digests of its turns and of the text to learn."""
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr(s["offset"].cast("int") + 1, s["length"].cast("int")))), "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
