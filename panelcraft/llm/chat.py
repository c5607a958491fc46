"""Chat formatting that proves itself by reading its own output back.

A turn is written as ``### role: text`` and closed by ``</turn>`` on a line of its own. The
rendered conversation is parsed again; if the recovered turns differ from the source, its
marks inside texts are escaped with a backslash and it is rendered anew. Most texts
therefore stay as they are, and every formatted conversation can be read back exactly.

Turns are ordered by turn number, then role and text; repeated rows are turns of their own,
null turn numbers come first, null roles and texts count as empty. A conversation is one
row, so its length is bounded by what one text value can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
ROLE = r"[A-Za-z0-9._*+%-]*"
MARK = rf"### {ROLE}: |</turn>"
TURN = rf"(?s)(?<!\\)### ({ROLE}): (.*?)\n</turn>\n"
LEARNED_ROLE = "assistant"


# A match starts only where a run of backslashes does, so long runs are read once.


def escape(text: Column) -> Column:
    """One more backslash before every mark, after any backslashes already there."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+(?:{MARK}))", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+(?:{MARK}))", "$1")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescape(t).alias("text")))


def _render(turns: Column, text) -> Column:
    """Each turn as head, body and end."""
    return F.transform(
        turns, lambda t: F.struct(F.concat(F.lit("### "), F.url_encode(t["role"]), F.lit(": ")).alias("head"), text(t["text"]).alias("body"))
    )


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")


def _loss_spans(parts: Column) -> Column:
    """Where the texts of learned turns lie: start (from 0) and length in code points."""
    learned = f"### {LEARNED_ROLE}: "

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["head"])
        span = F.array(F.struct(start.alias("start"), F.length(p["body"]).alias("length")))
        return F.struct(
            (start + F.length(p["body"]) + F.lit(len(END))).alias("at"),
            F.when(p["head"] == learned, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"),
        )

    none = F.lit(None).cast("array<struct<start:int,length:int>>")
    begin = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))
    return F.aggregate(parts, begin, step, lambda acc: acc["spans"])


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``, the parts to learn from."""
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    source = F.struct(F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text"))
    turns = rows.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(source)).alias("turns"))
    turns = turns.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    plain = turns.withColumn("parts", _render(F.col("turns"), lambda t: t)).withColumn("formatted", _joined(F.col("parts")))
    same = parse(F.col("formatted")) == F.col("turns")
    tried = plain.withColumn("parts", F.when(same, F.col("parts")).otherwise(_render(F.col("turns"), escape)))
    return tried.select(conversation, _joined(F.col("parts")).alias("formatted"), _loss_spans(F.col("parts")).alias("loss_spans"))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Turns and learned text recovered from formatted conversations, as counts and digests."""
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + F.lit(1), s["length"]))), ""
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("turns", parse(F.col("formatted")))
        .withColumn("learned", learned)
        .select(
            conversation,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
