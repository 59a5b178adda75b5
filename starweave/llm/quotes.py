"""Conversations rebuilt from messages that quote each other.

Nothing but the text says what a message replies to: lines marked with ``>`` repeat passages of
earlier messages, one mark per level. Passages and their lines are hashed in a normal form, quoted
ones are joined to the messages that wrote them, and each message then follows the one it quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store

# In these patterns lines end at \n alone. A quote mark at the start of a line, or right after one:
_MARK = r"(?md)(?:^|\G)[ \t]*>"
# Lines that are not blank and have the same marks, one below the other:
_PASSAGE = r"(?md)^(>*+)(?=[^\S\n]*+\S)[^\n]*+(?:\n\1(?!>)(?=[^\S\n]*+\S)[^\n]*+)*+"
# "On Monday, A wrote:", in one line or two, above a quote one level deeper:
_INTRODUCTION = (r"(?md)^(>*+)(?:[^\S\n]*On\b[^\n]*+\n\1(?!>))?[^\n]*\b(?:wrote|writes|schrieb|a écrit|"
                 r"escribió|escreveu|ha scritto)[^\S\n]*:[^\S\n]*\n(?:\1[^\S\n]*\n)*+(?=\1>)")
_TELLING = 20  # letters of a line that can identify its message when the passage around it differs


def split_passages(text: Column) -> Column:
    """The passages of a text in order: runs of lines at one quote level, ended by blank lines and
    changes of level. Each line starts with one ``>`` per level. Lines that only introduce a quote
    are left out."""
    lines = F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), _MARK, ">")
    return F.regexp_extract_all(F.regexp_replace(lines, _INTRODUCTION, ""), F.lit(_PASSAGE), F.lit(0))


def _hashes(passages: Column) -> Column:
    """``(rank, hash)`` of passages and their lines. The hash ignores case, quote marks and white space,
    so re-wrapped quotes keep it. What a message wrote itself has rank 0; quotes rank by level, whole
    passages before lines."""
    plain = lambda x: F.lower(F.regexp_replace(x, r"(?md)^>+|\s+", ""))
    read = F.transform(passages, lambda p: F.struct(
        F.length(F.regexp_extract(p, "^>*", 0)).alias("level"), F.xxhash64(plain(p)).alias("whole"),
        F.transform(F.split(p, "\n"), plain).alias("lines")))
    ranked = lambda hashes, rank: F.transform(hashes, lambda h: F.struct(
        rank.cast("int").alias("rank"), h.alias("hash")))

    def parts(p: Column) -> Column:
        telling = F.filter(p["lines"], lambda line: (p["level"] == 0) | (F.length(line) >= _TELLING))
        whole = F.array(p["whole"])
        lines = F.array_except(F.transform(telling, lambda line: F.xxhash64(line)), whole)
        return F.concat(ranked(whole, 2 * p["level"]),
                        ranked(lines, F.when(p["level"] == 0, 0).otherwise(2 * p["level"] + 1)))

    return F.flatten(F.transform(read, parts))


def link_quotes(parts: DataFrame, common: int = 200_000) -> DataFrame:
    """``(id, sent, rank, hash, source)`` for every quote among the ``(id, sent, rank, hash)`` of messages.

    ``source`` (``sent``, ``id``) is the last message that wrote the same before the quote was sent,
    NULL if there is none. Quotes and originals are merged in order of time per hash. What stands in
    over ``common`` places, such as "thanks", has its time cut into spans of about that many: one
    window runs within each span, another over the last writer of every span.
    """
    low, high = F.min("sent").cast("double"), F.max("sent").cast("double")
    often = store(parts.groupBy("hash").agg(F.count("*").alias("n"), low.alias("low"), high.alias("high"))
                  .where(F.col("n") > common), "common-passages")
    width = F.greatest((F.col("high") - F.col("low")) / F.ceil(F.col("n") / common), F.lit(1.0))
    dealt = parts.join(often, "hash", "left").select(
        "id", "sent", "rank", "hash", F.floor((F.col("sent") - F.col("low")) / width).alias("span"))
    writer = F.when(F.col("rank") == 0, F.struct("sent", "id"))
    last = dealt.where("span IS NOT NULL").groupBy("hash", "span").agg(F.max(writer).alias("last"))
    carried = store(last.select("hash", "span", F.max("last").over(
        Window.partitionBy("hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried")), "carried-writers")
    # Originals sort after quotes of the same moment, so a message never quotes itself.
    near = F.max(writer).over(Window.partitionBy("hash", "span").orderBy(
        "sent", F.col("rank") == 0).rowsBetween(Window.unboundedPreceding, -1))
    return dealt.withColumn("near", near).where("rank > 0").join(carried, ["hash", "span"], "left").select(
        "id", "sent", "rank", "hash", F.coalesce("near", "carried").alias("source"))


def conversations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent",
                  text_col: str = "text") -> DataFrame:
    """``(conversation_id, depth, sent, id, reply_to, text)``, one row per message.

    A message replies to the source of its least deeply quoted passages; of several the latest
    counts. Where no message wrote such a passage as a whole, its lines are looked up, so a quote
    of part of a paragraph finds its source too. Without any source a message opens a conversation,
    which takes its id. ``depth`` counts replies from there, so ``(conversation_id, depth, sent,
    id)`` lists each message after the one it answers. ``text`` is the message without its quotes
    and the lines that introduce them, passages one blank line apart.

    ``id_col`` and ``sent_col`` are integers; rows in which either is NULL are left out, since they
    cannot be told apart or ordered. Of rows that repeat an id the one sent first counts, of those the
    smallest ``text``. NULL and empty texts are messages without words.
    """
    split = messages.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{sent_col}`").cast("bigint").alias("sent"),
        split_passages(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("passages"))
    own = F.array_join(F.filter("passages", lambda p: ~p.startswith(">")), "\n\n")
    read = split.where("id IS NOT NULL AND sent IS NOT NULL").select("id", F.struct(
        "sent", own.alias("text"), _hashes(F.col("passages")).alias("parts")).alias("m"))
    single = store(read.groupBy("id").agg(F.min("m").alias("m")).select("id", "m.*"), "messages")
    links = link_quotes(single.select("id", "sent", F.explode("parts").alias("part")).select(
        "id", "sent", "part.*")).where("source IS NOT NULL")
    parents = links.groupBy("id").agg(F.max(F.struct(
        -F.col("rank"), F.col("source.sent").alias("sent"), F.col("source.id").alias("id")))["id"].alias("reply_to"))
    placed = _roots(store(single.select("id").join(parents, "id", "left"), "replies"))
    return single.join(placed, "id").select(
        F.col("root").alias("conversation_id"), "depth", "sent", "id", "reply_to", "text")


def _roots(replies: DataFrame) -> DataFrame:
    """``(id, reply_to, root, depth)`` by pointer doubling: each round doubles how far a message sees.
    Messages that see the start of their conversation are set aside."""
    begin = replies.select("id", "reply_to", F.coalesce("reply_to", "id").alias("root"),
                           F.col("reply_to").isNotNull().cast("bigint").alias("depth"),
                           F.col("reply_to").isNotNull().alias("open"))
    done, climbing = [begin.where("NOT open")], begin.where("open")
    while not climbing.isEmpty():
        above = reduce(DataFrame.union, [*done, climbing]).select(
            F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
            F.col("open").alias("on"))
        step = store(climbing.join(above, "root").select(
            "id", "reply_to", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("on").alias("open")), "roots")
        done.append(step.where("NOT open"))
        climbing = step.where("open")
    return reduce(DataFrame.union, done).drop("open")
