"""Turn messages that quote each other into reply-ordered conversations without quotes.

A line's quote level is the number of ``>`` in front of it.  Neighbouring lines of
one level are a passage, which is cut into sentences, as mail programs wrap quotes
anew.  Sentences and single lines are hashed without regard to case, punctuation
and white space, and a quoted one is linked to the latest earlier message of its
conversation that wrote it.  A message replies to the source of its shallowest
quotes that have one; among several, to the one that most of these pieces come
from, then to the latest.

Messages that are linked form a thread, which starts with its first message.
Threads follow each other by that message, and a thread's messages by turn, so
that every reply stands after what it answers.

Quotes without a source are removed all the same, and so is the line above a quote
that says who wrote it.  Messages without a conversation form one of their own.  A NULL text stays NULL and
quotes nothing; an empty one, or one that only quotes, becomes the empty text.
Repeated rows are all kept.  A message without a turn replies to nothing and
comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

QUOTE_MARKS = r"^(?:[ \t]*>)+"
BETWEEN_SENTENCES = r"(?<=[.!?…])[\"'”»)]*\s+|\s*\n\s*"
#: "On Monday Bob wrote:" right above a quote, in four languages; a long one may start a line earlier, with the date.
ATTRIBUTION = (r"(?im)^(?:(?:On|Am|Le|El)\b[^\n]*[0-9][^\n]*[^.!?\s]\s*\n)?(?![ \t]*>)[^\n]*\b"
               r"(?:wrote|writes|a écrit|escribió|schrieb[^\n:]{0,80})[ \t]*:[ \t]*\r?\n(?=(?:[ \t]*\r?\n)?[ \t]*>)")


def _lines(text: Column) -> Column:
    """The lines of a text as (level, body), without quote marks."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.coalesce(F.regexp_count(F.regexp_substr(line, F.lit(QUOTE_MARKS)), F.lit(">")), F.lit(0)).alias("level"),
        F.regexp_replace(line, QUOTE_MARKS + " ?", "").alias("body")))


def own_text(text: Column) -> Column:
    """What a message says itself: its lines without a quote mark."""
    own = F.filter(_lines(F.regexp_replace(text, ATTRIBUTION, "")), lambda line: line["level"] == 0)
    return F.btrim(F.array_join(F.transform(own, lambda line: line["body"]), "\n"), F.lit(" \t\r\n"))


def _sentences(lines: Column) -> Column:
    """The sentences of all passages as (level, body); a blank line or another level ends a passage."""
    def passages(level: Column) -> Column:
        bodies = F.transform(lines, lambda line: F.when((line["level"] == level) & (F.btrim(line["body"]) != ""), line["body"]))
        return F.split(F.array_join(bodies, " ", "\n"), BETWEEN_SENTENCES)

    levels = F.array_distinct(F.transform(lines, lambda line: line["level"]))
    return F.flatten(F.transform(levels, lambda level: F.transform(
        passages(level), lambda sentence: F.struct(level.alias("level"), sentence.alias("body")))))


def quoted_sources(messages: DataFrame) -> DataFrame:
    """(conversation, turn, reply_to) for each message of (conversation, turn, text) that quotes an earlier one."""
    lines = messages.filter("turn IS NOT NULL").select("conversation", "turn", _lines(F.col("text")).alias("lines"))
    pieces = lines.select("conversation", "turn", F.explode(F.concat("lines", _sentences(F.col("lines")))).alias("piece")).select(
        "conversation", "turn", "piece.level", F.lower(F.regexp_replace("piece.body", r"[^\p{L}\p{N}]+", "")).alias("body"))
    passages = pieces.filter("body != ''").select("conversation", "turn", "level", F.xxhash64("body").alias("passage")).distinct()
    earlier = Window.partitionBy("conversation", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(earlier)
    found = passages.withColumn("source", source).filter("level > 0 AND source IS NOT NULL")
    counted = found.groupBy("conversation", "turn", "level", "source").agg(F.count("*").alias("pieces"))
    best = F.max(F.struct(-F.col("level"), "pieces", "source"))
    return counted.groupBy("conversation", "turn").agg(best.getField("source").alias("reply_to"))


def thread_starts(replies: DataFrame) -> DataFrame:
    """(conversation, turn, thread): the first message that each reply leads back to.

    Every round follows twice as many replies at once, so long threads take few.
    """
    threads = replies.withColumnRenamed("reply_to", "thread").checkpoint()
    while True:
        further = threads.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("start"))
        joined = threads.join(further, ["conversation", "thread"], "left").checkpoint()
        threads = joined.select("conversation", "turn", F.coalesce("start", "thread").alias("thread"))
        if joined.filter("start IS NOT NULL").isEmpty():
            return threads


def _places(messages: DataFrame) -> DataFrame:
    """(conversation, turn, thread, before): how many messages of the conversation come before those of a turn.

    Only keys are sorted, into ranges, so a long conversation takes several tasks and texts stay where they are.
    """
    turns = messages.groupBy("conversation", "thread", "turn").agg(F.count("*").alias("size"))
    ranges = turns.orderBy("conversation", "thread", "turn").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    ranges = ranges.withColumn("part", F.shiftright("at", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranges.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = (F.col("offset") + F.coalesce(F.col("inside"), F.lit(0))).alias("before")
    placed = ranges.withColumn("inside", F.sum("size").over(inside)).join(offsets, "part").select(
        "conversation", "turn", "thread", before)
    firsts = placed.groupBy("conversation").agg(F.min("before").alias("first"))
    return placed.join(firsts, "conversation").select("conversation", "turn", "thread", (F.col("before") - F.col("first")).alias("before"))


def unquoted_threads(messages: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                     text_column: str = "text") -> DataFrame:
    """The messages in ``row`` with ``place`` in their conversation, ``thread``, ``reply_to`` and ``own_text``.

    ``thread`` is the turn of the thread's first message.  The conversation is wrapped in a struct, as
    those that are NULL meet in joins as well.
    """
    named = messages.select(F.struct("*").alias("row"), F.struct(F.col(conversation_column).alias("id")).alias("conversation"),
                            F.col(turn_column).cast("long").alias("turn"), F.col(text_column).alias("text"))
    replies = quoted_sources(named.drop("row")).checkpoint()
    turns = named.select("conversation", "turn").join(thread_starts(replies), ["conversation", "turn"], "left")
    turns = _places(turns.withColumn("thread", F.coalesce("thread", "turn"))).join(replies, ["conversation", "turn"], "left")
    key = F.struct("conversation", "turn").alias("key")
    placed = named.select(key, "row", "text").join(turns.select(key, "thread", "reply_to", "before"), "key")
    place = F.col("before") + F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return placed.select("row", place.cast("int").alias("place"), "thread", "reply_to", own_text(F.col("text")).alias("own_text"))
