"""Conversations in reply order, rebuilt from what messages quote.

Quoted lines start with one ``>`` for each level.  The lines of every level are hashed in a
normal form and traced to the newest earlier message of the conversation that wrote them.
The writer of first-level lines is the message answered, those of deeper ones are its
ancestors: a message answers the nearest that is known, and among equals the one of which
it quotes most.  Messages that hang together are a thread.  In the result the quotes are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.session import materialize
from dataloom.sources.tables import read_table

#: turns that are looked through in one go for the writer of a quoted passage
BLOCK_TURNS = 256

# possessive, so that marks of any depth take no stack
_MARKS = r"^[ \t]*+((?:>[ \t]?+)*+)"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as ``level`` (0 for own words) and ``line`` without the marks."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"),
                       lambda x: F.struct(level(x).alias("level"), F.when(level(x) > 0, F.regexp_replace(x, _MARKS, ""))
                                          .otherwise(x).alias("line")))


def normal_form(line: Column) -> Column:
    """A line without differences that quoting makes: case and white space."""
    return F.trim(F.regexp_replace(F.lower(line), r"(?U)\s+", " "))


def own_words(lines: Column) -> Column:
    """The text without its quotes and without the blank lines around them."""
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def answered(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, reply_to`` for each message that quotes an earlier one of its conversation.

    ``messages`` has ``conv_id, turn, lines``.  A quoted line counts for the newest earlier
    message that wrote it, and so does the quoted text of a level as a whole, which outweighs
    its lines.  Deeper levels count only where no line of a lower one has a known writer.
    """
    own = F.col("level") == 0
    said = F.filter(F.transform(F.filter("lines", lambda x: x["level"] == F.col("level")), lambda x: normal_form(x["line"])),
                    lambda x: x != "")
    passages = (messages.where("conv_id is not null and turn is not null")
                .select("conv_id", "turn", "lines", F.explode(F.array_distinct(F.transform("lines", lambda x: x["level"]))).alias("level"))
                .select("conv_id", "turn", "level", said.alias("said"))
                .select("conv_id", "turn", "level", F.explode(F.when(F.size("said") > 1, F.concat("said", F.array(F.array_join("said", "\n"))))
                                                              .otherwise(F.col("said"))).alias("x"))
                .select("conv_id", "turn", F.xxhash64("x").alias("hash"), F.when(~own, F.col("level")).alias("level"),
                        F.when(own, 0).otherwise(F.length("x")).alias("size"), F.when(own, F.col("turn")).alias("source")))
    votes = (newest_before(passages).where("source is not null")
             .groupBy("conv_id", "turn", "level", "source").agg(F.sum("size").alias("size")))
    return votes.groupBy("conv_id", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "size", "source")).alias("reply_to"))


def newest_before(passages: DataFrame) -> DataFrame:
    """One row for each ``conv_id, hash, turn``; ``source`` becomes the largest one of earlier turns.

    Only rows with a ``size`` are returned.  Turns are looked through in blocks, and then the blocks, so that a passage which
    everybody writes makes neither pairs nor a large task.
    """
    block = ["conv_id", "hash", "block"]
    rows = materialize(passages.groupBy("conv_id", "hash", "turn").agg(
        F.min("level").alias("level"), F.sum("size").alias("size"), F.max("source").alias("source"))
                       .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS)), "passages")
    earlier = lambda keys, order: F.max("source").over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    blocks = (rows.groupBy(*block).agg(F.max("source").alias("source"))
              .select(*block, earlier(block[:2], "block").alias("before")).where("before is not null"))
    return (rows.withColumn("source", earlier(block, "turn")).where("size > 0").join(blocks, block, "left")
            .select("conv_id", "hash", "turn", "level", "size", F.coalesce("source", "before").alias("source")))


def reply_threads(conversations: DataFrame) -> DataFrame:
    """``conv_id, thread, turn, role, reply_to, text`` for each row of ``conversations``.

    ``thread`` is the turn that began the thread; sorted by ``conv_id, thread, turn`` each
    message comes after the one it answers.  A message without a known quote begins a
    thread unless it is a plain answer: without any quote it follows the turn before it.
    Rows without ``conv_id`` or ``turn`` stay, alone in a thread.  Repeated rows stay.
    """
    lines = F.col("lines")
    parsed = conversations.select("conv_id", "turn", "role", quoted_lines(F.col("text").cast("string")).alias("lines"))
    links = materialize(answered(parsed), "replies")
    quotes = F.exists(lines, lambda x: x["level"] > 0)
    known = (parsed.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn")
             .agg(F.max(quotes).alias("quotes")))
    before = known.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("turn").alias("before"))
    jumps = materialize(known.join(links, ["conv_id", "turn"], "left").join(before, ["conv_id", "turn"], "left")
                        .select("conv_id", "turn", F.coalesce("reply_to", F.when(~F.col("quotes"), F.col("before"))).alias("reply_to"))
                        .withColumn("thread", F.coalesce("reply_to", "turn")), "replies")
    done, left = jumps.where("thread = turn"), jumps.where("thread <> turn")
    while left.head(1):  # each round doubles the way towards the thread's first message, for those not there yet
        ahead = done.unionByName(left).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("ahead"))
        further = materialize(left.join(ahead, ["conv_id", "thread"])
                              .select("conv_id", "turn", "reply_to", F.col("ahead").alias("thread"),
                                      (F.col("ahead") == F.col("thread")).alias("there")), "replies")
        done, left = done.unionByName(further.where("there").drop("there")), further.where("not there").drop("there")
    return (parsed.join(done, ["conv_id", "turn"], "left")
            .select("conv_id", "thread", "turn", "role", "reply_to", own_words(lines).alias("text")))


def run_reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Threads of the whole table ``conversations``."""
    return reply_threads(read_table(spark, folder, "conversations"))
