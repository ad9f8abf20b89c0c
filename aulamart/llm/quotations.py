"""Linking of quoted passages to the messages they come from, in DataFrame operations alone.

A line that begins with '>' is quoted; the number of these marks is its level. Lines of one
level in a row form a passage. A passage of level 1 was written by the message that is
answered, one of level 2 by the message which that one answered, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulamart.session import scratch_path

MARKS = r"^(?:[ \t]*>)+"


def _normal(text: Column) -> Column:
    """Lower case, with each run of white space as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def split_quotes(messages: DataFrame) -> DataFrame:
    """Add own_text (the lines that are not quoted), own_lines (their hashes) and passages.

    A passage has its level, its place in the message, and the hashes of its lines. Lines are
    hashed in lower case with single spaces; lines without text are left out.
    """
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: F.struct(
            F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("line"),
        ),
    )
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"])
    hashed = F.transform(F.col("lines"), lambda x: F.struct(x["level"].alias("level"), _normal(x["line"]).alias("line")))
    full = F.transform(
        F.filter(hashed, lambda x: x["line"] != ""),
        lambda x: F.struct(x["level"].alias("level"), F.xxhash64(x["line"]).alias("hash")),
    )
    split = messages.withColumn("lines", lines).withColumn("parts", full)
    split = split.withColumn("own_text", F.trim(F.array_join(own, "\n"), F.lit(" \t\r\n")))
    level = lambda i: F.coalesce(F.get("parts", i)["level"], F.lit(-1))
    starts = F.filter(F.sequence(F.lit(0), F.size("parts")), lambda i: level(i) != level(i - 1))
    split = split.withColumn("starts", starts)
    passages = F.transform(
        F.col("starts"),
        lambda start, k: F.struct(
            level(start).alias("level"),
            k.alias("place"),
            F.transform(
                F.slice("parts", start + 1, F.coalesce(F.get("starts", k + 1), F.size("parts")) - start), lambda x: x["hash"]
            ).alias("lines"),
        ),
    )
    own_lines = F.array_distinct(F.transform(F.filter("parts", lambda x: x["level"] == 0), lambda x: x["hash"]))
    split = split.withColumns({"passages": F.filter(passages, lambda x: x["level"] > 0), "own_lines": own_lines})
    return split.drop("lines", "parts", "starts")


def link_passages(split: DataFrame) -> DataFrame:
    """Where each quoted passage comes from: conv_id, turn, level, place, source_turn, lines_found.

    A line comes from the latest earlier message of the conversation that wrote it; a passage
    from the message that wrote most of its lines, the latest of several. Passages of which no
    line is found are left out.
    """
    quoted = split.select("conv_id", "turn", F.explode("passages").alias("passage")).select("conv_id", "turn", "passage.*")
    quoted = quoted.select("conv_id", "turn", "level", "place", F.explode("lines").alias("line"))
    wanted = quoted.select("conv_id", "line", "turn").distinct()
    written = split.select("conv_id", F.explode("own_lines").alias("line"), "turn").distinct()
    written = written.join(wanted.select("conv_id", "line").distinct(), ["conv_id", "line"])
    both = written.withColumn("source", F.col("turn")).unionByName(wanted.withColumn("source", F.lit(None).cast("long")))
    both = both.groupBy("conv_id", "line", "turn").agg(F.max("source").alias("source"), F.count_if(F.col("source").isNull()).alias("quotes"))
    earlier = Window.partitionBy("conv_id", "line").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("source_turn", F.last("source", ignorenulls=True).over(earlier)).where("quotes > 0 AND source_turn IS NOT NULL")
    lines = quoted.join(found.select("conv_id", "line", "turn", "source_turn"), ["conv_id", "line", "turn"])
    votes = lines.groupBy("conv_id", "turn", "level", "place", "source_turn").agg(F.count("*").alias("lines_found"))
    best = F.max(F.struct("lines_found", "source_turn")).alias("best")
    return votes.groupBy("conv_id", "turn", "level", "place").agg(best).select("conv_id", "turn", "level", "place", "best.*")


def _roots(replies: DataFrame, folder: str) -> DataFrame:
    """The first message of each reply chain: conv_id, turn, root. Each step looks back twice as far."""
    spark = replies.sparkSession
    replies.select("conv_id", "turn", F.col("reply_to").alias("root")).write.parquet(f"{folder}/0")
    for step in range(64):
        now = spark.read.parquet(f"{folder}/{step}")
        back = now.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("further"))
        after = now.join(back, ["conv_id", "root"], "left")
        after = after.select("conv_id", "turn", F.coalesce("further", "root").alias("root"), "further")
        if after.where("further IS NOT NULL").isEmpty():
            return now
        after.drop("further").write.parquet(f"{folder}/{step + 1}")
    raise RuntimeError("reply chains did not end in 64 steps")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order and without quotes, one row per message.

    ``messages`` has conv_id, turn, role and text. Returns conv_id, thread (the turn that began
    the message's chain of replies), turn, role, text (without quoted lines), reply_to (the turn
    that it quotes at level 1, else null), n_passages and n_linked (its quoted passages, and those
    whose source was found). Sorted by conv_id, thread and turn, a reply comes after what it
    answers. Quotes that match no earlier message are taken out all the same. A null text is
    empty. Messages without a conv_id or turn link with nothing; rows that repeat both are linked
    alike.
    """
    spark = messages.sparkSession
    folder = scratch_path(spark, "quotations")
    split_quotes(messages.select("conv_id", "turn", "role", "text")).drop("text").write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    link_passages(split).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    answered = F.max(F.when(F.col("level") == 1, F.struct("lines_found", "source_turn")))["source_turn"]
    replies = links.groupBy("conv_id", "turn").agg(answered.alias("reply_to"), F.count("*").alias("n_linked"))
    roots = _roots(replies.where("reply_to IS NOT NULL"), f"{folder}/roots")
    joined = split.join(replies.join(roots, ["conv_id", "turn"], "left"), ["conv_id", "turn"], "left")
    return joined.select(
        "conv_id",
        F.coalesce("root", "turn").alias("thread"),
        "turn",
        "role",
        F.col("own_text").alias("text"),
        "reply_to",
        F.size("passages").alias("n_passages"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
    )
