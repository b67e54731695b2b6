"""Conversations from messages that quote each other.

Mail and forum replies mark quoted lines with one ``>`` for each level. At every level each paragraph and line is a passage,
and so is all that stands from that level on, quotes in quotes included. Passages are normalised and hashed, and each quoted
one is joined to the latest earlier message that has it as its own. The message that more of the quoted text leads to is the
one replied to; deeper levels count only where the levels above them lead nowhere, as when the message between is missing.

Following these links up gives each message its conversation and its place in the order of replies. All of it is DataFrame
code, and neither a conversation nor the messages with a common passage are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscale.session import cut_lineage, work_path

_MARKS = r"^((?:[ \t]*>)*)[ \t]?"
#: A line that only introduces the quote below it.
_INTRODUCTION = r"(?i)^[ \t]*(?:on\b.*\bwrote|am\b.*\bschrieb.*|le\b.*a écrit|el\b.*escribió)[ \t]*:[ \t]*$"
#: Messages in a range of numbers, within which those with a common passage are put in order.
_PER_RANGE = 20_000
_MOST_RANGES = 2000


def quote_levels(text: Column) -> Column:
    """An array of struct(level, line): the depth of each line's quote marks and the line without them.

    Lines that introduce a quote are left out. Empty for null.
    """
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    parsed = F.transform(lines, lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), r"[^>]", "")).alias("level"),
        F.regexp_replace(x, _MARKS, "").alias("line")))
    return F.filter(parsed, lambda x: ~x["line"].rlike(_INTRODUCTION))


def normal(text: Column) -> Column:
    """Equal for lines that differ in case and white space only."""
    return F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))


def passages(levels: Column) -> Column:
    """An array of struct(level, hash, size): each level's different paragraphs and lines, and all text from that level on."""
    plain = F.transform(levels, lambda x: F.struct(x["level"].alias("level"), normal(x["line"]).alias("line")))

    def of_level(lines: Column, level: Column) -> Column:
        own = F.transform(lines, lambda x: F.when(x["level"] == level, x["line"]).otherwise(""))  # a line of another level ends a paragraph
        paragraphs = F.transform(F.split(F.array_join(own, "\n"), "\n\n"), lambda t: F.trim(F.translate(t, "\n", " ")))
        below = F.filter(lines, lambda x: (x["level"] >= level) & (x["line"] != ""))
        rest = F.array_join(F.transform(below, lambda x: F.concat(F.repeat(F.lit(">"), x["level"] - level), x["line"])), " ")
        texts = F.concat(F.filter(F.array_distinct(F.concat(paragraphs, own)), lambda t: t != ""), F.array(F.concat(F.lit("\n"), rest)))
        return F.transform(texts, lambda t: F.struct(level.alias("level"), F.unhex(F.md5(t)).alias("hash"), F.length(t).cast("long").alias("size")))

    def of_all(lines: Column) -> Column:
        filled = F.filter(lines, lambda x: x["line"] != "")
        return F.flatten(F.transform(F.array_distinct(F.transform(filled, lambda x: x["level"])), lambda k: of_level(lines, k)))

    return F.transform(F.array(plain), of_all)[0]  # so that the lines are computed once


def _latest_owner(found: DataFrame) -> DataFrame:
    """Add to each quoted passage (level > 0) ``owner``, the latest earlier message with that passage at level 0.

    Numbers are cut into ranges. The last owner in earlier ranges comes from a small table, so that messages with a very
    common passage are put in order range by range.
    """
    n = found.select("id").distinct().count()
    steps = min(_MOST_RANGES, n // _PER_RANGE + 1)
    marks = sorted(set(found.agg(F.percentile_approx("id", [i / steps for i in range(1, steps)] or [0.5], 10_000)).first()[0] or []))
    found = found.withColumn("range", F.size(F.filter(F.lit(marks).cast("array<long>"), lambda m: m <= F.col("id"))))
    own = F.when(F.col("level") == 0, F.col("id"))
    earlier = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.where("level = 0").groupBy("hash", "range").agg(F.max("id").alias("last"))
               .unionByName(found.where("level > 0").select("hash", "range").distinct().withColumn("last", F.lit(None).cast("long")))
               .groupBy("hash", "range").agg(F.max("last").alias("last")).select("hash", "range", F.max("last").over(earlier).alias("carried")))
    inside = Window.partitionBy("hash", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    near = found.withColumn("near", F.max(own).over(inside)).where("level > 0")
    return near.join(carried, ["hash", "range"]).withColumn("owner", F.coalesce("near", "carried"))


def link_quotes(messages: DataFrame, key: str, text: str = "text") -> DataFrame:
    """For each message: id, parent (null if it quotes nothing known) and text without quotes.

    ``key`` is a whole number that grows with time. A parent is always earlier, so that no message answers itself. Rows
    without a key stay and have no parent; a null text counts as an empty one; repeated rows stay and share their parent.
    The parsed messages are written first, as several joins read them.
    """
    spark, path = messages.sparkSession, work_path(messages.sparkSession, "parsed_messages")
    levels = messages.select(F.col(key).cast("long").alias("id"), quote_levels(F.col(text)).alias("levels"))
    own = F.array_join(F.transform(F.filter("levels", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    levels.select("id", F.regexp_replace(own, r"^\s+|\s+$", "").alias("text"), passages(F.col("levels")).alias("passages")).write.parquet(path)
    parsed = spark.read.parquet(path)
    found = parsed.where("id is not null").select("id", F.inline("passages")).distinct()
    votes = _latest_owner(found).where("owner is not null").groupBy("id", "level", "owner").agg(F.sum("size").alias("size"))
    best = votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "size", "owner")).alias("best"))
    return parsed.select("id", "text").join(best.select("id", F.col("best.owner").alias("parent")), "id", "left").select("id", "parent", "text")


def conversations(links: DataFrame) -> DataFrame:
    """Add ``thread``, the first message above each message, and ``depth``, the number of replies in between.

    Each round doubles the distance that a link spans, so a chain of a million replies takes twenty rounds. Messages whose
    first message is found take no part in later rounds.
    """
    open_ = cut_lineage(links.where("id is not null and parent is not null").select("id", F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth")).distinct())
    done = open_.limit(0)
    while not open_.isEmpty():
        above = done.withColumn("last", F.lit(True)).union(open_.withColumn("last", F.lit(False))).toDF("up", "next", "more", "last")
        longer = cut_lineage(open_.join(above, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("last")))
        done, open_ = done.union(longer.where("last").drop("last")), longer.where("not last").drop("last")
    found = done.select("id", F.col("up").alias("thread"), "depth")
    return links.join(found, "id", "left").select(*links.columns, F.coalesce("thread", "id").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
