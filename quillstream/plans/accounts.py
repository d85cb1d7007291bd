"""What is known of accounts: their company, their posts, how many are active, and who is heard most."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import times
from ..functions.text import lower_ascii
from ..operators.enrich import company_by_history, label_by_accounts
from ..session import fresh_location
from ..sources import tables
from ..sources.tables import ARRIVAL_ORDER
from .common import raw_messages
from .service import MENTION, hour_number
from .stores import complete_typed

log = logging.getLogger(__name__)

#: Base-2 logarithm of the hashes in an author summary: exact up to 8,192 authors, then 1.1 % standard error; up to 128 kB a day.
SUMMARY_SIZE = 13
SPANS = {"authors_1d": 1, "authors_7d": 7, "authors_28d": 28}
#: Part of the influence that is handed on over mentions, and the change in total at which it counts as settled.
HANDED_ON, SETTLED = 0.85, 1e-10


def company_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages with the company stored most often for their author."""
    accounts = company_by_history(tables.stored_messages(spark, tables_dir))
    labelled = label_by_accounts(raw_messages(spark, tables_dir), accounts)
    return labelled.withColumn("evidence", F.coalesce("evidence", F.lit(0)))


def post_context(stored: DataFrame, records: DataFrame) -> DataFrame:
    """For each stored message the post that its author had last sent or revised when it was stored.

    Both histories are merged by author and hour and read in order.  Where an
    hour brings no post before a message, the last one of an earlier hour
    holds; only one row per author and hour takes part in finding it, so a very
    busy author is never sorted in one task.
    """
    post = F.struct("tweet_id", F.col("text").alias("post_text"), F.col("broker_time").alias("post_arrival"))
    none = F.lit(None)
    posts = complete_typed(records).select(
        "author_id", F.col("broker_time").alias("at"), F.lit(0).alias("kind"), "feed_partition", "partition_offset",
        post.alias("post"), none.cast("long").alias("id"))
    messages = stored.select("author_id", F.col("processed_at").alias("at"), F.lit(1).alias("kind"), none.cast("int"),
                             none.cast("long"), none.cast(posts.schema["post"].dataType), "id")
    merged = posts.union(messages).withColumn("hour", hour_number(F.col("at")))
    order = ("at", "kind", "feed_partition", "partition_offset")
    upto = Window.partitionBy("author_id", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = merged.withColumn("post", F.last("post", ignorenulls=True).over(upto)).where("kind = 1")
    hours = merged.groupBy("author_id", "hour").agg(
        F.max_by("post", F.when(F.col("kind") == 0, F.struct(*order))).alias("latest"))
    before = Window.partitionBy("author_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("carried", F.last("latest", ignorenulls=True).over(before)).drop("latest").where("carried is not null")
    current = F.when(F.col("at").isNotNull(), F.coalesce("post", "carried"))
    return (seen.join(carried, ["author_id", "hour"], "left")
                .select("id", "author_id", F.col("at").alias("processed_at"), current.alias("post"))
                .select("id", "author_id", "processed_at", "post.*"))


def message_post_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored message beside its author's post of that time, without later revisions."""
    return post_context(tables.stored_messages(spark, tables_dir), tables.topic_records(spark, tables_dir))


def summarise_authors(messages: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct authors per UTC day, whose size does not grow with them."""
    day = times.utc_day(F.col("created_at")).cast("date").alias("day")
    return messages.groupBy(day).agg(F.theta_sketch_agg("author_id", SUMMARY_SIZE).alias("authors"))


def authors_by_span(summaries: DataFrame) -> DataFrame:
    """Distinct authors of each day and of the 7 and 28 days that end with it, from the daily summaries alone.

    The summaries keep each day's smallest hashes, so merging them in any order gives the same number.
    """
    days = summaries.select("day")
    reach = summaries.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(max(SPANS.values()) - 1))))
    counted = reach.select(F.date_add("day", "back").alias("day"), "back", "authors").join(days, "day").groupBy("day").agg(*[
        F.theta_sketch_estimate(F.theta_union_agg(F.when(F.col("back") < span, F.col("authors")), SUMMARY_SIZE)).alias(name)
        for name, span in SPANS.items()])
    return counted.select("day", *SPANS)


def active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active authors."""
    path = fresh_location(spark, "author_summaries")
    summarise_authors(tables.stored_messages(spark, tables_dir)).write.parquet(path)
    return authors_by_span(spark.read.parquet(path))


def mention_links(messages: DataFrame, account: Column | None = None) -> DataFrame:
    """``source, target, weight``: how many messages of each account mention which other one.

    ``account`` maps a folded name, given as column ``name``, to the account it belongs to.
    """
    account = F.col("name") if account is None else account
    mentions = messages.select(lower_ascii(F.col("author_id")).alias("name"), F.monotonically_increasing_id().alias("message"),
                               F.transform(F.regexp_extract_all("text", F.lit(MENTION), 1), F.lower).alias("mentions"))
    named = mentions.where(F.size("mentions") > 0).select(account.alias("source"), "message", F.explode("mentions").alias("name"))
    links = named.select("source", account.alias("target"), "message").where(F.col("source") != F.col("target")).distinct()
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def influence(links: DataFrame, rounds_at_once: int = 8, most_rounds: int = 200) -> DataFrame:
    """``account, influence, mentioned_by``: the share of attention that ends up with each account.

    An account hands most of its influence on to those it mentions, by weight,
    and the rest to everyone; one that mentions nobody hands all of it to
    everyone.  What everyone gets is the same for all, so the rounds count it
    as 1, and the sum is brought to 1 at the end.  Every few rounds the result
    is written to the shared folder, which keeps plans short and survives lost
    executors.  All joins are merges of sorted rows: accounts are never
    broadcast, which would pass them through the driver in every round.
    """
    spark, root = links.sparkSession, fresh_location(links.sparkSession, "influence")
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    links.join(total.hint("merge"), "source").select("source", "target", (F.col("weight") / F.col("total")).alias("part")).write.parquet(f"{root}/links")
    shares = spark.read.parquet(f"{root}/links")
    ends = shares.select(F.col("source").alias("account"), F.lit(1).alias("speaks"), F.lit(0).alias("heard")).union(
        shares.select("target", F.lit(0), F.lit(1)))
    ends.groupBy("account").agg(F.max("speaks").alias("speaks"), F.sum("heard").alias("mentioned_by")).write.parquet(f"{root}/accounts")
    accounts = spark.read.parquet(f"{root}/accounts")
    current = accounts.withColumn("influence", F.lit(1.0))
    for done in range(0, most_rounds, rounds_at_once):
        before = current
        for _ in range(rounds_at_once):
            received = (shares.join(current.select(F.col("account").alias("source"), "influence").hint("merge"), "source")
                              .groupBy(F.col("target").alias("account")).agg(F.sum(F.col("influence") * F.col("part")).alias("received")))
            current = accounts.join(received.hint("merge"), "account", "left").withColumn(
                "influence", 1 + HANDED_ON * F.coalesce("received", F.lit(0.0))).drop("received")
        current.write.parquet(f"{root}/round={done}")
        current = spark.read.parquet(f"{root}/round={done}")
        total, moved = current.join(before.select("account", F.col("influence").alias("before")).hint("merge"), "account").agg(
            F.sum("influence"), F.sum(F.abs(F.col("influence") - F.col("before")))).first()
        if not total or moved < SETTLED * total:
            break
    return current.select("account", (F.col("influence") / F.lit(total)).alias("influence"), "mentioned_by")


def erase(stored: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Write the stored table to ``path`` without the requested accounts' messages and mentions of them.

    ``requests`` holds column ``account``; ASCII case does not matter.  A
    mention becomes ``@deleted``, and the rest of the text stays as it is.
    Erasing the same accounts again changes nothing.
    """
    requests = requests.select(lower_ascii(F.col("account")).alias("account")).distinct()
    kept = stored.withColumn("account", lower_ascii(F.col("author_id"))).join(requests, "account", "left_anti").drop("account")
    named = kept.select("id", F.explode(F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(MENTION), 1), F.lower))).alias("account"))
    hits = named.join(requests, "account").groupBy("id").agg(F.array_join(F.sort_array(F.collect_set("account")), "|").alias("names"))
    # Names hold only letters, digits and underscores, so they can stand in a pattern as they are.
    pattern = F.concat(F.lit("(?<![A-Za-z0-9_])@(?i:"), "names", F.lit(")(?![A-Za-z0-9_])"))
    text = F.when(F.col("names").isNull(), F.col("text")).otherwise(F.regexp_replace("text", pattern, F.lit("@deleted")))
    length = F.when(F.col("cleaned") == F.col("text"), F.col("text_length")).otherwise(F.char_length("cleaned"))
    (kept.join(hits, "id", "left").withColumn("cleaned", text).withColumn("text_length", length.cast("int"))
         .withColumn("text", F.col("cleaned")).select(*stored.columns).write.parquet(path))
    cleaned = stored.sparkSession.read.schema(stored.schema).parquet(path)
    log.info("erasure: %s", erasure_counts(stored, cleaned).first().asDict())
    return cleaned


def erasure_counts(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row: how many messages an erasure removed and how many texts it changed."""
    after = cleaned.select("id", F.col("text").alias("cleaned"))
    return stored.join(after, "id", "left").agg(F.count_if(F.col("cleaned").isNull()).alias("removed"),
                                                F.count_if(F.col("cleaned") != F.col("text")).alias("changed"))
