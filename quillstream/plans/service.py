"""Reports on customer service: who answers, what surges, what was lost or delayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import times
from ..functions.payload import decode_payload
from ..functions.text import lower_ascii, nonempty
from ..sources import tables
from ..sources.tables import ARRIVAL_ORDER
from .stores import complete_typed

MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
WORD = "[\\p{L}\\p{M}]{3,}"
_HOUR, _WEEK_HOURS = 3600, 7 * 24


def hour_number(ts: Column) -> Column:
    """Whole hours since the epoch, so that UTC hours need no session zone."""
    return F.floor(F.unix_seconds(ts) / _HOUR)


def _hour_start(number: Column) -> Column:
    return F.timestamp_seconds(number * _HOUR)


def response_report(stored: DataFrame) -> DataFrame:
    """Per mentioned account: messages received, answered, and the mean time to the reply.

    Messages between the same two accounts meet in one group, so an account
    that very many people write to is spread over its correspondents.  There
    the reply to a message is the earliest later one in the other direction.
    """
    sender = lower_ascii(F.col("author_id"))
    mentions = F.regexp_extract_all("text", F.lit(MENTION), 1)
    accounts = F.array_distinct(F.transform(mentions, F.lower))
    sent = (stored.select(sender.alias("sender"), F.explode(accounts).alias("account"), "priority",
                          F.unix_micros("created_at").alias("at"))
                  .where(F.col("sender") != F.col("account"))
                  .withColumn("low", F.least("sender", "account")).withColumn("high", F.greatest("sender", "account")))
    # Newest first, the rows before the current one's time are the later messages.
    later = Window.partitionBy("low", "high").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    from_low = F.min(F.when(F.col("sender") == F.col("low"), F.col("at"))).over(later)
    from_high = F.min(F.when(F.col("sender") == F.col("high"), F.col("at"))).over(later)
    reply = F.when(F.col("account") == F.col("low"), from_low).otherwise(from_high)
    per_sender = sent.withColumn("wait", reply - F.col("at")).groupBy("account", "sender").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("priority") == "HIGH").alias("high"),
        F.count("wait").alias("answered"), F.sum("wait").alias("waited"))
    return per_sender.groupBy("account").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("authors"),
        F.sum("high").alias("high_priority_count"), F.sum("answered").alias("answered"),
        (F.sum("waited") / F.nullif(F.sum("answered"), F.lit(0)) / F.lit(60_000_000.0)).alias("mean_reply_minutes"))


def account_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages each mentioned account received and answered, and how quickly."""
    return response_report(tables.stored_messages(spark, tables_dir))


def latency_by_hour(stored: DataFrame) -> DataFrame:
    """Exact median, 95th percentile and maximum of the storing delay per UTC hour.

    The delays of an hour are counted by whole seconds first.  Only the second
    that holds a percentile is then looked at by microsecond, so an hour with
    very many messages is never sorted in one task.
    """
    delay = F.unix_micros("processed_at") - F.unix_micros("created_at")
    rows = (stored.where(F.col("processed_at").isNotNull())
                  .select(hour_number(F.col("processed_at")).alias("hour"), delay.alias("delay"))
                  .withColumn("second", F.floor(F.col("delay") / 1_000_000)))
    seconds = rows.groupBy("hour", "second").agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("top"))
    whole = Window.partitionBy("hour")
    upto = F.sum("n").over(whole.orderBy("second"))
    counted = (seconds.withColumn("before", upto - F.col("n")).withColumn("messages", F.sum("n").over(whole))
                      .withColumn("longest", F.max("top").over(whole))
                      .withColumn("percent", F.explode(F.array(F.lit(50), F.lit(95))))
                      .withColumn("place", F.expr("(messages * percent + 99) div 100 - before")))
    wanted = counted.where(F.col("place").between(F.lit(1), F.col("n"))).drop("n", "top", "before")
    exact = rows.groupBy("hour", "second", "delay").agg(F.count(F.lit(1)).alias("n")).join(wanted, ["hour", "second"])
    reached = F.sum("n").over(Window.partitionBy("hour", "percent").orderBy("delay")) >= F.col("place")
    picked = exact.withColumn("reached", reached).where("reached")

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("percent") == percent, F.col("delay"))) / F.lit(1_000_000.0)

    return picked.groupBy("hour").agg(
        F.max("messages").alias("messages"), percentile(50).alias("median_seconds"), percentile(95).alias("p95_seconds"),
        (F.max("longest") / F.lit(1_000_000.0)).alias("max_seconds")).withColumn("hour", _hour_start(F.col("hour")))


def storage_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long messages took from being written to being stored, by hour."""
    return latency_by_hour(tables.stored_messages(spark, tables_dir))


def surges_by_hour(stored: DataFrame) -> DataFrame:
    """HIGH messages per company and hour against the same hour of the seven days before.

    A surge has at least five messages and lies more than three standard
    deviations of a Poisson count above the usual number; the test is done in
    whole numbers.  Hours without a full week of history before them are not judged.
    """
    start = stored.agg(F.min(hour_number(F.col("created_at")))).first()[0]
    hours = (stored.where(F.col("priority") == "HIGH")
                   .groupBy("company", hour_number(F.col("created_at")).alias("number"))
                   .agg(F.count(F.lit(1)).alias("high_messages")))
    week = (Window.partitionBy("company", F.pmod("number", F.lit(24))).orderBy("number")
                  .rangeBetween(-_WEEK_HOURS, -1))
    known = F.col("number") - _WEEK_HOURS >= F.lit(start)
    above = 7 * F.col("high_messages") - F.col("earlier")
    surge = (F.col("high_messages") >= 5) & (above > 0) & (above * above > 63 * F.col("earlier"))
    return hours.withColumn("earlier", F.coalesce(F.sum("high_messages").over(week), F.lit(0))).select(
        "company", _hour_start(F.col("number")).alias("hour"), "high_messages",
        F.when(known, F.col("earlier") / F.lit(7.0)).alias("usual"), F.when(known, surge).alias("surge"))


def urgent_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a company drew far more urgent messages than usual at that time of day."""
    return surges_by_hour(tables.stored_messages(spark, tables_dir))


def rising_words(stored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words per day whose share of HIGH messages grew most against the week before."""
    urgent = stored.where(F.col("priority") == "HIGH").select(
        times.utc_day(F.col("created_at")).cast("date").alias("day"), "text")
    start = urgent.agg(F.min("day")).first()[0]
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), 0), F.lower))
    counts = (urgent.select("day", F.explode(words).alias("word")).groupBy("day", "word")
                    .agg(F.count(F.lit(1)).alias("messages")))
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    rise = 7 * F.col("messages") - F.col("earlier_messages")
    risen = (counts.withColumn("earlier_messages", F.coalesce(F.sum("messages").over(week), F.lit(0)))
                   .where((F.datediff("day", F.lit(start)) >= 7) & (rise > 0)))
    best = Window.partitionBy("day").orderBy(rise.desc(), "word")
    return (risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
                 .select("day", "rank", "word", "messages", "earlier_messages"))


def rising_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers suddenly complain about, day by day."""
    return rising_words(tables.stored_messages(spark, tables_dir))


def lost_messages(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Readable messages of an enriched topic that the stored table does not hold.

    Redeliveries collapse before the join; the stored table's key is unique,
    so one join tells a taken key from a missing message.
    """
    written = F.col("created_at")
    instant = F.coalesce(times.parse_iso_time(written), times.parse_weekday_time(written))
    messages = (decode_payload(records, ("author_id", "created_at", "text"), keep=("broker_time",))
                .withColumn("created_at", instant)
                .where(nonempty(F.col("author_id")) & F.col("text").isNotNull() & F.col("created_at").isNotNull())
                .groupBy("author_id", "created_at", "text")
                .agg(F.count(F.lit(1)).alias("records"), F.min("broker_time").alias("first_arrival")))
    held = stored.select("author_id", "created_at", F.col("text").alias("held"))
    taken = F.col("held").isNotNull()
    return (messages.join(held, ["author_id", "created_at"], "left").where(~taken | (F.col("held") != F.col("text")))
                    .withColumn("reason", F.when(taken, "key_taken").otherwise("missing")).drop("held"))


def unstored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What rejected formats, failures or key clashes kept out of the stored table."""
    return lost_messages(tables.enriched_records(spark, tables_dir), tables.stored_messages(spark, tables_dir))


def revisions(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Every revision of each post, with the period in which it was current.

    ``posts`` hold the state before the first record; a record that changes
    nothing is no revision.
    """
    before = [F.lit(None).cast(records.schema[c].dataType).alias(c) for c in ARRIVAL_ORDER]
    states = posts.select(*tables.BY_ID_COLUMNS, *before).unionByName(
        complete_typed(records).select(*tables.BY_ID_COLUMNS, *ARRIVAL_ORDER))
    history = Window.partitionBy("tweet_id").orderBy(*ARRIVAL_ORDER)
    state = F.struct("author_id", "text", "created_at")
    changed = states.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(history))).where("changed")
    return changed.select(
        "tweet_id", F.row_number().over(history).cast("long").alias("revision"), "author_id", "text", "created_at",
        F.col("broker_time").alias("valid_from"), F.lead("broker_time").over(history).alias("valid_to"))


def post_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every post, where the table keyed by post keeps only its last state."""
    return revisions(tables.posts_by_id(spark, tables_dir), tables.topic_records(spark, tables_dir))
