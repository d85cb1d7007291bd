"""Watching message streams: what got lost between two topics, urgent messages without a reply, bursts of one author,
texts that are repeated most.

Each operator keeps only what may still matter.  How long that is follows from
the watermark of the broker time, so a topic that falls silent holds back its
last results until a heartbeat arrives: a record without a payload.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.payload import PARSED, RAW_FIELDS, parse_payload
from ..functions.text import lower_ascii, nonempty
from .delivery import append_once

#: Items that the summary of repeated texts tracks (counts are off by less than 0.01 % of all texts) and the share listed.
TRACKED, LISTED_SHARE = 100_000, 0.0005

#: Groups that authors are dealt over; the state of each is read and written as a whole.
GROUPS = 1_000

NO_RUNS = pd.DataFrame({"author_id": pd.Series(dtype=object), **{c: pd.Series(dtype="int64") for c in ("first", "last", "messages")}})
NO_TEXTS = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("run", "text")})


def timed_messages(topic: DataFrame, late: str) -> DataFrame:
    """Decoded raw messages with their broker time, under a watermark that heartbeats move too."""
    watched = parse_payload(topic.withWatermark("broker_time", late), RAW_FIELDS).where("decodable")
    return watched.select("record_id", "broker_time", *[F.col(f"{PARSED}.{f}").alias(f) for f in RAW_FIELDS])


def never_enriched(raw_topic: DataFrame, enriched_topic: DataFrame, within: str = "10 minutes", late: str = "1 minute") -> DataFrame:
    """Raw messages that did not reach the enriched topic in time, each once, as soon as that is certain.

    A message is known by author, time and text.  Those without an author or a
    text are never enriched and don't count.  ``late`` is how far records of a
    topic may arrive out of order.
    """
    sent = timed_messages(raw_topic, late).where(F.col("author_id").isNotNull() & nonempty(F.col("text")))
    arrived = timed_messages(enriched_topic, late).select(F.col("broker_time").alias("arrived"), *[F.col(f).alias(f"their_{f}") for f in RAW_FIELDS])
    same = [F.col(f).eqNullSafe(F.col(f"their_{f}")) for f in RAW_FIELDS]
    in_time = (F.col("arrived") >= F.col("broker_time")) & (F.col("arrived") <= F.col("broker_time") + F.expr(f"INTERVAL {within}"))
    joined = sent.join(arrived, [*same, in_time], "left_outer")
    return joined.where(F.col("arrived").isNull()).select("record_id", *RAW_FIELDS, "broker_time")


def bursts(topic: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30), least: int = 3, late: str = "1 minute") -> DataFrame:
    """Runs of at least ``least`` records of one author in which none comes more than ``pause`` after the one before.

    An open run keeps its counts and 8 bytes for each distinct text.  Authors
    are dealt over ``GROUPS`` groups, and all runs of a group are brought up to
    date together, so neither many authors nor an endless run slow it down.
    """
    gap = pause // dt.timedelta(microseconds=1)

    def follow(_, batches, state):
        now = state.getCurrentWatermarkMs() * 1000
        runs, texts = map(_unpacked, state.get) if state.exists else (NO_RUNS, NO_TEXTS)
        if not state.hasTimedOut:
            new = pd.concat(batches, ignore_index=True)
            new = new[new["micros"] + gap >= now]       # a run that these belong to has been reported
            runs, texts = _joined_runs(runs, texts, new, gap)
        closed = runs["last"] + gap < now
        found = runs[closed & (runs["messages"] >= least)]
        if len(found):
            distinct = texts["run"].value_counts().reindex(found.index, fill_value=0)
            yield found.assign(texts=distinct)[["author_id", "first", "last", "messages", "texts"]]
        is_open, place = ~closed.to_numpy(bool), texts["run"].to_numpy()
        texts = pd.DataFrame({"run": np.cumsum(is_open)[place] - 1, "text": texts["text"]})[is_open[place]]
        runs = runs[is_open]
        if not len(runs):
            state.remove()
            return
        state.update((_packed(runs), _packed(texts)))
        state.setTimeoutTimestamp(max(int(runs["last"].min() + gap) // 1000 + 1, now // 1000 + 1))

    messages = timed_messages(topic, late).where(F.col("author_id").isNotNull()).select(
        _group("author_id"), "broker_time", "author_id", F.unix_micros("broker_time").alias("micros"), F.col("text").isNotNull().alias("has_text"),
        F.xxhash64("text").alias("text"))
    found = messages.groupBy("group").applyInPandasWithState(
        follow, "author_id string, first long, last long, messages long, texts long", "runs binary, texts binary",
        "append", "EventTimeTimeout")
    return found.select("author_id", F.timestamp_micros("first").alias("burst_start"), F.timestamp_micros("last").alias("burst_end"),
                        "messages", "texts")


def _joined_runs(runs: pd.DataFrame, texts: pd.DataFrame, new: pd.DataFrame, gap: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Open runs and their distinct texts after ``new`` records, which may extend runs, join them or begin others."""
    single = pd.DataFrame({"author_id": new["author_id"], "first": new["micros"], "last": new["micros"], "messages": 1})
    parts = pd.concat([runs, single], ignore_index=True)
    author = pd.factorize(parts["author_id"])[0]
    order = np.lexsort((parts["first"], author))
    parts, author = parts.iloc[order], author[order]
    reached = parts["last"].groupby(author).cummax().to_numpy()
    begins = np.append(True, (author[1:] != author[:-1]) | (parts["first"].to_numpy()[1:] > reached[:-1] + gap))[:len(parts)]
    run = np.empty(len(parts), np.int64)
    run[order] = np.cumsum(begins) - 1
    by_run = parts.groupby(np.cumsum(begins) - 1)
    joined = by_run.agg({"author_id": "first", "first": "min", "last": "max", "messages": "sum"})
    old, with_text = run[:len(runs)][texts["run"].to_numpy()], new["has_text"].to_numpy(bool)
    said = pd.DataFrame({"run": np.append(old, run[len(runs):][with_text]),
                         "text": np.append(texts["text"].to_numpy(), new["text"].to_numpy()[with_text])})
    return joined, said.drop_duplicates(ignore_index=True)


def unanswered(messages: DataFrame, within: dt.timedelta = dt.timedelta(hours=24), late: str = "1 minute") -> DataFrame:
    """Urgent customer messages that got no reply ``within`` a time, each once, as soon as that time is over.

    ``messages`` holds ``id, author_id, created_at, priority, is_reply``; a
    reply names the customer it answers as its author, and answers all that
    customer's messages within its reach.  ``follow_ups`` counts what else the
    customer wrote while waiting.  Of each customer, messages are kept for as
    long as an urgent one is open.  Customers are dealt over ``GROUPS`` groups,
    and those of a group are looked at together.
    """
    wait = within // dt.timedelta(microseconds=1)

    def follow(_, batches, state):
        known = [_unpacked(*state.get)] if state.exists else []
        held = pd.concat([*known, *(() if state.hasTimedOut else batches)], ignore_index=True)[["id", "author_id", "micros", "reply", "urgent"]]
        author, micros, reply, urgent = pd.factorize(held["author_id"], use_na_sentinel=False)[0], *(
            held[name].to_numpy() for name in ("micros", "reply", "urgent"))
        asked = np.flatnonzero(urgent)
        replies = _between(author[reply], micros[reply], author[asked], micros[asked], wait)
        asked = asked[replies == 0]

        now = state.getCurrentWatermarkMs() * 1000      # everything up to here has arrived
        due = asked[micros[asked] + wait <= now]
        if len(due):
            yield held.iloc[due][["id", "author_id", "micros"]].assign(
                follow_ups=_between(author[~reply], micros[~reply], author[due], micros[due], wait))
        still_open = np.zeros(len(held), bool)
        still_open[asked] = micros[asked] + wait > now
        # Of the other messages, those after an author's first open one may count as follow-ups.
        since = np.full(author.max(initial=-1) + 1, now)
        np.minimum.at(since, author[still_open], micros[still_open])
        keep = still_open | (micros > np.where(reply, now, since[author]))
        if not keep.any():
            state.remove()
            return
        state.update((_packed(held.assign(urgent=still_open)[keep]),))
        wake = micros[still_open].min() + wait if still_open.any() else micros[keep].max()
        state.setTimeoutTimestamp(max(int(-(-wake // 1000)) - 1, now // 1000 + 1))      # wakes when the watermark has passed it

    reply = F.coalesce("is_reply", F.lit(False))
    watched = messages.withWatermark("created_at", late).select(
        _group("author_id"), "id", "author_id", "created_at", F.unix_micros("created_at").alias("micros"), reply.alias("reply"),
        (~reply & F.col("priority").eqNullSafe("HIGH")).alias("urgent"))
    found = watched.groupBy("group").applyInPandasWithState(
        follow, "id long, author_id string, micros long, follow_ups long", "messages binary", "append", "EventTimeTimeout")
    return found.select("id", "author_id", F.timestamp_micros("micros").alias("created_at"),
                        F.timestamp_micros(F.col("micros") + wait).alias("due"), "follow_ups")


def _between(author: np.ndarray, times: np.ndarray, asking: np.ndarray, starts: np.ndarray, wait: int) -> np.ndarray:
    """For each author and start that asks, how many of the author's times come after it and at most ``wait`` later."""
    who, when = np.concatenate([author, asking, asking]), np.concatenate([times, starts, starts + wait])
    counted = np.arange(len(who)) < len(author)
    order = np.lexsort((~counted, when, who))       # a time counts for those who ask at that time
    seen = np.empty(len(who), np.int64)
    seen[order] = np.cumsum(counted[order])
    return seen[len(author) + len(asking):] - seen[len(author):len(author) + len(asking)]


def _group(author: str) -> Column:
    return F.pmod(F.xxhash64(author), F.lit(GROUPS)).alias("group")


def _packed(rows: pd.DataFrame) -> bytes:
    """Rows as bytes that can be kept in a state."""
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(kept: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(kept).read_all().to_pandas()


def wording(text: Column) -> Column:
    """A text's words alone: no mentions, digits or signs, single spaces, A-Z in lower case."""
    without_mentions = F.regexp_replace(text, "@[A-Za-z0-9_]*", "")
    return lower_ascii(F.array_join(F.regexp_extract_all(without_mentions, F.lit("[\\p{L}\\p{M}]+"), F.lit(0)), " "))


def update_repeated(path: str, batch: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's complaints to the summary of repeated wordings under ``path``.

    The summary has a fixed size.  It is written anew with every batch, next to the one before.
    """
    complaints = parse_payload(batch, RAW_FIELDS).select(F.col(f"{PARSED}.text").alias("text")).where(
        labels.priority_keyword(F.col("text")) == "HIGH").select(wording(F.col("text")).alias("wording"))
    summary = complaints.agg(F.expr(f"approx_top_k_accumulate(wording, {TRACKED})").alias("summary"), F.count(F.lit(1)).alias("complaints"))
    if batch_id:
        summary = summary.unionByName(batch.sparkSession.read.parquet(f"{path}/batch={batch_id - 1}")).agg(
            F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"), F.sum("complaints").alias("complaints"))
    append_once(summary, path, batch_id)


def most_repeated(summary: DataFrame) -> DataFrame:
    """``wording, messages, complaints`` of every wording that makes up ``LISTED_SHARE`` of all complaints."""
    top = F.explode(F.expr(f"approx_top_k_estimate(summary, {int(2 / LISTED_SHARE)})")).alias("top")
    return summary.where("complaints > 0").select("complaints", top).select(
        F.col("top.item").alias("wording"), F.col("top.count").alias("messages"), "complaints").where(
        F.col("messages") >= LISTED_SHARE * F.col("complaints"))


def repeated_writer(topic: DataFrame, path: str):
    """A stream writer that keeps the summary under ``path`` current."""
    return topic.writeStream.foreachBatch(partial(update_repeated, path))
