"""Running streaming queries to completion."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)


def progress_summary(query: StreamingQuery) -> dict:
    """Batches, input rows and throughput of a query's recent micro-batches."""
    progress = [p for p in query.recentProgress if p]
    rows = sum(int(p.get("numInputRows", 0)) for p in progress)
    seconds = sum(float(p.get("durationMs", {}).get("triggerExecution", 0)) for p in progress) / 1000.0
    return {"name": query.name, "batches": len(progress), "input_rows": rows,
            "rows_per_second": rows / seconds if seconds > 0 else None}


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; re-raise a failure.

    A later call with the same checkpoint continues after the last committed
    micro-batch, so input is neither lost nor read twice across runs.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    log.info("stream finished: %s", progress_summary(query))
    return query


def start_continuous(writer: DataStreamWriter, checkpoint: str, every: str = "1 minute",
                     name: str | None = None) -> StreamingQuery:
    """Start a long-running query that triggers a micro-batch every ``every``.

    The same jobs that tests drain with :func:`run_available` run this way in
    production; the checkpoint makes a restarted query continue where the last
    one committed.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(processingTime=every)
    if name:
        writer = writer.queryName(name)
    return writer.start()
