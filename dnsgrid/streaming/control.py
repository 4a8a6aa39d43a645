"""Running and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _offsets_known(query: StreamingQuery) -> bool:
    """Whether every source reports its latest available offset (Kafka does,
    file sources do not)."""
    progress = query.lastProgress
    sources = (progress or {}).get("sources") or []
    return bool(sources) and all(src.get("latestOffset") not in (None, "None") for src in sources)


def caught_up(query: StreamingQuery) -> bool:
    """True when the last micro-batch read every source up to its latest offset."""
    progress = query.lastProgress
    if not progress or query.status.get("isTriggerActive") or not _offsets_known(query):
        return False
    return all(src.get("endOffset") == src.get("latestOffset") for src in progress["sources"])


def drain(query: StreamingQuery, timeout_s: float = 3600.0, poll_s: float = 0.1) -> StreamingQuery:
    """Stop a continuously triggered query once it has consumed what is available.

    When sources report their latest offsets, the last progress report tells
    as soon as a batch is committed; otherwise (file sources) the query waits
    for a trigger that finds no new data, at most one trigger interval.
    """
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline and query.isActive and not query.lastProgress:
        time.sleep(poll_s)
    while (time.monotonic() < deadline and query.isActive and _offsets_known(query)
           and not caught_up(query)):
        time.sleep(poll_s)
    if query.isActive and not caught_up(query):
        query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 600.0,
                       poll_s: float = 0.05) -> int:
    """Stop a running query once ``batches`` micro-batches have committed.

    Returns the number of batches with input that were reported before the
    stop.  The checkpoint keeps the committed offsets, so starting the same
    query again resumes after them.
    """
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            break
        time.sleep(poll_s)
    query.stop()
    return len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])
