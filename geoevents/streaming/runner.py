"""Running streaming queries to completion and reading their results."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_s)
        if not finished:
            query.stop()
            raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
