"""Starting streaming queries and draining everything available."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process all input available now in as many micro-batches as the source
    allows, then stop. Re-running with the same checkpoint resumes where it stopped."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
