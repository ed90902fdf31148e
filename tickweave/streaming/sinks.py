"""Replay-safe sinks and a bounded runner for streaming queries.

``foreachBatch`` may hand the same micro-batch to a sink again after a
failure. Batch sinks here overwrite one ``batch_id=N`` folder per batch, so a
replay rewrites the same files and changes nothing; readers merge the batch
folders on read (last write per key wins). Batch ids restart with a new
checkpoint, so a sink folder belongs to exactly one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch inside a sink."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Overwrite the folder of ``batch_id`` with ``df`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders of a sink as one table (empty when nothing was written)."""
    schema = spark.createDataFrame([], schema).schema
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except Exception as err:  # the sink folder does not exist until a batch lands
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(writer: DataStreamWriter, timeout_s: int | None = None) -> StreamingQuery:
    """Run a stream over everything available now, however long it takes; fail on error.

    With ``timeout_s`` the stream is stopped, as an error, after so many seconds.
    """
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream did not drain within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def run_processing_time(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Run a processing-time stream until all available input is processed, then stop."""
    query = writer.trigger(processingTime=interval).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
