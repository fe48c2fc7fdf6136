"""Structured Streaming sources of delivered samples.

The sample stream is a file stream over the delivery folder, read with the declared schema.
Files are taken oldest first, so micro-batches follow delivery order; `max_files_per_trigger`
bounds the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metric_rollup.schema import RAW_SCHEMA
from metric_rollup.session import use_utc


def sample_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered samples as a stream. `path` is a folder of Parquet files or a glob of files."""
    use_utc(spark)
    reader = spark.readStream.schema(RAW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def table_files(tables_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Glob of a table's delivery files: the table file and any later `<name><suffix>.<n>` files."""
    return f"{tables_dir.rstrip('/')}/{name}{suffix}*"


def start(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint.

    `processing_time`, such as '5 minutes', runs a micro-batch at that interval. Without it
    `available_now` drains what is there and stops, or else batches follow each other at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
