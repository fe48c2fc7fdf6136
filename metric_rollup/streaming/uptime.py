"""Up-times of every machine, kept current from the sample stream.

Any sample shows that its machine was up. Each micro-batch is first reduced to short spans, one for
each machine and stretch of time no longer than the allowed pause, and these are joined with the
stored up-times that they extend or connect. Joining the same spans again changes nothing, so
repeated rows, replayed batches and restarts are harmless, and a row may come however late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metric_rollup.sources.store import UptimeStore
from metric_rollup.streaming.sources import start


def sample_spans(samples: DataFrame, max_pause: timedelta) -> DataFrame:
    """First and last sample time of each machine in each stretch as long as the pause.

    Times within a stretch are never further apart than the pause, so no up-time is torn. Rows
    without a machine or a time are left out.
    """
    stretch = F.floor(F.unix_micros("time") / F.lit(max_pause // timedelta(microseconds=1)))
    timed = samples.where(F.col("instance_id").isNotNull() & F.col("time").isNotNull())
    return timed.groupBy("instance_id", stretch.alias("stretch")).agg(
        F.min("time").alias("started_at"), F.max("time").alias("last_seen_at")
    ).drop("stretch")


def uptime_stream(
    samples: DataFrame,
    store: UptimeStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start joining each micro-batch of samples into the up-times of `store`."""

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        store.upsert(sample_spans(batch, store.max_pause))

    return start(samples.writeStream.foreachBatch(join_batch), checkpoint, available_now, processing_time)
