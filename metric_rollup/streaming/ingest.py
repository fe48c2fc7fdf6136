"""Keep the raw store current from the sample stream.

Each micro-batch is merged into the raw store by key (last write wins). The merge is
idempotent, so a micro-batch replayed after a failure or a restart from the checkpoint leaves
the store as one run would: no loss, no double writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from metric_rollup.sources.store import RawStore
from metric_rollup.streaming.sources import start


def ingest_stream(
    samples: DataFrame,
    raw_store: RawStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging each micro-batch of `samples` into `raw_store`."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        raw_store.upsert(batch, stage_input=False)

    return start(samples.writeStream.foreachBatch(merge_batch), checkpoint, available_now, processing_time)
