"""Current value of every series, maintained from the sample stream for live dashboards.

Each micro-batch is merged into the raw store, which keeps the winning version of each key; then, for
the series it touched, the latest clean sample is re-derived: the stored current row competes with the
newest sample that the raw store has of the touched days. Only when a correction
turns a series' current sample into a null reading does that series fall back to a scan of its
stored samples, so the result always equals the latest clean sample of the whole history.
Replaying a batch recomputes the same rows, so restarts neither lose nor double anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metric_rollup.operators.samples import minute_rows
from metric_rollup.schema import SERIES
from metric_rollup.session import staged
from metric_rollup.sources.store import LatestValueStore, RawStore
from metric_rollup.streaming.sources import start

_LATEST = ["instance_id", "parameter_id", "time", "value", "received_at"]


def _newest(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy(F.desc("time"), F.asc("_priority"))
    return rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*_LATEST)


def _newest_stored(samples: DataFrame) -> DataFrame:
    """The newest sample with a value of each series, of samples that have one row per key."""
    newest = F.max_by(F.struct("time", "value", "received_at"), "time").alias("newest")
    return samples.where(F.col("value").isNotNull()).groupBy(*SERIES).agg(newest).select(*SERIES, "newest.*")


def update_latest(batch: DataFrame, raw_store: RawStore, latest: LatestValueStore) -> None:
    raw_store.upsert(batch, stage_input=False)
    touched_days = minute_rows(batch).select(*SERIES, F.date_format("time", "yyyy-MM-dd").alias("day")).distinct()
    with staged(touched_days, "latest-touched") as touched:
        days = [r[0] for r in touched.select("day").distinct().collect()]
        if not days:
            return
        series = touched.select(*SERIES).distinct()
        stored = minute_rows(raw_store.read_days(days))
        current = latest.read().join(series, list(SERIES), "left_semi")
        # A current sample whose key now has a null winner is no longer clean.
        voided = current.join(stored.where(F.col("value").isNull()).select(*SERIES, "time"), [*SERIES, "time"], "left_semi")
        with staged(voided.select(*SERIES).distinct(), "latest-voided") as voided_series:
            newest = _newest_stored(stored).join(series, list(SERIES), "left_semi")
            candidates = newest.withColumn("_priority", F.lit(0)).unionByName(
                current.join(voided_series, list(SERIES), "left_anti").withColumn("_priority", F.lit(1))
            )
            if voided_series.limit(1).count() > 0:
                rescanned = _newest_stored(minute_rows(raw_store.read()).join(voided_series, list(SERIES), "left_semi"))
                candidates = candidates.unionByName(rescanned.withColumn("_priority", F.lit(0)))
            latest.replace_keys(_newest(candidates), series)


def latest_value_stream(
    samples: DataFrame,
    raw_store: RawStore,
    latest: LatestValueStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining `latest` from each micro-batch of samples."""

    def update_batch(batch: DataFrame, batch_id: int) -> None:
        update_latest(batch, raw_store, latest)

    return start(samples.writeStream.foreachBatch(update_batch), checkpoint, available_now, processing_time)
