"""Range alerts on the sample stream: one alert per distinct out-of-range reading.

Readings tagged exactly '1m' with a value are checked against their parameter's declared range
in a stream-static join (parameters are a small, fixed dimension). Each micro-batch's alerts
are merged into the alert store by (instance, parameter, time, value), keeping the earliest
receipt, so redeliveries and replays after a restart never alert twice, while a correction
with a new value is a new alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metric_rollup.operators.checks import out_of_range_kind
from metric_rollup.schema import MINUTE_TAG
from metric_rollup.sources.store import AlertStore
from metric_rollup.streaming.sources import start


def alert_rows(samples: DataFrame, parameters: DataFrame) -> DataFrame:
    """Out-of-range readings with their kind ('nan', 'below', 'above')."""
    readings = samples.where((F.col("time_period") == F.lit(MINUTE_TAG)) & F.col("value").isNotNull())
    params = parameters.select("parameter_id", "min_value", "max_value")
    joined = readings.join(params, "parameter_id", "inner")
    kind = out_of_range_kind(F.col("value"), F.col("min_value"), F.col("max_value"))
    return joined.select(
        "instance_id", "parameter_id", "time", "value", F.col("received_at").alias("first_received_at"), kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def alert_stream(
    samples: DataFrame,
    parameters: DataFrame,
    store: AlertStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging each micro-batch's alerts into `store`."""
    alerts = alert_rows(samples, parameters)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("instance_id", "parameter_id", "time", "value").agg(
            F.min("first_received_at").alias("first_received_at"), F.first("kind").alias("kind")
        )
        store.upsert(first)

    return start(alerts.writeStream.foreachBatch(merge_batch), checkpoint, available_now, processing_time)
