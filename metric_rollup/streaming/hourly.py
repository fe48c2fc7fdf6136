"""Tumbling one-hour rollup of the sample stream, with a lateness allowance.

Rows tagged exactly '1m' with a value are grouped by owner project, series and UTC hour. A stream
cannot retract a row it has already counted, so an hour's state holds its distinct deliveries, and
per exact sample time the earliest received counts, ties to the greater value (NaN highest). Every
micro-batch emits the hours it touched (update mode); the sink keeps the last row per key. Once the
event-time watermark (greatest time seen minus the delay) passes an hour's end, its state goes and
later rows of it are dropped.

The state of an hour is bounded by the deliveries of 60 samples, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metric_rollup.functions.measures import NAN
from metric_rollup.operators.catalog import attach_owner
from metric_rollup.schema import AGG_SERIES, HOUR, MINUTE_TAG
from metric_rollup.sources.store import RollupStore
from metric_rollup.streaming.sources import start


_STATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold these session settings inside the block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _counted(deliveries: Column) -> Column:
    """Maximum, minimum and sum over the first delivery of each sample time, of deliveries in order."""
    none = F.lit(None)
    empty = F.struct(
        none.cast("timestamp").alias("time"), none.cast("double").alias("max"), none.cast("double").alias("min"), F.lit(0.0).alias("sum")
    )

    def add(counted: Column, delivery: Column) -> Column:
        value = -delivery["minus_value"]
        return F.when(counted["time"] == delivery["time"], counted).otherwise(
            F.struct(
                delivery["time"].alias("time"),
                F.greatest(counted["max"], value).alias("max"),
                F.least(counted["min"], value).alias("min"),
                (counted["sum"] + value).alias("sum"),
            )
        )

    return F.aggregate(deliveries, empty, add)


def hourly_updates(samples: DataFrame, owner_table: DataFrame, delay: str, on_orphan: str = "fail") -> DataFrame:
    """A streaming DataFrame of updated 1h rows (update mode)."""
    rows = samples.where((F.col("time_period") == F.lit(MINUTE_TAG)) & F.col("value").isNotNull())
    owned = attach_owner(rows.select("instance_id", "parameter_id", "time", "value", "received_at"), owner_table, on_orphan)
    # Sorts by time, then earliest receipt, then NaN, then greatest value.
    delivery = F.struct("time", "received_at", (~F.isnan("value")).alias("is_number"), (-F.col("value")).alias("minus_value"))
    hours = owned.withWatermark("time", delay).groupBy(*AGG_SERIES, F.window("time", "1 hour").alias("hour")).agg(
        F.sort_array(F.collect_set(delivery)).alias("deliveries")
    )
    counted = hours.select(*AGG_SERIES, F.col("hour.start").alias("time"), _counted(F.col("deliveries")).alias("counted"))
    total = F.col("counted.sum")
    return counted.select(
        *AGG_SERIES,
        "time",
        F.lit(HOUR.tag).alias("time_period"),
        F.col("counted.max").alias("max_value"),
        F.when(F.isnan("counted.max"), F.lit(NAN)).otherwise(F.col("counted.min")).alias("min_value"),
        (total / F.lit(float(HOUR.slots))).alias("avg_value"),
        total.alias("sum_value"),
    )


def hourly_stream(
    samples: DataFrame,
    owner_table: DataFrame,
    store: RollupStore,
    checkpoint: str,
    delay: str,
    on_orphan: str = "fail",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the hourly rollup; each micro-batch's updated rows are upserted into `store`."""
    updates = hourly_updates(samples, owner_table, delay, on_orphan)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch)

    # With several stateful steps allowed, Spark tells late rows by the watermark of the batch before.
    # This stream has one step, so rows are held to the current one. The hours of a large backlog need not
    # fit in memory, so their state is kept on disk. A query keeps the settings it started with.
    with _settings(samples.sparkSession, _STATE_SETTINGS):
        return start(updates.writeStream.outputMode("update").foreachBatch(upsert_batch), checkpoint, available_now, processing_time)
