"""Keep all five stored tiers current as samples and corrections stream in.

Each micro-batch is first merged into the raw store. Then every bucket of every tier that holds
a sample time of the batch (any tag, any value) is recomputed, tier by tier, and upserted:
1h from the stored raw samples, 1d from stored 1h rows, 1w and 1M from stored 1d rows, 1Y from
stored 1M rows. Only partitions that hold touched buckets are read, and only rows of touched buckets
are aggregated. Which buckets to touch is derived from the batch's own
event times, never the clock, so a replayed batch recomputes the same buckets from the same
stored rows and leaves the same store. No aggregate state is held in the stream: the stores
are the state, and corrections simply recompute their buckets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metric_rollup.functions.time import bucket_start
from metric_rollup.operators.catalog import owners
from metric_rollup.operators.rollup import overlay, rollup_hour, rollup_tier
from metric_rollup.operators.samples import clean_samples
from metric_rollup.schema import AGG_SERIES, DAY, HOUR, MONTH, SERIES, WEEK, YEAR
from metric_rollup.session import staged
from metric_rollup.sources.store import RawStore, RollupStore
from metric_rollup.streaming.sources import start


def refresh_touched(batch: DataFrame, projects: DataFrame, raw_store: RawStore, rollups: RollupStore) -> None:
    """Merge one batch of samples and recompute every bucket it touches, in tier order.

    Each tier is computed from its child tier as it stands after the child's recomputation:
    the stored child rows with the recomputed ones in their place. A tier's recomputation
    only ever replaces rows of its own tag, so this view needs no intermediate write, and all
    touched buckets of all tiers are upserted in one write.
    """
    raw_store.upsert(batch, stage_input=False)
    owner_table = owners(projects)
    # The hour of a sample tells its bucket in every tier, and there are far fewer hours than samples.
    touched_hours = batch.select(*SERIES, bucket_start("time", HOUR.unit).alias("time")).distinct().join(
        owner_table.select("instance_id", "project_id"), "instance_id", "inner"
    )
    with staged(touched_hours, "touched") as touched:
        # Touched days: bounded by the calendar span of one batch, not by its volume.
        days = [r[0] for r in touched.select(F.to_date("time")).distinct().collect()]
        if not days:
            return

        def of_touched(rows: DataFrame, unit: str, keys=AGG_SERIES) -> DataFrame:
            """The rows whose bucket of this unit is touched."""
            buckets = touched.select(*keys, bucket_start("time", unit).alias("_bucket")).distinct()
            return rows.withColumn("_bucket", bucket_start("time", unit)).join(buckets, [*keys, "_bucket"], "left_semi").drop("_bucket")

        def recomputed(tier, children: DataFrame) -> DataFrame:
            return rollup_tier(of_touched(children, tier.unit), tier, average="slots")

        samples = of_touched(raw_store.read_days(str(d) for d in days), HOUR.unit, SERIES)
        with staged(rollup_hour(clean_samples(samples), owner_table, "drop"), "touched-hour") as hours:
            with staged(recomputed(DAY, overlay(rollups.scan_days(HOUR.tag, days), hours)), "touched-day") as day_rows:
                # The days of a touched week can lie in the months beside.
                mondays = {d - timedelta(days=d.weekday()) for d in days}
                day_view = overlay(rollups.scan_days(DAY.tag, [*days, *mondays, *(m + timedelta(days=6) for m in mondays)]), day_rows)
                weeks = recomputed(WEEK, day_view)
                with staged(recomputed(MONTH, day_view), "touched-month") as months:
                    years = recomputed(YEAR, overlay(rollups.scan_days(MONTH.tag, days), months))
                    changed = hours.unionByName(day_rows).unionByName(weeks).unionByName(months).unionByName(years)
                    rollups.upsert(changed, stage_input=False)


def cascade_stream(
    samples: DataFrame,
    projects: DataFrame,
    raw_store: RawStore,
    rollups: RollupStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start refreshing the stored tiers from each micro-batch of samples."""

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_touched(batch, projects, raw_store, rollups)

    return start(samples.writeStream.foreachBatch(refresh_batch), checkpoint, available_now, processing_time)
