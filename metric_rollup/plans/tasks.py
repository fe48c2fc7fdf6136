"""Scheduled rollup runs against the stores: one task per tier, full rebuild, incremental refresh.

Every task takes `as_of` as an argument and derives its cutoff from it (never from the clock),
so a rerun with the same arguments reads the same rows and rewrites the same keys: the upsert
makes reruns idempotent. There is no upper bound on the time read, so an open bucket is written
as it stands and overwritten by a later run.

Tasks that read stored child rows use the slot average (the sum of the child averages over the
nominal child count), because stored rows may come from other writers. The full rebuild builds
from samples and uses the closed form, which is the same number computed in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.functions.time import bucket_start, floor_to, lookback_cutoff
from metric_rollup.operators.catalog import attach_owner_at, owner_history, owners
from metric_rollup.operators.rollup import hourly_measures, overlay, rollup_cascade, rollup_hour, rollup_tier, tiers_from_hours
from metric_rollup.operators.samples import clean_samples, minute_rows
from metric_rollup.schema import AGG_KEY, AGG_SERIES, DAY, HOUR, LEGACY_TAG, MINUTE_TAG, MONTH, SERIES, TIERS, WEEK, YEAR, Tier
from metric_rollup.session import staged
from metric_rollup.sources.store import RawStore, RollupStore

DEFAULT_LOOKBACKS = {t.tag: 1 for t in TIERS}


def _since(df: DataFrame, cutoff: datetime, inclusive: bool) -> DataFrame:
    c = F.lit(cutoff)
    return df.where(F.col("time") >= c if inclusive else F.col("time") > c)


def hour_rows(raw: DataFrame, projects: DataFrame, cutoff: datetime, inclusive: bool = True, on_orphan: str = "fail") -> DataFrame:
    """1h rows of the clean samples at or after the cutoff, owner attached."""
    return rollup_hour(clean_samples(_since(raw, cutoff, inclusive)), owners(projects), on_orphan)


def tier_rows(store: RollupStore, tier: Tier, cutoff: datetime, inclusive: bool = True) -> DataFrame:
    """Rows of `tier` rolled up from the store's child rows at or after the cutoff."""
    children = store.scan(tier.child, cutoff, inclusive)
    return rollup_tier(children, tier, average="slots")


def hour_task(
    raw: DataFrame,
    projects: DataFrame,
    store: RollupStore,
    as_of: datetime | str,
    lookback: int = 1,
    inclusive: bool = True,
    on_orphan: str = "fail",
) -> datetime:
    """Roll clean samples since the cutoff into 1h rows and upsert them; returns the cutoff."""
    cutoff = lookback_cutoff(as_of, HOUR.unit, lookback)
    touched = RollupStore.hour_partitions(raw, cutoff, inclusive)
    store.upsert(hour_rows(raw, projects, cutoff, inclusive, on_orphan), touched=touched)
    return cutoff


def _tier_task(tier: Tier, store: RollupStore, as_of, lookback: int, inclusive: bool) -> datetime:
    cutoff = lookback_cutoff(as_of, tier.unit, lookback)
    store.upsert(tier_rows(store, tier, cutoff, inclusive))
    return cutoff


def day_task(store: RollupStore, as_of: datetime | str, lookback: int = 1, inclusive: bool = True) -> datetime:
    """Roll stored 1h rows since the cutoff into 1d rows (sum of averages / 24) and upsert."""
    return _tier_task(DAY, store, as_of, lookback, inclusive)


def week_task(store: RollupStore, as_of: datetime | str, lookback: int = 1, inclusive: bool = True) -> datetime:
    """Roll stored 1d rows since the cutoff into Monday-start 1w rows (/ 7) and upsert."""
    return _tier_task(WEEK, store, as_of, lookback, inclusive)


def month_task(store: RollupStore, as_of: datetime | str, lookback: int = 1, inclusive: bool = True) -> datetime:
    """Roll stored 1d rows since the cutoff into 1M rows (/ days in month) and upsert."""
    return _tier_task(MONTH, store, as_of, lookback, inclusive)


def year_task(store: RollupStore, as_of: datetime | str, lookback: int = 1, inclusive: bool = True) -> datetime:
    """Roll stored 1M rows since the cutoff into 1Y rows (/ 12) and upsert."""
    return _tier_task(YEAR, store, as_of, lookback, inclusive)


def refresh_cutoffs(as_of: datetime | str, lookbacks: dict[str, int] | None = None) -> dict[str, datetime]:
    """Per tier, the earlier of its own cutoff and its child's cutoff floored to its bucket.

    Widening one tier widens those above it, so only whole buckets are ever rewritten.
    """
    n = dict(DEFAULT_LOOKBACKS)
    n.update(lookbacks or {})
    cut = {HOUR.tag: lookback_cutoff(as_of, HOUR.unit, n[HOUR.tag])}
    for tier in (DAY, WEEK, MONTH, YEAR):
        own = lookback_cutoff(as_of, tier.unit, n[tier.tag])
        cut[tier.tag] = min(own, floor_to(cut[tier.child], tier.unit))
    return cut


@contextmanager
def _refreshed(
    raw: DataFrame, projects: DataFrame, stored: Callable[[str, datetime], DataFrame], cuts: dict[str, datetime], inclusive: bool, on_orphan: str
) -> Iterator[DataFrame]:
    """The rows of all five tiers that a refresh with these cutoffs writes; `stored` reads a tier since a time.

    Each tier reads its child rows as they are after the child's merge: the stored child rows
    from its cutoff on, with the child's refreshed rows in place of the stored ones. A merge
    only ever touches its own tier, so that view is formed without writing the store in between.
    The refreshed 1h, 1d and 1M rows feed further tiers, so each is staged once.
    """

    def refreshed(tier: Tier, children: DataFrame) -> DataFrame:
        return rollup_tier(_since(children, cuts[tier.tag], inclusive), tier, average="slots")

    with staged(hour_rows(raw, projects, cuts[HOUR.tag], inclusive, on_orphan), "refresh-hour") as hours:
        with staged(refreshed(DAY, overlay(stored(HOUR.tag, cuts[DAY.tag]), hours)), "refresh-day") as days:
            day_view = overlay(stored(DAY.tag, min(cuts[WEEK.tag], cuts[MONTH.tag])), days)
            weeks = refreshed(WEEK, day_view)
            with staged(refreshed(MONTH, day_view), "refresh-month") as months:
                years = refreshed(YEAR, overlay(stored(MONTH.tag, cuts[YEAR.tag]), months))
                yield hours.unionByName(days).unionByName(weeks).unionByName(months).unionByName(years)


def incremental_refresh(
    raw: DataFrame,
    projects: DataFrame,
    store: RollupStore,
    as_of: datetime | str,
    lookbacks: dict[str, int] | None = None,
    inclusive: bool = True,
    on_orphan: str = "fail",
) -> dict[str, datetime]:
    """Refresh all five tiers for recent buckets, in dependency order and one write; idempotent."""
    cuts = refresh_cutoffs(as_of, lookbacks)

    def stored(tag: str, since: datetime) -> DataFrame:
        return store.scan(tag, since, inclusive)

    with _refreshed(raw, projects, stored, cuts, inclusive, on_orphan) as rows:
        store.upsert(rows, stage_input=False)
    return cuts


def refresh_plan(
    raw: DataFrame,
    projects: DataFrame,
    aggregates: DataFrame,
    as_of: datetime | str,
    lookbacks: dict[str, int] | None = None,
    inclusive: bool = True,
    on_orphan: str = "fail",
) -> DataFrame:
    """Dry run of `incremental_refresh` against stored rollups: per tier, the cutoff, the rows
    the refresh would write and how many of them are keys the store does not hold yet.

    Uses the refresh's own rows, so it previews exactly what a run with the same arguments would
    write, without writing to the store; useful to price a wider lookback.
    """
    cuts = refresh_cutoffs(as_of, lookbacks)

    def stored(tag: str, since: datetime) -> DataFrame:
        return _since(aggregates.where(F.col("time_period") == tag), since, inclusive)

    known = aggregates.select(*AGG_KEY).distinct().withColumn("_stored", F.lit(True))
    with _refreshed(raw, projects, stored, cuts, inclusive, on_orphan) as rows:
        counted = rows.join(known, list(AGG_KEY), "left").groupBy("time_period").agg(F.count("*"), F.count_if(F.col("_stored").isNull()))
        counts = {tag: (n, new) for tag, n, new in counted.collect()}  # one row per tier
    plan = [(tag, cut, *counts.get(tag, (0, 0))) for tag, cut in cuts.items()]
    return raw.sparkSession.createDataFrame(plan, "time_period string, cutoff timestamp, rows bigint, new_rows bigint")


def full_rebuild(raw: DataFrame, projects: DataFrame, store: RollupStore, on_orphan: str = "fail") -> None:
    """Rebuild every tier from all samples and replace the store's content with them.

    All tiers come from one pass over the samples (see `rollup.tiers_from_hours`), written
    in one job; they take the old content's place only when that job has succeeded.
    """
    store.replace(rollup_cascade(raw, projects, on_orphan))


def rebuild_with_owner_history(
    raw: DataFrame, projects: DataFrame, updates: DataFrame, store: RollupStore, on_orphan: str = "fail"
) -> None:
    """Like `full_rebuild`, with every hour under the project that owned the machine at its end.

    That is when the hourly run looks the owner up, so a rebuild doesn't move history after
    project changes. A longer bucket that spans a move has a row per owner, each over its own hours.
    """
    hourly = hourly_measures(clean_samples(raw)).withColumn("time_period", F.lit(HOUR.tag))
    hour_end = F.col("time") + F.expr("INTERVAL 1 HOUR")
    store.replace(tiers_from_hours(attach_owner_at(hourly, owner_history(projects, updates), hour_end, on_orphan)))


def archive_samples(
    raw_store: RawStore, archive: RawStore, store: RollupStore, projects: DataFrame, as_of: datetime | str, keep_days: int
) -> str | None:
    """Retention run: move minute samples older than `keep_days` whole days to the archive, once
    their hours are in the stored rollups.

    Hours without a value and machines without a project have no rollup, so their samples stay.
    Samples that arrive late for an archived hour are rolled up together with the archived ones.
    Every step can be repeated, and samples leave the raw store last, so a run after a failure
    neither loses nor doubles any. Returns what `RawStore.remove_where` returns.
    """
    cutoff = floor_to(as_of, "day") - timedelta(days=keep_days)
    owner_table = owners(projects)
    series_hour = [*SERIES, "_hour"]

    def with_hour(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_hour", bucket_start("time", HOUR.unit))

    old = with_hour(minute_rows(raw_store.read_before(cutoff)).join(owner_table, "instance_id", "left_semi"))
    days = [str(r[0]) for r in old.select(F.to_date("time")).distinct().collect()]  # bounded by the calendar
    archived = with_hour(archive.read_days(days)).join(old.select(*series_hour).distinct(), series_hour, "left_semi")
    with staged(archived.select(*series_hour).distinct(), "archive-reopened") as reopened:
        # A store has one row per key, so only hours with samples in both have versions to choose from.
        both = old.join(reopened, series_hour, "left_semi").unionByName(archived)
        fresh = old.join(reopened, series_hour, "left_anti").where(F.col("value").isNotNull())
        due = clean_samples(both).unionByName(fresh).drop("_hour")
        with staged(rollup_hour(due, owner_table, "drop"), "archive-hours") as hours:
            store.upsert(hours, stage_input=False)
            stored_hours = hours.select(*SERIES, F.col("time").alias("_hour"))
            # Hours without a value are few beside those with a rollup, so the samples are told by them.
            silent = old.select(*series_hour).distinct().join(stored_hours, series_hour, "left_anti")
            with staged(silent.withColumn("_silent", F.lit(True)), "archive-silent") as silent_hours:
                owned = owner_table.select("instance_id", F.lit(True).alias("_owned"))

                def with_tables(rows: DataFrame) -> DataFrame:
                    return with_hour(rows).join(owned, "instance_id", "left").join(silent_hours, series_hour, "left")

                past = (F.col("time_period") == MINUTE_TAG) & (F.col("time") < F.lit(cutoff)) & F.col("parameter_id").isNotNull()
                moves = past & F.col("_owned").isNotNull() & F.col("_silent").isNull()
                archive.upsert(with_tables(raw_store.read_before(cutoff)).where(moves), stage_input=False)
                return raw_store.remove_where(moves, with_tables)


def convert_legacy_samples(raw_store: RawStore) -> str | None:
    """Replace the five-minute readings of a raw store by a minute sample for each of their minutes.

    The minute samples are written before the readings are removed, and take part in the store's rule for
    the winner of a key, so a run after a failure neither loses nor doubles a reading. Returns what
    `RawStore.remove_where` returns.
    """
    with staged(raw_store.read().where(F.col("time_period") == LEGACY_TAG), "legacy-samples") as legacy:
        minutes = legacy.withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(4))))
        minutes = minutes.withColumn("time", F.timestamp_add("MINUTE", F.col("minute"), F.col("time"))).drop("minute")
        raw_store.upsert(minutes.withColumn("time_period", F.lit(MINUTE_TAG)), stage_input=False)
    return raw_store.remove_where(F.col("time_period") == LEGACY_TAG)


def expired_rollups(rollups: DataFrame, as_of: datetime | str, keep_1h: int, keep_1d: int) -> DataFrame:
    """Hourly and daily rows past their time whose history coarser rows hold.

    `keep_1h` and `keep_1d` are the whole days for which 1h and 1d rows are kept. An hour needs the row
    of its day, a day those of its week and its month.
    """
    if not 0 <= keep_1h <= keep_1d:
        raise ValueError("hourly rows can't be kept longer than daily ones")
    midnight = floor_to(as_of, "day")

    def covered(rows: DataFrame, tier: Tier) -> DataFrame:
        above = rollups.where(F.col("time_period") == tier.tag).select(*AGG_SERIES, F.col("time").alias("_bucket"))
        return rows.withColumn("_bucket", bucket_start("time", tier.unit)).join(above, [*AGG_SERIES, "_bucket"], "left_semi").drop("_bucket")

    def old(tier: Tier, days: int) -> DataFrame:
        return rollups.where((F.col("time_period") == tier.tag) & (F.col("time") < F.lit(midnight - timedelta(days=days))))

    return covered(old(HOUR, keep_1h), DAY).unionByName(covered(covered(old(DAY, keep_1d), WEEK), MONTH))
