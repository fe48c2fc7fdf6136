"""Keyed Parquet stores for samples and rollups, with upserts that rewrite only touched partitions.

Parquet has no MERGE, so an upsert here is the usual copy-on-write of partitions:

1. write a small table of the partitions the new rows fall in;
2. read only those partitions of the store: the range of the first partition column cuts the
   listing of files, and a join with the table prunes the rest while the query runs;
3. merge by key: rollups keep stored rows whose key is not produced, samples keep the winning
   version of each key;
4. derived input rows are staged once as Parquet in the shared `spark.checkpoint.dir`, so they
   are computed once and a lost executor never recomputes them from replaced files;
5. overwrite just those partitions (dynamic partition overwrite), which swaps the new files in
   only when the job commits.

Every other partition is left untouched, and running the same upsert twice gives the same
store. The store assumes a single writer at a time, like any Parquet table without a
transaction log.

Rollups are partitioned by a spelled-out grain (tags such as '1m' and '1M' collide on
case-insensitive file systems) and a coarse period: the day for hourly rows, the month for
daily rows and the year above. Samples are partitioned by the day of their time. Files are
sorted by series and newest time first, the order dashboards read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metric_rollup.functions.time import as_utc
from metric_rollup.operators.samples import latest_versions
from metric_rollup.schema import AGG_KEY, AGG_SCHEMA, RAW_KEY, RAW_SCHEMA, SERIES, TIER_BY_TAG, TIERS
from metric_rollup.session import move, staged, use_utc
from metric_rollup.sources.tables import conform_schema

GRAIN = "grain"
PERIOD = "period"
DAY_PART = "day"
BUCKET = "bucket"

_PERIOD_FORMAT = {"hour": "yyyy-MM-dd", "day": "yyyy-MM", "week": "yyyy", "month": "yyyy", "year": "yyyy"}


def grain_of(tag_col: Column) -> Column:
    """Spelled-out partition value of a time_period tag; unknown tags go to 'other'."""
    expr = F.lit("other")
    for tier in reversed(TIERS):
        expr = F.when(tag_col == F.lit(tier.tag), F.lit(tier.folder)).otherwise(expr)
    return expr


def period_of(grain_col: Column, time_col: Column) -> Column:
    expr = F.date_format(time_col, "yyyy")
    for grain, fmt in _PERIOD_FORMAT.items():
        expr = F.when(grain_col == F.lit(grain), F.date_format(time_col, fmt)).otherwise(expr)
    return expr


def _period_floor(tier_unit: str, ts) -> str:
    fmt = {"yyyy-MM-dd": "%Y-%m-%d", "yyyy-MM": "%Y-%m", "yyyy": "%Y"}[_PERIOD_FORMAT[tier_unit]]
    return ts.strftime(fmt)


class _PartitionedStore:
    schema: T.StructType
    key: tuple[str, ...]
    partition_cols: tuple[str, ...]
    merge_groups = False  # whether `_merge` leaves the rows of a partition in few tasks

    def __init__(self, spark: SparkSession, path: str):
        use_utc(spark)
        self.spark = spark
        self.path = path.rstrip("/")

    # -- layout ---------------------------------------------------------------------------
    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _file_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [T.StructField(c, T.StringType()) for c in self.partition_cols]
        return T.StructType(fields)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        # REBALANCE lets AQE group rows by partition value into tasks of the advisory size
        # (splitting a large day, packing small ones), so each task writes few, full files.
        return rows.hint("rebalance", *self.partition_cols)

    def _sorted_for_write(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.partition_cols, *self._series_cols(), F.desc("time"))

    def _series_cols(self) -> tuple[str, ...]:
        return SERIES

    def _write(self, rows: DataFrame, mode: str, dynamic: bool, path: str | None = None, grouped: bool = False) -> None:
        """`grouped` rows lie in few tasks for each partition already, so they are not exchanged again."""
        rows = self._sorted_for_write(rows if grouped else self._balanced(rows))
        writer = rows.write.mode(mode).partitionBy(*self.partition_cols)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(path or self.path)

    # -- reads ----------------------------------------------------------------------------
    def read_partitioned(self) -> DataFrame:
        """All stored rows with their partition columns (for pruned reads)."""
        return self.spark.read.schema(self._file_schema()).parquet(self.path)

    def read(self) -> DataFrame:
        """All stored rows, declared columns only."""
        return self.read_partitioned().select(*self.schema.fieldNames())

    # -- writes ---------------------------------------------------------------------------
    def create(self, rows: DataFrame | None = None) -> "_PartitionedStore":
        """Create the store, empty or holding `rows`; fails if the folder already exists."""
        if rows is None:
            rows = self.spark.createDataFrame([], self.schema)
        self._write(self._with_partitions(conform_schema(rows, self.schema)), "errorifexists", False)
        return self

    def replace(self, rows: DataFrame) -> str:
        """Replace the whole content of the store with `rows`, which may come from the store itself.

        The new content is written beside the store and takes its place only once it is complete,
        so a failure before that leaves the store as it was. Taking its place is two renames; after a
        crash between them no folder has the store's name, and renaming `<path>-<id>` to it
        completes the run. Returns the folder that now has the old content; the caller may delete it.
        """
        made = f"{self.path}-{uuid.uuid4().hex}"
        before = f"{made}-replaced"
        self._write(self._with_partitions(conform_schema(rows, self.schema)), "errorifexists", False, made)
        move(self.spark, self.path, before)
        move(self.spark, made, self.path)
        return before

    @contextmanager
    def _touched(self, *tables: DataFrame) -> Iterator[DataFrame]:
        """The distinct partitions that the rows of these tables fall in, as a table."""
        parts = reduce(DataFrame.union, [t.select(*self.partition_cols) for t in tables]).distinct()
        with staged(parts, "touched") as touched:
            yield touched

    def _read_touched(self, touched: DataFrame) -> DataFrame | None:
        """Stored rows of the partitions that `touched` lists; None if it lists none.

        However many there are, none of them is collected.
        """
        first = self.partition_cols[0]
        low, high = touched.agg(F.min(first), F.max(first)).first()
        if low is None:
            return None
        span = F.col(first).between(low, high)
        return self.read_partitioned().where(span).join(touched.where(span), [*self.partition_cols], "left_semi")

    def _read_listed(self, partitions: Iterable[tuple[str, ...]]) -> DataFrame:
        part = F.concat_ws("/", *[F.col(c) for c in self.partition_cols])
        return self.read_partitioned().where(part.isin(["/".join(p) for p in partitions]))

    def _merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        raise NotImplementedError

    def upsert(self, rows: DataFrame, stage_input: bool = True, touched: list[tuple[str, ...]] | None = None) -> None:
        """Merge `rows` into the store by key, rewriting only the partitions they touch.

        The merge reads the touched partitions while it writes their replacements; dynamic
        partition overwrite swaps them in only when the job commits, so a task retried after a
        lost executor still reads the old files. `stage_input` writes derived rows once to a
        staging table, because they are needed twice (touched partitions, then the merge);
        rows that are a cheap scan of another table can skip it. A caller that knows a
        superset of the partitions the rows fall in passes it as `touched`; then the rows are
        computed only once, by the merge itself. The staging table is removed once the merge
        has committed.
        """
        new = self._with_partitions(conform_schema(rows, self.schema))
        if touched is not None:
            if touched:
                self._write(self._merge(self._read_listed(touched), new), "overwrite", True, grouped=self.merge_groups)
        elif stage_input:
            with staged(new, "upsert-input") as new_staged:
                self._merge_into(new_staged)
        else:
            self._merge_into(new)

    def _merge_into(self, new: DataFrame) -> None:
        with self._touched(new) as touched:
            stored = self._read_touched(touched)
            if stored is not None:
                self._write(self._merge(stored, new), "overwrite", True, grouped=self.merge_groups)

    def replace_keys(self, rows: DataFrame, keys: DataFrame) -> None:
        """Make `rows` the whole content of the given keys: stored rows of those keys that
        `rows` does not hold are removed, other keys stay. Rewrites only touched partitions."""
        with staged(self._with_partitions(keys.select(*self.key)), "upsert-keys") as keys_staged, staged(
            self._with_partitions(conform_schema(rows, self.schema)), "upsert-input"
        ) as new, self._touched(keys_staged, new) as touched:
            stored = self._read_touched(touched)
            if stored is not None:
                kept = stored.join(keys_staged, list(self.key) + list(self.partition_cols), "left_anti")
                self._write(kept.unionByName(new), "overwrite", True)

    def remove(self, keys: DataFrame) -> str | None:
        """Remove the rows with the given keys, rewriting only the partitions they lie in.

        An overwrite can't empty a partition, so those left without rows are moved out of the store.
        Returns the folder that has them, if any; the caller may delete it.
        """
        with staged(self._with_partitions(keys.select(*self.key)), "removed-keys") as gone, self._touched(gone) as touched:
            stored = self._read_touched(touched)
            if stored is None:
                return None
            return self._keep(touched, stored.join(gone, [*self.key, *self.partition_cols], "left_anti"))

    def remove_where(self, gone: Column, with_tables: Callable[[DataFrame], DataFrame] | None = None) -> str | None:
        """Like `remove`, for the rows that meet a condition.

        The rows that stay are written as they lie, without an exchange. `with_tables` adds the columns
        to stored rows that the condition takes from other tables; such a join may scatter the rows, so
        those that stay are then grouped anew.
        """
        complete = with_tables or (lambda rows: rows)
        with self._touched(complete(self.read_partitioned()).where(gone)) as touched:
            stored = self._read_touched(touched)
            if stored is None:
                return None
            kept = complete(stored).where(~F.coalesce(gone, F.lit(False))).select(*self._file_schema().fieldNames())
            return self._keep(touched, kept, grouped=with_tables is None)

    def _keep(self, touched: DataFrame, kept: DataFrame, grouped: bool = False) -> str | None:
        """Make `kept` the whole content of the touched partitions; returns what `remove` returns."""
        aside, moved = f"{self.path}-{uuid.uuid4().hex}-emptied", 0
        with self._touched(kept) as left:
            self._write(kept, "overwrite", True, grouped=grouped)
            emptied = touched.join(left, [*self.partition_cols], "left_anti").select(*self.partition_cols)
            for values in emptied.toLocalIterator():
                folder = "/".join(f"{c}={v}" for c, v in zip(self.partition_cols, values))
                move(self.spark, f"{self.path}/{folder}", f"{aside}/{folder}")
                moved += 1
        return aside if moved else None


class RollupStore(_PartitionedStore):
    """The `aggregated_data` table: one row per (project, instance, parameter, tag, time)."""

    schema = AGG_SCHEMA
    key = AGG_KEY
    partition_cols = (GRAIN, PERIOD)

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        grain = grain_of(F.col("time_period"))
        return rows.withColumn(GRAIN, grain).withColumn(PERIOD, period_of(F.col(GRAIN), F.col("time")))

    def _series_cols(self) -> tuple[str, ...]:
        return ("project_id", "instance_id", "parameter_id", "time_period")

    def _merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        kept = stored.join(new.select(*self.key), list(self.key), "left_anti")
        return kept.unionByName(new)

    def scan(self, tag: str | None = None, since=None, inclusive: bool = True) -> DataFrame:
        """Stored rows of one tier (exact tag) from `since` on, pruned to matching partitions."""
        df = self.read_partitioned()
        if tag is not None:
            tier = TIER_BY_TAG.get(tag)
            df = df.where(F.col(GRAIN) == F.lit(tier.folder if tier else "other"))
            df = df.where(F.col("time_period") == F.lit(tag))
            if since is not None and tier is not None:
                df = df.where(F.col(PERIOD) >= F.lit(_period_floor(tier.folder, as_utc(since))))
        if since is not None:
            cutoff = F.lit(as_utc(since))
            df = df.where(F.col("time") >= cutoff if inclusive else F.col("time") > cutoff)
        return df.select(*self.schema.fieldNames())

    def scan_days(self, tag: str, days: Iterable[date]) -> DataFrame:
        """Stored rows of one tier in the partitions that hold the given UTC days."""
        grain = TIER_BY_TAG[tag].folder
        periods = sorted({_period_floor(grain, d) for d in days})
        rows = self.read_partitioned().where((F.col(GRAIN) == grain) & F.col(PERIOD).isin(periods))
        return rows.where(F.col("time_period") == tag).select(*self.schema.fieldNames())

    @staticmethod
    def hour_partitions(raw: DataFrame, since, inclusive: bool = True) -> list[tuple[str, str]]:
        """Partitions the 1h rows of raw samples at or after `since` can fall in: one per UTC
        day of their minute-tagged times. A one-column scan of the samples; days whose samples
        produce no row are harmless (their partition is rewritten unchanged)."""
        cut = F.lit(as_utc(since))
        rows = raw.where(F.col("time_period") == F.lit("1m"))
        rows = rows.where(F.col("time") >= cut if inclusive else F.col("time") > cut)
        days = rows.select(F.date_format("time", _PERIOD_FORMAT["hour"]).alias("d")).distinct().collect()
        return [(TIER_BY_TAG["1h"].folder, r["d"]) for r in days]


class RawStore(_PartitionedStore):
    """The raw sample table: one row per (instance, parameter, tag, time), last write wins.

    Partitioned by the UTC day of the sample time and a hash bucket of the series. Late
    deliveries touch old days sparsely, so with `buckets` > 1 a late row rewrites only its
    bucket of that day instead of the whole day. Size `buckets` so one bucket of a day is
    about a file's worth of data (1 for small tables, hundreds at terabytes per day).
    """

    schema = RAW_SCHEMA
    key = RAW_KEY
    partition_cols = (DAY_PART, BUCKET)
    merge_groups = True
    slices = 4  # of the series in a partition, so that no task has to take a whole one

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """`buckets` is for a new store, 1 by default; a store that has rows keeps its own count."""
        super().__init__(spark, path)
        self._asked, self._buckets = buckets, None

    @property
    def buckets(self) -> int:
        """The number of buckets, which every partition's name tells."""
        if self._buckets is None:
            row = self.read_partitioned().select(BUCKET).first()
            self._buckets = int(row[0].partition("of")[2]) if row else self._asked or 1
            if self._asked not in (None, self._buckets):
                raise ValueError(f"{self.path} has {self._buckets} buckets, not {self._asked}")
        return self._buckets

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        bucket = F.concat(F.pmod(F.xxhash64(*SERIES), F.lit(self.buckets)).cast("string"), F.lit(f"of{self.buckets}"))
        return rows.withColumn(DAY_PART, F.date_format("time", "yyyy-MM-dd")).withColumn(BUCKET, bucket)

    def _winners(self, rows: DataFrame) -> DataFrame:
        """The winning version of each key. Rows of a key are in the same slice of the same partition, so
        one exchange by slices serves both the choice and the files."""
        group = [*self.partition_cols, "_slice"]
        sliced = rows.withColumn("_slice", F.pmod(F.hash(*SERIES), F.lit(self.slices))).repartition(*group)
        return latest_versions(sliced, [*group, *self.key]).drop("_slice")

    def _merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        return self._winners(stored.unionByName(new))

    def create(self, rows: DataFrame | None = None) -> "RawStore":
        self._buckets = self._asked or 1
        if rows is None:
            super().create()
        else:
            winners = self._winners(self._with_partitions(conform_schema(rows, self.schema)))
            self._write(winners, "errorifexists", False, grouped=True)
        return self

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Stored samples of the given UTC days ('yyyy-MM-dd'), partition-pruned."""
        return self.read_partitioned().where(F.col(DAY_PART).isin(list(days))).select(*self.schema.fieldNames())

    def read_before(self, day: date) -> DataFrame:
        """Stored samples of the UTC days before the given one, partition-pruned."""
        return self.read_partitioned().where(F.col(DAY_PART) < F.lit(day.strftime("%Y-%m-%d"))).select(*self.schema.fieldNames())


class LatestValueStore(_PartitionedStore):
    """Current value per series: one row per (instance_id, parameter_id).

    Partitioned by a hash bucket of the series, so a micro-batch rewrites only the buckets of
    the series it touched.
    """

    schema = T.StructType(
        [
            T.StructField("instance_id", T.LongType()),
            T.StructField("parameter_id", T.LongType()),
            T.StructField("time", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    )
    key = SERIES
    partition_cols = (BUCKET,)
    buckets = 64

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*SERIES), F.lit(self.buckets)).cast("string")
        return rows.withColumn(BUCKET, bucket)

    def _merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        kept = stored.join(new.select(*self.key), list(self.key), "left_anti")
        return kept.unionByName(new)


class UptimeStore(_PartitionedStore):
    """Up-times of machines: spans of time that are more than `max_pause` apart.

    Spans that come nearer are joined, so stored ones grow and connect. Partitioned by a hash bucket
    of the machine; a micro-batch rewrites only the buckets of the machines that it heard of.
    """

    schema = T.StructType(
        [
            T.StructField("instance_id", T.LongType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("last_seen_at", T.TimestampType()),
        ]
    )
    key = ("instance_id", "started_at")
    partition_cols = (BUCKET,)
    buckets = 64

    def __init__(self, spark: SparkSession, path: str, max_pause: timedelta = timedelta(minutes=15)):
        if max_pause <= timedelta(0):
            raise ValueError("max_pause must be positive")
        super().__init__(spark, path)
        self.max_pause = max_pause

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64("instance_id"), F.lit(self.buckets)).cast("string"))

    def _sorted_for_write(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(BUCKET, *self.key)

    def _merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("instance_id").orderBy("started_at", "last_seen_at")
        heard = F.max("last_seen_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce((F.col("started_at") > heard + F.lit(self.max_pause)).cast("int"), F.lit(1))
        spans = stored.unionByName(new).withColumn("begins", begins).withColumn("uptime", F.sum("begins").over(in_order))
        return spans.groupBy("instance_id", "uptime", BUCKET).agg(
            F.min("started_at").alias("started_at"), F.max("last_seen_at").alias("last_seen_at")
        ).drop("uptime")


class AlertStore(_PartitionedStore):
    """Range alerts: one row per (instance, parameter, time, value), earliest receipt kept.

    NaN equals NaN in the key (Spark groups NaN values together). Partitioned by the UTC day
    of the reading.
    """

    schema = T.StructType(
        [
            T.StructField("instance_id", T.LongType()),
            T.StructField("parameter_id", T.LongType()),
            T.StructField("time", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("first_received_at", T.TimestampType()),
            T.StructField("kind", T.StringType()),
        ]
    )
    key = ("instance_id", "parameter_id", "time", "value")
    partition_cols = (DAY_PART,)

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(DAY_PART, F.date_format("time", "yyyy-MM-dd"))

    def _merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        both = stored.unionByName(new)
        return both.groupBy(*self.key, DAY_PART).agg(
            F.min("first_received_at").alias("first_received_at"), F.first("kind").alias("kind")
        )


class SketchStore(_PartitionedStore):
    """Daily value summaries: one row per (instance, parameter, UTC day), partitioned by month."""

    schema = T.StructType(
        [
            T.StructField("instance_id", T.LongType()),
            T.StructField("parameter_id", T.LongType()),
            T.StructField("time", T.TimestampType()),
            T.StructField("samples", T.LongType()),
            T.StructField("sketch", T.BinaryType()),
        ]
    )
    key = (*SERIES, "time")
    partition_cols = (PERIOD,)

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PERIOD, F.date_format("time", "yyyy-MM"))

    def _merge(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.join(new.select(*self.key), list(self.key), "left_anti").unionByName(new)
