"""The catalog: projects own machines (instances), machines declare metrics (parameters).

Membership is stored as id lists on the parent, so every pairing here explodes a list and then
equi-joins on the id. `array_contains` as a join condition would plan a nested-loop join.
Dimension sides are left to Spark's size-checked join selection: they are broadcast while
small (`spark.sql.autoBroadcastJoinThreshold`, re-checked at run time by AQE) and shuffled
with a sort-merge join once the catalog outgrows that bound.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.functions.sets import as_set
from metric_rollup.functions.time import as_utc


def project_members(projects: DataFrame) -> DataFrame:
    """Distinct (project_id, instance_id) pairs of the projects' lists, known machines or not."""
    return projects.select("project_id", F.explode(as_set("instances")).alias("instance_id"))


def owners(projects: DataFrame) -> DataFrame:
    """Per listed instance: its owner (the lowest project_id listing it) and how many list it."""
    return project_members(projects).groupBy("instance_id").agg(
        F.min("project_id").alias("project_id"),
        F.count("*").alias("projects"),
        F.array_sort(F.collect_set("project_id")).alias("project_ids"),
    )


def attach_owner(rows: DataFrame, owner_table: DataFrame, on_orphan: str = "fail") -> DataFrame:
    """Give each row the project that owns its instance.

    on_orphan='fail' raises as soon as a row whose instance no project lists is evaluated, so
    a job writing these rows aborts and commits nothing; on_orphan='drop' leaves such rows out.
    An instance is never given two projects.
    """
    owned = owner_table.select("instance_id", "project_id")
    return _owned(rows.join(owned, "instance_id", "left"), on_orphan)


def _owned(rows: DataFrame, on_orphan: str) -> DataFrame:
    """The rows with a project_id; others raise an error or are left out."""
    project = F.col("project_id")
    if on_orphan == "drop":
        return rows.where(project.isNotNull())
    if on_orphan != "fail":
        raise ValueError("on_orphan must be 'fail' or 'drop'")
    message = F.concat(F.lit("instance "), F.col("instance_id").cast("string"), F.lit(" is in no project"))
    return rows.withColumn("project_id", F.when(project.isNull(), F.raise_error(message)).otherwise(project))


def lookup_project(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Each instance that sent samples, with its owner (null for an orphan) and project count."""
    sampled = raw.select("instance_id").distinct()
    found = sampled.join(owners(projects).select("instance_id", "project_id", "projects"), "instance_id", "left")
    return found.select(
        "instance_id", "project_id", F.coalesce("projects", F.lit(0)).cast("bigint").alias("projects")
    )


def project_instances(projects: DataFrame, instances: DataFrame) -> DataFrame:
    """Each project with its member instances that have a catalog row."""
    known = instances.select("instance_id", F.col("name").alias("instance_name"))
    return project_members(projects).join(known, "instance_id", "inner").select(
        "project_id", "instance_id", "instance_name"
    )


def declared_parameters(instances: DataFrame) -> DataFrame:
    """Distinct (instance_id, parameter_id) of the instances' lists, known metrics or not."""
    return instances.select("instance_id", F.explode(as_set("parameters")).alias("parameter_id"))


def instance_parameters(instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Each instance with its declared parameters that have a catalog row."""
    return declared_parameters(instances).join(parameters, "parameter_id", "inner").select(
        "instance_id", "parameter_id", "name", "unit", "min_value", "max_value"
    )


def series_catalog(projects: DataFrame, instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every declared (project, instance, parameter); a shared instance appears once per project."""
    members = project_members(projects).join(instances.select("instance_id"), "instance_id", "inner")
    metrics = declared_parameters(instances).join(parameters.select("parameter_id"), "parameter_id", "inner")
    return members.join(metrics, "instance_id", "inner").select("project_id", "instance_id", "parameter_id")


def declared_series(projects: DataFrame, instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Distinct (instance_id, parameter_id) of the series catalog."""
    return series_catalog(projects, instances, parameters).select("instance_id", "parameter_id").distinct()


def sample_grid(
    projects: DataFrame,
    instances: DataFrame,
    parameters: DataFrame,
    start: datetime | str,
    end: datetime | str,
) -> DataFrame:
    """Every expected minute slot [start, end) of every declared series.

    Each series row generates its own minutes with `sequence`, so the work is spread over the
    series' partitions and no cross join is planned.
    """
    start_ts, end_ts = as_utc(start), as_utc(end)
    if not start_ts < end_ts:
        raise ValueError("sample_grid needs start < end")
    minutes = F.sequence(
        F.lit(start_ts), F.lit(end_ts) - F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 1 MINUTE")
    )
    series = declared_series(projects, instances, parameters)
    return series.select("instance_id", "parameter_id", F.explode(minutes).alias("time"))


def conform_instances(instances: DataFrame) -> DataFrame:
    """Instances with sorted, repeat-free parameter sets; a null list becomes empty."""
    return instances.select("instance_id", "name", as_set("parameters").alias("parameters"))


def conform_projects(projects: DataFrame) -> DataFrame:
    """Projects with sorted, repeat-free member sets; a null list becomes empty."""
    return projects.select("project_id", "name", as_set("instances").alias("instances"))


def catalog_snapshot(projects: DataFrame, instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Each known or listed instance with its projects, owner and declared parameters.

    parameter_ids are all it declares, known_parameter_ids those that `parameters` defines.
    """
    defined = declared_parameters(instances).join(parameters.select("parameter_id"), "parameter_id", "left_semi")
    known = defined.groupBy("instance_id").agg(F.array_sort(F.collect_list("parameter_id")).alias("known_parameter_ids"))
    listed = owners(projects).select("instance_id", "project_ids", F.col("project_id").alias("owner_project_id"))
    rows = conform_instances(instances).withColumnRenamed("parameters", "parameter_ids")
    both = rows.join(known, "instance_id", "left").join(listed, "instance_id", "full_outer")
    empty = F.array().cast("array<bigint>")
    return both.select(
        "instance_id",
        "name",
        F.coalesce("project_ids", empty).alias("project_ids"),
        "owner_project_id",
        F.coalesce("parameter_ids", empty).alias("parameter_ids"),
        F.coalesce("known_parameter_ids", empty).alias("known_parameter_ids"),
    )


def multi_project_instances(projects: DataFrame) -> DataFrame:
    """Instances listed by two or more projects, with the owner the rollups give them."""
    return (
        owners(projects)
        .where(F.col("projects") >= 2)
        .select("instance_id", "project_ids", F.col("project_id").alias("owner_project_id"))
    )


def upsert_dimension(stored: DataFrame, rows: DataFrame, key: str, set_column: str | None = None) -> DataFrame:
    """Insert or replace catalog rows by id: each new row replaces the stored row with the
    same id, other ids keep theirs. The id set column of new rows is conformed (sorted,
    repeat-free, null as empty). Applying the same rows twice gives the same table."""
    new = rows
    if set_column is not None:
        new = new.withColumn(set_column, as_set(set_column))
    kept = stored.join(new.select(key), key, "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def apply_updates(
    stored: DataFrame, updates: DataFrame, key: str, set_column: str | None = None, at: datetime | str | None = None
) -> DataFrame:
    """A catalog table after its change feed (up to `at`): a change replaces the whole row of its id.

    A redelivered message (same update_id) counts once. Of an id's changes the one with the latest
    updated_at wins, ties to the larger update_id; new ids are inserted. The id set column is a
    sorted, repeat-free list in every row, changed or not; all else is copied unchanged.
    """
    feed = updates.dropDuplicates(["update_id"])
    if at is not None:
        feed = feed.where(F.col("updated_at") <= F.lit(as_utc(at)))
    w = Window.partitionBy(key).orderBy(F.desc("updated_at"), F.desc("update_id"))
    changes = feed.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*stored.columns)
    if set_column is not None:
        stored = stored.withColumn(set_column, as_set(set_column))
    return upsert_dimension(stored, changes, key, set_column)


def apply_project_updates(
    projects: DataFrame, updates: DataFrame, at: datetime | str | None = None
) -> DataFrame:
    """Projects after the change feed (up to `at`), with their members as sets."""
    return apply_updates(projects.select("project_id", "name", "instances"), updates, "project_id", "instances", at)


#: When the ownership that the snapshot gives begins.
ALWAYS = "0001-01-01"


def owner_history(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Per machine, its owner from each change of owner on: (instance_id, since, project_id,
    from_project_id). A machine that no project lists then has a null project_id.

    A project's list holds from its update to the project's next one; the snapshot's lists hold
    from the start. At each time when a list with the machine begins or ends, its owner is the
    lowest project whose list holds then.
    """
    start = F.lit(ALWAYS).cast("timestamp")
    feed = updates.dropDuplicates(["update_id"]).select("project_id", "instances", "updated_at", "update_id")
    versions = projects.select("project_id", "instances", start.alias("updated_at"), F.lit(None).cast("long").alias("update_id")).union(feed)
    by_time = Window.partitionBy("project_id", "updated_at").orderBy(F.desc("update_id"))
    last = versions.withColumn("_n", F.row_number().over(by_time)).where("_n = 1")
    until = F.lead("updated_at").over(Window.partitionBy("project_id").orderBy("updated_at"))
    held = last.withColumn("until", until).select(
        "project_id", F.explode(as_set("instances")).alias("instance_id"), F.col("updated_at").alias("begin"), "until"
    )
    # Versions in a row that keep the machine are one period, so only real changes are compared below.
    per_member = Window.partitionBy("project_id", "instance_id").orderBy("begin")
    joins = (~F.lag("until").over(per_member).eqNullSafe(F.col("begin"))).cast("int")
    stays = held.withColumn("joins", joins).withColumn("stay", F.sum("joins").over(per_member))
    last_until = F.when(F.count_if(F.col("until").isNull()) == 0, F.max("until"))
    held = stays.groupBy("project_id", "instance_id", "stay").agg(F.min("begin").alias("begin"), last_until.alias("until"))
    times = held.select("instance_id", F.explode(F.array("begin", "until", start)).alias("since")).where("since is not null").distinct()
    holds = (F.col("begin") <= F.col("since")) & (F.col("until").isNull() | (F.col("since") < F.col("until")))
    owner = times.join(held, "instance_id").groupBy("instance_id", "since").agg(
        F.min(F.when(holds, F.col("project_id"))).alias("project_id")
    )
    before = F.lag("project_id").over(Window.partitionBy("instance_id").orderBy("since"))
    changed = owner.withColumn("from_project_id", before)
    return changed.where((F.col("since") == start) | ~F.col("from_project_id").eqNullSafe(F.col("project_id")))


def owner_changes(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """When each machine's owner project changes under the change feed, and from which to which."""
    changes = owner_history(projects, updates).where(F.col("since") > F.lit(ALWAYS).cast("timestamp"))
    return changes.select("instance_id", F.col("since").alias("changed_at"), "from_project_id", F.col("project_id").alias("to_project_id"))


def attach_owner_at(rows: DataFrame, history: DataFrame, at: Column, on_orphan: str = "fail") -> DataFrame:
    """Like `attach_owner`, with the project that owned the instance at the time `at` of the row."""
    until = F.lead("since").over(Window.partitionBy("instance_id").orderBy("since"))
    periods = history.select("instance_id", "project_id", "since", until.alias("until")).where("project_id is not null").alias("p")
    timed = rows.withColumn("_at", at).alias("r")
    then = (F.col("r.instance_id") == F.col("p.instance_id")) & (F.col("_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("_at") < F.col("until"))
    )
    owned = timed.join(periods, then, "left").select("r.*", "p.project_id").drop("_at")
    return _owned(owned, on_orphan)


def membership_as_of(projects: DataFrame, updates: DataFrame, at: datetime | str) -> DataFrame:
    """(project_id, instance_id) membership in effect at `at`, flagging the owning project."""
    members = project_members(apply_project_updates(projects, updates, at))
    w = Window.partitionBy("instance_id")
    return members.select(
        "project_id", "instance_id", (F.col("project_id") == F.min("project_id").over(w)).alias("owner")
    )
