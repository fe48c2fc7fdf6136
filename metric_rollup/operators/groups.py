"""Projects linked through shared machines: connected components of the membership graph.

The graph links each project to the lowest project that lists the same machine, so a machine
listed by many projects costs one link per project, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.operators.catalog import project_members
from metric_rollup.operators.components import connected_components


def linked_project_groups(projects: DataFrame) -> DataFrame:
    """Each project with the smallest project_id of its component and the component size."""
    members = project_members(projects)
    lowest = members.groupBy("instance_id").agg(F.min("project_id").alias("_lowest"))
    groups = connected_components(members.join(lowest, "instance_id").select("project_id", "_lowest"))
    labels = projects.select("project_id").join(groups, F.col("project_id") == F.col("node"), "left").select(
        "project_id", F.coalesce("component", "project_id").alias("group_id")
    )
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("project_id", "group_id", "group_size")
