"""Id sets stored as lists: unordered, possibly repeating, possibly null (null means empty)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_set(col: Column | str) -> Column:
    """Sorted distinct ids; a null list becomes an empty array and null elements are dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_sort(F.array_distinct(F.array_compact(F.coalesce(c, F.array().cast("array<bigint>")))))


def set_contains(ids: Column | str, id_col: Column | str) -> Column:
    """Whether the id set holds the id; a null set holds nothing."""
    ids_c = F.col(ids) if isinstance(ids, str) else ids
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.array_contains(ids_c, id_c), F.lit(False))
