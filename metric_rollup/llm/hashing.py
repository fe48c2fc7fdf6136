"""SHA-256 over the joined rows of a group, without gathering the group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def row_digests(rows: DataFrame, separator: str) -> DataFrame:
    """A digest of the text of each group: the first column, which names the group, and sha256.

    The second column's values are joined by the separator. A group's rows must follow each other in
    order in one partition, as after `repartition` and `sortWithinPartitions`. Null is a group too.
    """
    name, between = rows.columns[0], separator.encode()
    kind = rows.schema[0].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, current = None, None
        for batch in batches:
            names, digests = [], []
            for of, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is not None and of == group:
                    current.update(between)
                else:
                    if current is not None:
                        names.append(group)
                        digests.append(current.hexdigest())
                    group, current = of, hashlib.sha256()
                current.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema[0].type), pa.array(digests, pa.string())], [name, "sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([group], batch.schema[0].type), pa.array([current.hexdigest()])], [name, "sha256"])

    return rows.mapInArrow(digest, f"`{name}` {kind}, sha256 string")
