"""Exact deduplication by merging sorted digest runs in a tree of exchanges.

Every partition first reduces its documents to a run: one row per distinct text, sorted by digest,
with the smallest doc_id and the number of copies. In each round, partitions exchange runs in pairs
so that either takes over half of the digests, and merge what they get. A round settles one bit of
the number of the partition where a digest belongs; after the last round each partition holds all
copies of its digests. A text with very many copies costs each partition one
row per round, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_rollup.llm.frames import documents, take
from metric_rollup.session import materialize

#: What one space replaces before texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
RUN = "digest binary, length int, keep_id long, copies long, place int"


def normalised(text: Column) -> Column:
    """A text with its white space normalised; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_sha256(text: Column) -> Column:
    """The digest that `exact_duplicates` gives for a text."""
    return F.sha2(normalised(text), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, length) of each text with its white space normalised; null counts as empty."""
    text = normalised(F.col("text"))
    return take(docs, "doc_id", "text").select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("length")
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text: digest, length, keep_id (the smallest doc_id) and copies.

    Texts count as equal when both their SHA-256 digest and their length agree, which is checked
    at every merge. Null doc_ids count as copies and are kept only if a text has no other.
    """
    wanted = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, (wanted - 1).bit_length())  # one at least, as runs start out in any number of partitions
    places = 1 << rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(places)).cast("int")
    runs = _merged(digests.select(
        "digest", "length", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"),
        F.pmod(F.spark_partition_id(), F.lit(places)).alias("place"),
    ))
    for bit in range(rounds):
        settled = F.col("place").bitwiseAND(~(1 << bit)).bitwiseOR(home.bitwiseAND(1 << bit))
        runs = _merged(runs.withColumn("place", settled).repartitionById(places, "place"))
    return runs.drop("place")


def _merged(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs that lie in each partition into one."""
    order = ["digest", "length", F.col("keep_id").asc_nulls_last()]
    return runs.sortWithinPartitions(*order).mapInArrow(_fold, RUN)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold neighbouring rows of one text into one; a text may go on in the next batch."""
    last = None
    for batch in batches:
        batch = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)  # any column may be null here
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        folded = table.group_by(["digest", "length"], use_threads=False).aggregate(
            [("keep_id", "min"), ("copies", "sum"), ("place", "min")]
        ).rename_columns(["digest", "length", "keep_id", "copies", "place"]).combine_chunks()
        whole = folded.to_batches()[0] if folded.num_rows else batch
        if whole.num_rows > 1:
            yield whole.slice(0, whole.num_rows - 1)
        last = whole.slice(whole.num_rows - 1) if whole.num_rows else last
    if last is not None:
        yield last


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays for each document, one row per row of `docs`.

    Returns doc_id, keep_id (the smallest doc_id with an equal text), group_size (rows with that
    text), kept and text_sha256 (of the text with white space normalised). Null and empty texts
    are equal. Rows with a repeated doc_id share one decision.
    """
    digests = materialize(text_digests(docs), "digests")
    runs = merge_runs(digests)
    return digests.join(runs, ["digest", "length"]).select(
        "doc_id", "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(documents(spark, tables_dir))
