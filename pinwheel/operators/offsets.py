"""Offset bookkeeping for topic partitions: gaps in a log and committed progress of stream queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket when finding gaps. A bucket's offsets are ordered inside one task, so this bounds the rows any
# one task handles whatever the size of a partition.
GAP_BUCKET = 1 << 20


def offset_gaps(envelopes: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Missing offsets between neighbouring present offsets of each (topic, partition).

    Offsets are cut into buckets of ``bucket`` consecutive values. Gaps inside a bucket come from ordering that
    bucket's offsets; gaps between buckets come from each non-empty bucket's first and last offsets, ordered per
    partition. That second step sees one row per bucket, so no task ever holds a whole partition.
    """
    # Copies are removed before anything is grouped by bucket (the distinct combines them on the map side), so a
    # record delivered very many times never piles up in one task; a bucket then holds at most `bucket` offsets.
    present = (
        envelopes.select("topic", "partition", "offset", F.floor(F.col("offset") / bucket).alias("_bucket"))
        .distinct()
        .repartition("topic", "partition", "_bucket")
    )
    inner = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    within = present.select(
        "topic", "partition", F.lag("offset").over(inner).alias("_a"), F.col("offset").alias("_b")
    )
    ends = present.groupBy("topic", "partition", "_bucket").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    outer = Window.partitionBy("topic", "partition").orderBy("_bucket")
    across = ends.select("topic", "partition", F.lag("_hi").over(outer).alias("_a"), F.col("_lo").alias("_b"))
    pairs = within.unionByName(across).filter(F.col("_a").isNotNull() & (F.col("_b") > F.col("_a") + 1))
    return pairs.select(
        "topic",
        "partition",
        (F.col("_a") + 1).alias("gap_start"),
        (F.col("_b") - 1).alias("gap_end"),
        (F.col("_b") - F.col("_a") - 1).alias("missing"),
    )


def resume_offsets(progress: DataFrame, query_name: str, topic: str) -> DataFrame:
    """Per partition, the offset a query resumes from: the largest committed end offset of that query and topic.

    A batch committed twice (a re-run) has the same offsets both times, so it changes nothing.
    """
    return (
        progress.filter((F.col("query_name") == query_name) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max("end_offset").alias("offset"))
    )


def resume_positions(progress: DataFrame, query_name: str, topic: str) -> dict[int, int]:
    """``resume_offsets`` as a {partition: offset} map; one row per topic partition reaches the driver."""
    return {int(r["partition"]): int(r["offset"]) for r in resume_offsets(progress, query_name, topic).collect()}
