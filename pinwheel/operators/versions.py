"""The history of keyed records: which states a key went through, and over which part of the log each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets in one block. A key's records are put in order block by block, so a key that holds a large part of the log is
# spread over tasks.
BLOCK_OFFSETS = 1_000_000


def block_runs(records: DataFrame, key: str, order: str, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Runs of equal neighbouring states of each key within blocks of ``order``.

    One row per run: ``key``, ``_block``, ``_run`` (from 1), ``_from`` (its first ``order``), ``_rows`` and ``_state``, a
    struct of all other columns. ``order`` must be unique per key. NULL equals NULL.
    """
    state = [c for c in records.columns if c not in (key, order)]
    ordered = Window.partitionBy(key, "_block").orderBy(order)
    rows = records.select(
        key, order, F.floor(F.col(order) / block).alias("_block"), F.struct(*state).alias("_state")
    ).withColumn("_changed", (~F.col("_state").eqNullSafe(F.lag("_state").over(ordered))).cast("bigint"))
    runs = rows.withColumn("_run", F.sum("_changed").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(key, "_block", "_run").agg(
        F.min(order).alias("_from"), F.count(F.lit(1)).alias("_rows"), F.min_by("_state", order).alias("_state")
    )


def join_runs(runs: DataFrame, key: str) -> DataFrame:
    """The runs of ``block_runs`` as versions: a run that goes on in the next block becomes one.

    One row per version: ``key``, ``version`` (from 1), ``valid_from``, ``valid_to`` (where the next version starts, NULL for
    the latest), ``deliveries`` and the columns of the state. ``runs`` is read twice, so it should be a written table.
    """
    edges = runs.groupBy(key, "_block").agg(
        F.min_by("_state", "_run").alias("_first"), F.max_by("_state", "_run").alias("_last"), F.max("_run").alias("_runs")
    )
    # One row per key and block.
    blocks = Window.partitionBy(key).orderBy("_block")
    new = F.col("_runs") - F.col("_first").eqNullSafe(F.lag("_last").over(blocks)).cast("bigint")
    shifts = edges.withColumn("_new", new).select(
        key,
        "_block",
        (F.sum("_new").over(blocks.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_runs")).alias("_shift"),
    )
    numbered = runs.join(shifts, [key, "_block"]).withColumn("version", F.col("_run") + F.col("_shift"))
    # Every run also tells the version before it where it ended.
    own = F.struct("version", F.col("_from").alias("start"), F.lit(None).cast("bigint").alias("end"), "_rows", "_state")
    before = F.struct(
        (F.col("version") - 1).alias("version"),
        F.lit(None).cast("bigint").alias("start"),
        F.col("_from").alias("end"),
        F.lit(0).cast("bigint").alias("_rows"),
        F.lit(None).cast(runs.schema["_state"].dataType).alias("_state"),
    )
    versions = (
        numbered.select(key, F.inline(F.array(own, before)))
        .filter("version > 0")
        .groupBy(key, "version")
        .agg(
            F.min("start").alias("valid_from"),
            F.min("end").alias("valid_to"),
            F.sum("_rows").alias("deliveries"),
            F.min_by("_state", "start").alias("_state"),
        )
    )
    return versions.select(key, "version", "valid_from", "valid_to", "deliveries", "_state.*")


def with_previous(records: DataFrame, key: str, order: str, value: str, block: int = BLOCK_OFFSETS) -> DataFrame:
    """``records`` with ``previous``: the ``value`` of the key's record before, in ``order``; NULL for its first record.

    ``order`` must be unique per key and ``value`` not NULL. ``records`` are read twice.
    """
    inside = Window.partitionBy(key, "_block").orderBy(order)
    rows = records.withColumn("_block", F.floor(F.col(order) / block))
    ends = rows.groupBy(key, "_block").agg(F.max_by(value, order).alias("_end"))
    # One row per key and block. The first record of a block follows the last one of the key's block before.
    before = F.lag("_end").over(Window.partitionBy(key).orderBy("_block"))
    ends = ends.select(key, "_block", before.alias("_before"))
    return (
        rows.withColumn("previous", F.lag(value).over(inside))
        .join(ends, [key, "_block"])
        .withColumn("previous", F.coalesce("previous", "_before"))
        .drop("_block", "_before")
    )
