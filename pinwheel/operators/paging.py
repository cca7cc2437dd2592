"""Paging and sampling over a stated row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel.storage import checkpoint_root


def with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``, the zero-based rank of each row in ``order`` (which must be total).

    The rows are range-partitioned and sorted; ``monotonically_increasing_id`` then numbers each sorted partition
    in order, and per-partition row counts turn those numbers into global positions. Only one count per partition
    is combined on one task, never the rows themselves. The numbered rows are checkpointed first, so the counts
    and the rows they offset come from one computation (adaptive execution could otherwise split the sorted data
    differently in two branches of the plan).
    """
    checkpoint_root(df.sparkSession)
    numbered = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a size bound that does not grow with the rows, so broadcasting it is safe.
    starts = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    return (
        numbered.join(F.broadcast(starts), "_pid")
        .withColumn("position", (F.col("_start") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_start")
    )


def page(df: DataFrame, order: list[Column], offset: int, limit: int, deep: bool = False) -> DataFrame:
    """Rows ``offset`` to ``offset + limit - 1`` (zero-based) of ``df`` in ``order``, with their ``position``.

    An offset at or past the end gives no rows; an offset never wraps around to earlier rows. The page is a top-k read:
    every task keeps only its first ``offset + limit`` rows in order, and only those are numbered together. For pages
    far into a large table pass ``deep``, which numbers the whole table in parallel and gives the same rows.
    """
    if not deep:
        top = df.orderBy(*order).limit(offset + limit)
        numbered = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
        return numbered.filter(F.col("position") >= offset)
    positioned = with_position(df, order)
    return positioned.filter((F.col("position") >= offset) & (F.col("position") < offset + limit))


def sample_positions(spark: SparkSession, draws: int, population: int, seed: int) -> DataFrame:
    """``draws`` rows (``draw`` 1..n) each with a ``position`` drawn uniformly from 0..population-1.

    Each draw hashes (seed, draw) with a 64-bit hash, so the sample is reproducible and computed in parallel.
    """
    d = spark.range(1, draws + 1).withColumnRenamed("id", "draw")
    h = F.xxhash64(F.lit(seed), F.col("draw"))
    return d.select("draw", F.pmod(h, F.lit(population)).cast("bigint").alias("position"))
