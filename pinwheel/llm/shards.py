"""Cutting a table into contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel.llm.tables import column, settled, whole_row
from pinwheel.sources.tables import read_table

SHARDS = 16


def balanced_shards(df: DataFrame, order: list[str], size: Column, shards: int) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    The rows in ``order`` form one line of bytes. A row belongs to the shard in whose equal part of the line its
    middle lies, so every shard is a contiguous run of rows, and its size misses the equal share by no more than
    half of the rows at its two ends. ``size`` must not be negative; a null size counts as 0. Rows that are equal in
    ``order`` may stand either way round. An empty table gives an empty result, and columns of ``df`` named ``shard``
    or ``slot`` are replaced.

    The rows are range-partitioned once. Each partition adds up its own sizes, and only its total takes part in the
    global prefix sum, so neither the driver nor any task sees all rows, and a value of ``order`` that very many rows
    share is spread over partitions by the rows' own numbers.
    """
    keys = [f"key{i}" for i in range(len(order))] + ["tie"]
    line = (
        df.select(
            whole_row(df, "shard", "slot"),
            F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
            *[column(c).alias(key) for c, key in zip(order, keys)],
            F.monotonically_increasing_id().alias("tie"),
        )
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number"))
    )
    line = settled(line, "shards")

    # One row per partition, whatever the number of rows in the table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = line.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    parts = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("bytes").over(Window.partitionBy()), F.lit(1)).alias("total"),
    )
    in_part = Window.partitionBy("part").orderBy("number")
    placed = (
        line.withColumn("end", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.row_number().over(in_part))
        .join(parts, "part")
    )
    middle = 2 * (F.col("bytes_before") + F.col("end")) - F.col("size")
    placed = placed.select(
        "row",
        F.least(F.floor(middle * shards / (2 * F.col("total"))), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("place") - 1).alias("place"),
    )
    # One row per shard.
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, by UTF-8 bytes (plus one for the separator) in the order of the ids."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = balanced_shards(documents, ["doc_id"], F.col("size"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
