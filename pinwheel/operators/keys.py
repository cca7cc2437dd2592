"""Operators over a record key: keep the latest record, profile repeats, find what a primary key refuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows above which one key counts as hot when joining: its rows are then split over several tasks.
HOT_KEY_ROWS = 1_000_000


def latest_per_key(df: DataFrame, key: str | list[str], order: str | list[str]) -> DataFrame:
    """Keep, for each key, the row that sorts last by ``order`` (rows with NULL keys are left to the caller).

    Written as ``row_number() == 1`` so that Spark plans a ``WindowGroupLimit`` on both sides of the shuffle: each
    task keeps only its best row per key before exchanging, so a key holding a large share of the rows costs no
    more shuffle than any other. The ordering must be unique per key for the result to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).desc_nulls_last() for o in orders])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def salted_lookup(
    big: DataFrame, facts: DataFrame, key: str, salts: int = 32, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left-join ``facts`` (at most one row per key) onto ``big`` by ``key``, splitting hot keys over tasks.

    A key with more than ``hot_rows`` rows in ``big`` is hot: its rows are spread over ``salts`` salt values and
    its fact row is copied once per salt, so no task receives all of a hot key's rows. Hot keys number at most
    (rows of ``big``) / ``hot_rows``, so the list of them is short enough to broadcast; other keys join unsalted.
    """
    hot = (
        big.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > hot_rows)
        .select(key, F.lit(True).alias("_hot"))
    )
    salted = big.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))).otherwise(0),
    )
    copies = facts.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted.drop("_hot").join(copies.drop("_hot"), [key, "_salt"], "left").drop("_salt")


def keyed_conflicts(df: DataFrame, key: str, order: str, stored_keys: DataFrame) -> DataFrame:
    """Rows a primary key on ``key`` would refuse when ``df`` is appended in ``order`` to a table holding
    ``stored_keys``, each with the first reason: 'null_key', 'stored' (key already in the table) or 'repeat'
    (an earlier row has the key).
    """
    first = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_first"))
    stored = stored_keys.select(F.col(key)).distinct().withColumn("_stored", F.lit(True))
    facts = first.join(stored, key, "full")
    named = salted_lookup(df.filter(F.col(key).isNotNull()), facts, key).select(
        order,
        key,
        F.when(F.col("_stored"), "stored").when(F.col(order) > F.col("_first"), "repeat").alias("reason"),
    )
    # NULL keys need no facts, so their rows stay where they are, however many there are.
    unnamed = df.filter(F.col(key).isNull()).select(order, key, F.lit("null_key").alias("reason"))
    return named.filter(F.col("reason").isNotNull()).unionByName(unnamed)
