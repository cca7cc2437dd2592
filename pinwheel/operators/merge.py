"""Merging rows into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """The table after writing ``new`` into ``stored`` by ``key``: new rows replace stored rows entirely (NULLs
    included), stored keys not in ``new`` stay. ``new`` must hold one row per key; applying it twice changes nothing.
    """
    kept = stored.join(new.select(key), key, "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def insert_new(stored: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``new`` whose key the table does not hold yet: a stored row always wins."""
    return new.join(stored.select(key), key, "left_anti")


def differing_columns(left_prefix: str, right_prefix: str, pairs: list[tuple[str, str, str]]):
    """Array of names whose left and right values differ, NULL equal to NULL, in the order of ``pairs``.

    ``pairs`` holds (reported name, left column, right column) triples.
    """
    return F.filter(
        F.array(
            *[
                F.when(~F.col(left_prefix + lc).eqNullSafe(F.col(right_prefix + rc)), F.lit(name))
                for name, lc, rc in pairs
            ]
        ),
        lambda x: x.isNotNull(),
    )


def compare_by_key(left: DataFrame, right: DataFrame, key: str, pairs: list[tuple[str, str, str]], how: str):
    """Join two tables on ``key`` (``how`` = 'inner' or 'full') and add ``differing``, the unequal column names.

    Columns come out prefixed ``l_``/``r_``; ``in_left``/``in_right`` tell which side holds the key.
    """
    lcols = sorted({lc for _, lc, _ in pairs})
    rcols = sorted({rc for _, _, rc in pairs})
    lsel = left.select(F.col(key), *[F.col(c).alias("l_" + c) for c in lcols], F.lit(True).alias("in_left"))
    rsel = right.select(F.col(key), *[F.col(c).alias("r_" + c) for c in rcols], F.lit(True).alias("in_right"))
    joined = lsel.join(rsel, key, how)
    return joined.withColumn("differing", differing_columns("l_", "r_", pairs))
