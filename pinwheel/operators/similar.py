"""Rows whose sets of labels are most alike, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinwheel.operators.keys import latest_per_key, salted_lookup
from pinwheel.sources.tables import written

# Sets of at most so many labels are found by their subsets, of which each has up to 2 ** NARROW - 1.
NARROW = 10
# At most so many sets meet in one place because they share a subset.
CROWD = 100_000


def _subsets(labels: Column) -> Column:
    """Every subset of the labels but the empty one, as a size and a text."""
    start = F.array(F.struct(F.lit(0).alias("shared"), F.lit("").alias("part")))

    def doubled(found: Column, label: Column) -> Column:
        longer = F.transform(
            found, lambda s: F.struct((s.shared + 1).alias("shared"), F.concat(s.part, F.lit(","), label).alias("part"))
        )
        return F.concat(found, longer)

    return F.filter(F.aggregate(labels, start, doubled), lambda s: s.shared > 0)


def _ranked(df: DataFrame, key: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each key; Spark leaves out others before it shuffles."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= most).drop("_rank")


def _similarity(shared: str, size: str, other_size: str) -> Column:
    return F.col(shared) / (F.col(size) + F.col(other_size) - F.col(shared))


def _parts(narrow: DataFrame) -> DataFrame:
    """One row for each set and each of its subsets, the text ``part`` with its size ``shared``."""
    return narrow.select("set", "size", F.inline(_subsets(F.col("labels"))))


def _crowded_parts(narrow: DataFrame) -> DataFrame:
    """The rows of ``_parts`` whose subset over ``CROWD`` sets hold.

    Each label of such a subset is held as often, so only a set's frequent labels are combined.
    """
    labels = narrow.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("held"))
    frequent = labels.filter(F.col("held") > CROWD).agg(F.collect_list("label").alias("frequent"))
    reduced = narrow.crossJoin(F.broadcast(frequent)).withColumn("labels", F.array_intersect("labels", "frequent"))
    parts = _parts(reduced.filter(F.size("labels") > 0))
    crowded = parts.groupBy("part").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > CROWD)
    return parts.join(F.broadcast(crowded.select("part")), "part")


def _narrow_links(sets: DataFrame, most: int) -> DataFrame:
    """For each narrow set, at least its ``most`` most similar narrow sets, itself included.

    Of all sets that hold a subset, only the ``most`` smallest are kept, as they are the most similar to any set that
    shares just this subset with them. A set that is left out thus has ``most`` others before it. The work grows with the
    number of sets, not of pairs. The sets of a subset meet in one place, which takes one shuffle. Only a subset that over
    ``CROWD`` sets hold would be too much for that: such subsets are few, and their smallest sets are broadcast.
    """
    narrow = sets.filter(F.col("size") <= NARROW)
    smallest = [F.col("size"), F.col("set")]
    holder = F.struct(F.col("set").alias("near"), F.col("size").alias("near_size"))

    crowded = _crowded_parts(narrow)
    holders = _ranked(crowded, "part", smallest, most).groupBy("part").agg(F.collect_list(holder).alias("holders"))
    crowded = crowded.join(F.broadcast(holders), "part")

    others = _parts(narrow).join(F.broadcast(holders.select("part")), "part", "left_anti")
    same_part = Window.partitionBy("part")
    others = others.withColumn("_rank", F.row_number().over(same_part.orderBy(*smallest)))
    others = others.withColumn("holders", F.collect_list(F.when(F.col("_rank") <= most, holder)).over(same_part))

    met = others.drop("_rank").filter(F.size("holders") > 1).unionByName(crowded)
    links = met.select("set", "size", "shared", F.inline("holders"))
    links = links.select("set", "near", _similarity("shared", "size", "near_size").alias("similarity"))
    # A set of several rows links to itself, even if no other set shares a label with it.
    own = narrow.filter("rows > 1").select("set", F.col("set").alias("near"), F.lit(1.0).alias("similarity"))
    # Two sets meet in every subset that they share, and the largest one gives their similarity. A set has a bounded number
    # of links here, so they can be dealt out by the set alone, as the ranking needs them.
    return latest_per_key(links.unionByName(own).repartition("set"), ["set", "near"], "similarity")


def _wide_links(sets: DataFrame) -> DataFrame:
    """Every link between a wide set and any other, in both directions, by counting the labels that they share.

    This grows with the number of wide sets times that of the sets that share their labels.
    """
    labels = sets.select("set", "size", F.explode("labels").alias("label"))
    wide = labels.filter(F.col("size") > NARROW)
    others = labels.select(F.col("set").alias("near"), F.col("size").alias("near_size"), "label")
    links = wide.join(others, "label").groupBy("set", "size", "near", "near_size").agg(F.count(F.lit(1)).alias("shared"))
    similarity = _similarity("shared", "size", "near_size").alias("similarity")
    there = F.struct("set", "near", similarity)
    back = F.struct(F.col("near").alias("set"), F.col("set").alias("near"), similarity)
    return links.select(F.inline(F.when(F.col("near_size") <= NARROW, F.array(there, back)).otherwise(F.array(there))))


def most_similar(df: DataFrame, key: str, labels: str, most: int = 10) -> DataFrame:
    """For each row, the ``most`` other rows whose labels are most like its own, as (key, rank, other, similarity).

    ``key`` is unique and never NULL. ``labels`` is an array of different texts without commas. The similarity of two rows is
    the number of labels that both have, divided by that of all labels of the two. Rows that share no label aren't listed, so
    a row may have fewer others; one with NULL or no labels has none. Among equally similar rows the choice is open. What
    is read more than once is written first, and rows with equal labels are compared once.
    """
    rows = df.select(F.col(key).alias("key"), F.array_join(F.array_sort(labels), ",").alias("text"))
    rows = written(rows.filter("text != ''"), "labels")
    # One more than asked for, since a row may find itself.
    most += 1
    sets = _ranked(rows, "text", [F.col("key")], most).groupBy("text").agg(F.collect_list("key").alias("members"))
    sets = sets.select(
        F.monotonically_increasing_id().alias("set"),
        "text",
        F.split("text", ",").alias("labels"),
        F.size(F.split("text", ",")).alias("size"),
        F.size("members").alias("rows"),
        "members",
    )
    sets = written(sets, "label_sets")

    links = _narrow_links(sets, most).unionByName(_wide_links(sets))
    links = written(_ranked(links, "set", [F.col("similarity").desc(), F.col("near")], most), "label_links")
    # At most `most` sets with `most` members each meet in one row.
    members = salted_lookup(links, sets.select(F.col("set").alias("near"), "members"), "near")
    found = F.transform("members", lambda m: F.struct(F.col("similarity"), m.alias("other")))
    best = members.groupBy("set").agg(F.sort_array(F.flatten(F.collect_list(found)), asc=False).alias("best"))
    best = best.select("set", F.slice("best", 1, most).alias("best")).join(sets.select("set", "text"), "set")

    listed = salted_lookup(rows, best.select("text", "best"), "text")
    others = F.slice(F.filter("best", lambda o: o.other != F.col("key")), 1, most - 1)
    return listed.select(F.col("key").alias(key), F.posexplode(others).alias("place", "found")).select(
        key, (F.col("place") + 1).alias("rank"), "found.other", "found.similarity"
    )
