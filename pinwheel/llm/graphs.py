"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinwheel.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it is linked to, through others as well) of every node of
    ``links``, whose columns ``a`` and ``b`` are the two ends of each link.

    Two steps alternate until nothing changes. In the large-star step every node ties its larger neighbours to the
    smallest node that it sees; in the small-star step it does so with its smaller neighbours. The number of links never
    grows, and long chains shrink in few rounds. Every round's links are written to the checkpoint folder; only their
    number and a checksum come to the driver.
    """
    links = settled(links.select("a", "b").filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()

        # Now a > b in every link: a node's smaller neighbours are those it has as `a`.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = settled(small.filter("a <> b").distinct(), "links")
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b")).distinct()
