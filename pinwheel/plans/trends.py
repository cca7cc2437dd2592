"""How the posts of each category develop: a daily report over the whole topic, and a live board that a stream keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.functions import follower_count_legacy
from pinwheel.functions.text import plain_label
from pinwheel.operators.cleaning import parse_messages
from pinwheel.operators.keys import latest_per_key, salted_lookup
from pinwheel.operators.versions import with_previous
from pinwheel.schema import RAW_FIELDS
from pinwheel.sources.tables import KeyedTable, new_table, written
from pinwheel.sources.topic import POST_TOPIC, topic_log_of
from pinwheel.storage import run_folder
from pinwheel.streaming.writers import BatchFn, finish, persisted, start

HOUR, DAY = 3_600, 86_400


def _utc_step(time: str, seconds: int) -> Column:
    """Number of whole hours or days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000)).cast("int")


def category_reach(records: DataFrame) -> DataFrame:
    """Per UTC day and category, the posts that it holds at the end of the day and the followers that they reach.

    ``records`` is the envelope of the topic. A post's state at the end of a day is its record with the highest offset so
    far; a record that arrives late thus changes nothing if a later one was already in. Days without records are reported
    too, from the first record to the last.
    """
    posts = parse_messages(records, keep=["offset", "timestamp"], fields=["unique_id", "category", "follower_count"])
    states = posts.filter(F.col("unique_id").isNotNull()).select(
        "unique_id",
        "offset",
        _utc_step("timestamp", DAY).alias("day"),
        plain_label("category").alias("category"),
        F.coalesce(follower_count_legacy("follower_count").cast("bigint"), F.lit(0)).alias("followers"),
    )
    # Only the last record of a post's day can be its state at the day's end.
    daily = written(latest_per_key(states, ["unique_id", "day"], "offset"), "daily_posts")
    last_day = daily.agg(F.max("day")).first()[0]

    by_day = Window.partitionBy("unique_id").orderBy("day")
    highest = F.max("offset").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    changes = daily.withColumn("highest", highest).filter("highest IS NULL OR offset > highest")
    # Each state adds to its category from its day on, and takes itself out again on the day of the next one.
    end = F.lead("day").over(by_day)
    deltas = changes.withColumn("end", end).select(
        "category",
        F.inline(
            F.array(
                F.struct("day", F.lit(1).alias("posts"), "followers"),
                F.struct(F.col("end").alias("day"), F.lit(-1).alias("posts"), (-F.col("followers")).alias("followers")),
            )
        ),
    )
    deltas = deltas.filter("day IS NOT NULL").groupBy("category", "day").agg(
        F.sum("posts").alias("posts"), F.sum("followers").alias("followers")
    )
    # One row per category and day from here on.
    in_category = Window.partitionBy("category").orderBy("day")
    so_far = in_category.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("day").over(in_category) - 1, F.lit(last_day))
    levels = deltas.select(
        "category",
        F.sequence("day", until).alias("days"),
        F.sum("posts").over(so_far).alias("posts"),
        F.sum("followers").over(so_far).alias("followers"),
    )
    return levels.filter("posts > 0").select(
        F.explode("days").alias("day"), "category", "posts", "followers"
    ).withColumn("day", F.date_from_unix_date("day"))


def daily_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts each category holds at the end of each day, and how many followers they reach."""
    log = topic_log_of(data_dir)
    return category_reach(log.read(spark, POST_TOPIC, "earliest", log.end_offsets(spark, POST_TOPIC)))


# The last record of each post, and the last one before the micro-batch that brought it.
SEEN_POSTS = (
    T.StructType()
    .add("unique_id", "string")
    .add("offset", "long")
    .add("content", "string")
    .add("batch", "long")
    .add("earlier_offset", "long")
    .add("earlier_content", "string")
)
# What each micro-batch adds to the board.
BOARD = (
    T.StructType()
    .add("batch", "long")
    .add("place", "string")
    .add("hour", "timestamp")
    .add("category", "string")
    .add("new_posts", "long")
    .add("changed", "long")
    .add("repeats", "long")
)


def count_activity(seen: KeyedTable, board: KeyedTable) -> BatchFn:
    """Writer that compares each record with its post's record before and adds the counts to the board.

    The log must deliver a post's records in the order of their offsets, as Kafka does; what lies below a post's last offset
    is a copy. A batch that runs again starts from the posts as they were before it and replaces its own counts. Both tables
    belong to one checkpoint.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        stored = seen.alike(batch.withColumn("part", seen.part))
        if stored is None:
            return
        again = F.col("batch") == batch_id
        before = stored.select(
            "unique_id",
            F.when(again, F.col("earlier_offset")).otherwise(F.col("offset")).alias("earlier_offset"),
            F.when(again, F.col("earlier_content")).otherwise(F.col("content")).alias("earlier_content"),
        )
        known = salted_lookup(batch, before, "unique_id")
        new = known.filter("earlier_offset IS NULL OR offset > earlier_offset")
        new = new.dropDuplicates(["unique_id", "offset"]).persist()
        compared = with_previous(new, "unique_id", "offset", "content")
        previous = F.coalesce("previous", "earlier_content")
        counts = compared.groupBy("hour", "category").agg(
            F.count_if(previous.isNull()).alias("new_posts"),
            F.count_if(previous != F.col("content")).alias("changed"),
            F.count_if(previous == F.col("content")).alias("repeats"),
        ).persist()
        place = F.to_json(F.struct("hour", "category"))
        board.upsert(counts.select(F.lit(batch_id).alias("batch"), place.alias("place"), *counts.columns))
        # Looking up the stored posts anew would refresh their table, and with it drop what is kept of ``new``.
        seen.upsert(latest_per_key(new, "unique_id", "offset").withColumn("batch", F.lit(batch_id)), stored)
        counts.unpersist()
        new.unpersist()

    return run


def live_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post topic into hourly counts of new posts, changed posts and mere repeats per category."""
    stream = topic_log_of(data_dir).read_stream(spark, POST_TOPIC, "earliest")
    posts = parse_messages(stream, keep=["offset", "timestamp"]).filter(F.col("unique_id").isNotNull())
    records = posts.select(
        "unique_id",
        "offset",
        F.timestamp_seconds(_utc_step("timestamp", HOUR) * HOUR).alias("hour"),
        plain_label("category").alias("category"),
        F.sha2(F.to_json(F.struct(*RAW_FIELDS)), 256).alias("content"),
    )
    seen = new_table(spark, "seen_posts", SEEN_POSTS, ["unique_id"])
    board = new_table(spark, "activity_board", BOARD, ["batch", "place"], F.col("batch").cast("string"))
    writer = records.writeStream.foreachBatch(persisted(count_activity(seen, board)))
    finish(start(writer, run_folder(spark, "activity")))
    return board.read().groupBy("hour", "category").agg(
        *[F.sum(c).alias(c) for c in ("new_posts", "changed", "repeats")]
    )
