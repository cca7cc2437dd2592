"""Jobs that keep the serving tables current and check them against each other, the topic and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.functions.text import ARCHIVE_FOLDER
from pinwheel.operators.cleaning import parse_messages
from pinwheel.operators.merge import compare_by_key
from pinwheel.plans.archive import archive_objects, clean_archive
from pinwheel.plans.ingest import validate_post_bodies
from pinwheel.plans.topic import current_posts, post_records
from pinwheel.schema import KEYED_TABLE, KEYED_VALUE_COLUMNS
from pinwheel.sources.archive import json_objects
from pinwheel.sources.tables import new_table, read_table, written

_KEYED_PAIRS = [(c, c, c) for c in KEYED_VALUE_COLUMNS]
# Columns the keyed and relational serving tables share, as (keyed name, keyed column, relational column).
_SERVING_PAIRS = [
    (c, c, {"index_var": "index", "tag_list_count": "number_of_tags"}.get(c, c)) for c in KEYED_VALUE_COLUMNS
]

# Equivalent SQL over views named like the tables (DuckDB dialect), used to test the jobs.
SERVING_TABLES_AGREEMENT_SQL = """
SELECT unique_id, list_filter([
    CASE WHEN s.category IS DISTINCT FROM r.category THEN 'category' END,
    CASE WHEN s.title IS DISTINCT FROM r.title THEN 'title' END,
    CASE WHEN s.description IS DISTINCT FROM r.description THEN 'description' END,
    CASE WHEN s.index_var IS DISTINCT FROM r.index THEN 'index_var' END,
    CASE WHEN s.follower_count IS DISTINCT FROM r.follower_count THEN 'follower_count' END,
    CASE WHEN s.tag_list IS DISTINCT FROM r.tag_list THEN 'tag_list' END,
    CASE WHEN s.is_image_or_video IS DISTINCT FROM r.is_image_or_video THEN 'is_image_or_video' END,
    CASE WHEN s.image_src IS DISTINCT FROM r.image_src THEN 'image_src' END,
    CASE WHEN s.downloaded IS DISTINCT FROM r.downloaded THEN 'downloaded' END,
    CASE WHEN s.save_location IS DISTINCT FROM r.save_location THEN 'save_location' END,
    CASE WHEN s.tag_list_count IS DISTINCT FROM r.number_of_tags THEN 'tag_list_count' END
  ], lambda x: x IS NOT NULL) AS columns
FROM pin_store AS s JOIN pin_rows AS r USING (unique_id)
WHERE len(columns) > 0
"""


def keyed_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every key of the keyed table and the topic's current posts as insert, update, same or absent."""
    current = current_posts(spark, data_dir)
    stored = read_table(spark, data_dir, "pin_store")
    joined = compare_by_key(current, stored, "unique_id", _KEYED_PAIRS, "full")
    change = (
        F.when(F.col("in_right").isNull(), "insert")
        .when(F.col("in_left").isNull(), "absent")
        .when(F.size("differing") == 0, "same")
        .otherwise("update")
    )
    return joined.select(
        "unique_id",
        change.alias("change"),
        F.when(change == "update", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("differing"),
    )


def topic_upsert_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest cleaned record from the topic into the keyed table and read the table back."""
    store = new_table(spark, "post_store", KEYED_TABLE, ["unique_id"])
    store.append(read_table(spark, data_dir, "pin_store"))
    store.upsert(written(current_posts(spark, data_dir), "current_posts"))
    return store.read()


def serving_tables_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts held by both serving tables whose shared columns disagree, with the differing column names."""
    stored = read_table(spark, data_dir, "pin_store")
    rows = read_table(spark, data_dir, "pin_rows")
    joined = compare_by_key(stored, rows, "unique_id", _SERVING_PAIRS, "inner")
    return joined.filter(F.size("differing") > 0).select("unique_id", F.col("differing").alias("columns"))


def _archived_as(unique_id: str) -> Column:
    """The archive key that holds a post, whatever characters its id has."""
    return F.concat(F.lit(ARCHIVE_FOLDER + "/"), F.col(unique_id), F.lit(".json"))


def route_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts on which the batch route (archive, then clean) and the stream route (topic, latest, clean) differ."""
    stream_side = current_posts(spark, data_dir)
    objects = json_objects(archive_objects(spark, data_dir))
    batch = clean_archive(objects)
    batch_side = batch.filter(
        F.col("unique_id").isNotNull() & (F.col("object_key") == _archived_as("unique_id"))
    ).drop("object_key")
    joined = compare_by_key(stream_side, batch_side, "unique_id", _KEYED_PAIRS, "inner")
    return joined.filter(F.size("differing") > 0).select("unique_id", F.col("differing").alias("columns"))


def post_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every source post got to: accepted requests, topic deliveries, archive object and serving tables."""
    source = read_table(spark, data_dir, "pin_source").select("unique_id")
    requests = (
        validate_post_bodies(spark, data_dir)
        .groupBy("unique_id")
        .agg(F.count_if("accepted").alias("requests"))
    )
    deliveries = (
        parse_messages(post_records(spark, data_dir), fields=["unique_id"])
        .groupBy("unique_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    archived = (
        archive_objects(spark, data_dir)
        .select(F.col("object_key").alias("_key"))
        .distinct()
        .withColumn("archived", F.lit(True))
    )
    in_store = read_table(spark, data_dir, "pin_store").select("unique_id").distinct().withColumn("in_store", F.lit(True))
    in_rows = read_table(spark, data_dir, "pin_rows").select("unique_id").distinct().withColumn("in_rows", F.lit(True))
    joined = (
        source.join(requests, "unique_id", "left")
        .join(deliveries, "unique_id", "left")
        .withColumn("_key", _archived_as("unique_id"))
        .join(archived, "_key", "left")
        .join(in_store, "unique_id", "left")
        .join(in_rows, "unique_id", "left")
    )
    return joined.select(
        "unique_id",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("archived", F.lit(False)).alias("archived"),
        F.coalesce("in_store", F.lit(False)).alias("in_store"),
        F.coalesce("in_rows", F.lit(False)).alias("in_rows"),
    )


def route_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyed-table column, how many posts held by both routes (archive then clean, topic then latest
    then clean) disagree on it, to show which cleaning input drifts between the routes most."""
    return (
        route_agreement(spark, data_dir)
        .select(F.explode("columns").alias("column"))
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
