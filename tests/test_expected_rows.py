"""Listings, counts and profiles on a few rows made up for the test, with results worked out by hand."""

import datetime
import tempfile

from pyspark.sql import functions as F

from pinwheel.plans import archive, serving, source
from pinwheel.schema import KEYED_TABLE, RAW_FIELDS, RAW_POST, STREAM_TABLE
from pinwheel.sources.topic import in_offset_order

TIME = datetime.datetime(2026, 2, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archive_listings(spark):
    folder = tempfile.mkdtemp(prefix="pinwheel-rows-")
    keys = ["pins/", "pins/a.json", "pins/2025/b.json", "pins/2025/c.json", "pins2/a.json", "a.json"]
    objects = spark.createDataFrame([(k, n, TIME) for n, k in enumerate(keys)], "object_key string, size_bytes long, last_modified timestamp")
    objects.write.parquet(folder + "/archive_objects.parquet")
    listed = archive.archive_listing(spark, folder).select("object_key", "size_bytes")
    assert rows_of(listed) == [("pins/2025/b.json", 2), ("pins/2025/c.json", 3), ("pins/a.json", 1)]
    assert rows_of(archive.archive_count(spark, folder)) == [(3,)]
    assert rows_of(archive.archive_file_name_collisions(spark, folder)) == [("2025", 2)]


def test_source_profiles(spark):
    folder = tempfile.mkdtemp(prefix="pinwheel-rows-")
    posts = [("a", "Art", "k"), ("b", " art ", "k"), ("c", "Art", "1k"), ("d", "food", None), ("e", None, "unknown")]
    known = {"unique_id": 0, "category": 1, "follower_count": 2}
    rows = [tuple(p[known[f]] if f in known else None for f in RAW_FIELDS) for p in posts]
    spark.createDataFrame(rows, RAW_POST).write.parquet(folder + "/pin_source.parquet")
    assert rows_of(source.source_table_scan(spark, folder).select("unique_id", "category")) == [p[:2] for p in posts]
    assert rows_of(source.category_variants(spark, folder)) == [("art", [" art ", "Art"], 3)]
    # 'k' stands for three zeros, which is the number 0.
    assert rows_of(source.unreadable_follower_counts(spark, folder)) == [("unknown", 1)]


def test_serving_tables_agreement(spark):
    folder = tempfile.mkdtemp(prefix="pinwheel-rows-")

    def write(schema, name, *posts):
        rows = [tuple(post.get(f) for f in schema.fieldNames()) for post in posts]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write(KEYED_TABLE, "pin_store", {"unique_id": "a", "index_var": 1, "title": "x"}, {"unique_id": "b"}, {"unique_id": "c"})
    write(STREAM_TABLE, "pin_rows", {"unique_id": "a", "index": 2}, {"unique_id": "b"}, {"unique_id": "d", "index": 1})
    assert rows_of(serving.serving_tables_agreement(spark, folder)) == [("a", ["title", "index_var"])]


def test_ordered_messages_of_a_partition_are_sent_by_one_task(spark):
    messages = spark.range(200).select((F.col("id") % 2).cast("int").alias("partition"), (200 - F.col("id")).alias("offset"))
    sent = in_offset_order(messages.repartition(5)).withColumn("task", F.spark_partition_id()).collect()
    for partition in (0, 1):
        mine = [r for r in sent if r["partition"] == partition]
        assert len({r.task for r in mine}) == 1 and [r.offset for r in mine] == sorted(r.offset for r in mine)
