"""Jobs that span both routes: the whole way from ingest to the serving tables, and the repair of those tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.operators.cleaning import clean_keyed, clean_stream, parse_posts
from pinwheel.operators.keys import latest_per_key
from pinwheel.plans.archive import archive_new_records, archive_objects, parse_archive
from pinwheel.plans.ingest import publish_requests
from pinwheel.plans.streams import SERVED_COLUMNS, start_serving_stream
from pinwheel.plans.topic import latest_per_key_records
from pinwheel.schema import KEYED_TABLE, RAW_FIELDS, STREAM_COLUMNS, STREAM_TABLE
from pinwheel.sources.archive import json_objects, read_lines, write_json_lines
from pinwheel.sources.tables import new_table, read_table, written
from pinwheel.sources.topic import TopicLog
from pinwheel.storage import run_folder
from pinwheel.streaming.progress import ProgressLedger
from pinwheel.streaming.writers import BatchFn, append_posts, finish, record_table

def serve_topic(
    spark: SparkSession,
    log: TopicLog,
    append: BatchFn,
    upsert: Callable[[DataFrame], object],
    folder: str,
) -> None:
    """Bring both serving tables up to date with a topic, each by its own route and with its own progress.

    A stream hands cleaned records to ``append``, which writes to the relational table (see ``start_serving_stream``). The
    archive run takes the records since its last one, keeps each post's latest as a line of JSON, cleans those files and
    hands them to ``upsert``, which writes to the keyed table by ``unique_id``. ``folder`` keeps the checkpoints and must be
    the same in every run.
    """
    finish(start_serving_stream(spark, log, append, folder + "/serve_checkpoint", starting="earliest"))
    run = run_folder(spark, "archive_run")

    def load(objects: DataFrame) -> None:
        write_json_lines(objects, run + "/posts")
        upsert(clean_keyed(parse_posts(read_lines(spark, run + "/posts"), "body", [])))

    archive_new_records(spark, log, ProgressLedger(spark, folder + "/archive_progress"), run, "archive", deliver=load)


def api_to_serving_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow into empty tables: validate requests, publish them, stream them into the relational table, and load
    the keyed table from the JSON archive. Returns the relational table, with ``in_store`` for posts in the keyed one.

    The archive takes no post whose id is empty or holds a '/', so the keyed table lacks these.
    """
    folder = run_folder(spark, "ingest_to_serving")
    log = publish_requests(spark, data_dir, folder)
    rows = new_table(spark, "post_rows", STREAM_TABLE, ["unique_id"])
    store = new_table(spark, "post_store", KEYED_TABLE, ["unique_id"])
    serve_topic(spark, log, append_posts(rows, record_table(spark, "post_rejects")), store.upsert, folder)
    stored = store.read().select("unique_id", F.lit(True).alias("in_store"))
    return (
        rows.read()
        .join(stored, "unique_id", "left")
        .select(*SERVED_COLUMNS, F.coalesce("in_store", F.lit(False)).alias("in_store"))
    )


def lacking_posts(
    topic: DataFrame, archive: DataFrame, source: DataFrame, store: DataFrame, rows: DataFrame
) -> DataFrame:
    """Posts that ``store``, ``rows`` or both lack, cleaned into the stream shape, with ``origin``, ``to_store`` and
    ``to_rows``.

    A post's state comes from the first that has it: ``topic`` (raw posts, one per id), ``archive`` (raw posts with
    ``last_modified`` and ``object_key``; the latest wins) or ``source`` (rows of the source table, if no field is NULL, as
    ingest would refuse the others).
    """
    complete = source.dropna(subset=RAW_FIELDS)

    def states(posts: DataFrame, origin: str, rank: int, time=F.lit(None), key=F.lit(None)) -> DataFrame:
        return posts.filter(F.col("unique_id").isNotNull()).select(
            *RAW_FIELDS,
            F.lit(origin).alias("origin"),
            F.lit(rank).alias("_rank"),
            time.cast("timestamp").alias("_time"),
            key.cast("string").alias("_key"),
        )

    # Source rows that share an id are told apart by their content, so that every run picks the same one.
    content = F.to_json(F.struct(*RAW_FIELDS))
    known = (
        states(topic, "topic", 2)
        .unionByName(states(archive, "archive", 1, F.col("last_modified"), F.col("object_key")))
        .unionByName(states(complete, "source", 0, key=content))
    )
    best = latest_per_key(known, "unique_id", ["_rank", "_time", "_key"])
    in_store = store.select("unique_id").distinct().withColumn("_in_store", F.lit(True))
    in_rows = rows.select("unique_id").distinct().withColumn("_in_rows", F.lit(True))
    marked = (
        best.join(in_store, "unique_id", "left")
        .join(in_rows, "unique_id", "left")
        .withColumn("to_store", F.col("_in_store").isNull())
        .withColumn("to_rows", F.col("_in_rows").isNull())
        .filter(F.col("to_store") | F.col("to_rows"))
    )
    keep = ["origin", "to_store", "to_rows"]
    return clean_stream(marked, keep=keep).select("unique_id", *keep, *SERVED_COLUMNS[1:])


def insert_lacking(
    lacking: DataFrame, insert: Callable[[DataFrame], object], append: Callable[[DataFrame], object]
) -> None:
    """Hand the posts of ``lacking_posts`` to the tables that lack them: ``insert`` writes to the keyed table in its 12
    columns, ``append`` to the relational table in its 13. Stored rows aren't touched."""
    renamed = {"index_var": "index", "tag_list_count": "number_of_tags"}
    insert(lacking.filter("to_store").select(*[F.col(renamed.get(c, c)).alias(c) for c in KEYED_TABLE.fieldNames()]))
    append(lacking.filter("to_rows").select(*STREAM_COLUMNS))


def serving_tables_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill both serving tables with the posts they lack, from the topic, the archive or the source table; returns the
    posts that were added, with their origin and where they went."""
    store = new_table(spark, "post_store", KEYED_TABLE, ["unique_id"])
    store.append(read_table(spark, data_dir, "pin_store"))
    rows = new_table(spark, "post_rows", STREAM_TABLE, ["unique_id"])
    rows.append(read_table(spark, data_dir, "pin_rows"))
    lacking = written(
        lacking_posts(
            latest_per_key_records(spark, data_dir),
            parse_archive(json_objects(archive_objects(spark, data_dir)), ["object_key", "last_modified"]),
            read_table(spark, data_dir, "pin_source"),
            store.read(),
            rows.read(),
        ),
        "lacking_posts",
    )
    insert_lacking(lacking, store.insert, rows.insert)
    return lacking
