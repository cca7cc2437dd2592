"""Archive jobs: listing and scanning the raw archive, cleaning it into the keyed table, and keeping it current
from the topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.functions import decode_utf8, json_object, object_file_name as file_name_of, object_key
from pinwheel.functions.records import field_type
from pinwheel.functions.text import ARCHIVE_FOLDER, id_from_object_key
from pinwheel.operators.cleaning import clean_keyed, parse_posts
from pinwheel.operators.keys import latest_per_key
from pinwheel.operators.merge import differing_columns
from pinwheel.plans.topic import latest_per_key_records, reject_reason
from pinwheel.schema import KEYED_TABLE, RAW_FIELDS
from pinwheel.sources.archive import (
    in_folder,
    json_objects,
    read_archive,
    read_lines,
    write_archive,
    write_json_lines,
    write_object_files,
)
from pinwheel.sources.tables import new_table, read_table, written
from pinwheel.sources.topic import POST_TOPIC, TopicLog, topic_log_of
from pinwheel.storage import run_folder
from pinwheel.streaming.progress import ProgressLedger

# A body spread over several lines cannot be read by a line-based JSON scan.
_LINE_BREAK = r"[\r\n]"

# Equivalent SQL over views named like the tables (DuckDB dialect), used to test the jobs.
ARCHIVE_LISTING_SQL = """
SELECT object_key, size_bytes, timezone('UTC', last_modified) AS last_modified FROM archive_objects
WHERE starts_with(object_key, 'pins/') AND object_key <> 'pins/'
"""

ARCHIVE_COUNT_SQL = """
SELECT count(*) AS objects FROM archive_objects WHERE starts_with(object_key, 'pins/') AND object_key <> 'pins/'
"""

OBJECT_FILE_NAME_SQL = """
SELECT object_key, CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 2) END AS file_name
FROM archive_objects WHERE object_key <> 'pins/'
"""

ARCHIVE_FILE_NAME_COLLISIONS_SQL = """
SELECT split_part(object_key, '/', 2) AS file_name, count(*) AS objects FROM archive_objects
WHERE starts_with(object_key, 'pins/') AND object_key <> 'pins/'
GROUP BY 1 HAVING count(*) >= 2
"""


def archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_objects")


def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object in the archive folder with its size, without the folder placeholder."""
    return in_folder(archive_objects(spark, data_dir)).select("object_key", "size_bytes", "last_modified")


def archive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of objects in the archive folder, without the folder placeholder."""
    return in_folder(archive_objects(spark, data_dir)).agg(F.count(F.lit(1)).alias("objects"))


def object_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local file name of each archive object: the second '/' segment of its key."""
    objects = archive_objects(spark, data_dir).filter(F.col("object_key") != ARCHIVE_FOLDER + "/")
    return objects.select("object_key", file_name_of("object_key").alias("file_name"))


def archive_file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local file names that two or more listed archive objects would share."""
    listed = in_folder(archive_objects(spark, data_dir)).select(file_name_of("object_key").alias("file_name"))
    counts = listed.groupBy("file_name").agg(F.count(F.lit(1)).alias("objects"))
    return counts.filter(F.col("objects") >= 2)


def _line_json(objects: DataFrame) -> DataFrame:
    """Bodies as a line-based JSON scan sees them: a body with a line break reads as unparseable (NULL)."""
    return objects.withColumn("_text", F.when(~F.col("body").rlike(_LINE_BREAK), F.col("body")))


def archive_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive folder's JSON objects as raw post columns, named and typed as schema inference gives them
    (alphabetical order, integers as 64-bit)."""
    objects = _line_json(json_objects(archive_objects(spark, data_dir)))
    parsed = parse_posts(objects, "_text", ["object_key"], integer_type="bigint")
    return parsed.select("object_key", *sorted(RAW_FIELDS))


def corrupt_reasons(objects: DataFrame) -> DataFrame:
    """Archive JSON objects that cannot yield a post, with the first reason that applies."""
    checked = objects.select("object_key", "body", json_object("body").alias("_obj"))
    id_type = field_type(F.col("_obj"), "unique_id")
    unique_id = F.try_variant_get(F.col("_obj"), "$.unique_id", "string")
    last_segment = F.substring_index(F.col("object_key"), "/", -1)
    reason = (
        F.when(F.col("body") == "", "empty")
        .when(F.col("body").rlike(_LINE_BREAK), "multi_line")
        .when(F.col("_obj").isNull(), "not_json")
        .when(id_type.isNull() | (id_type != "STRING"), "no_unique_id")
        .when(last_segment != F.concat(unique_id, F.lit(".json")), "id_mismatch")
    )
    return checked.select("object_key", reason.alias("reason")).filter(F.col("reason").isNotNull())


def archive_corrupt_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived JSON objects that cannot yield a post; returns the quarantine table as written."""
    rejects = corrupt_reasons(json_objects(archive_objects(spark, data_dir)))
    path = run_folder(spark, "quarantine") + "/archive_rejects"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parse_archive(objects: DataFrame, keep: list[str]) -> DataFrame:
    """Archive JSON objects parsed into raw post fields as a line-based scan reads them, one row per object."""
    return parse_posts(_line_json(objects), "_text", keep)


def clean_archive(objects: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Archive JSON objects parsed and cleaned into the 12-column keyed shape, one row per object."""
    keep = ["object_key", *(keep or [])]
    return clean_keyed(parse_archive(objects, keep), keep=keep)


def clean_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived post object parsed and cleaned into the 12-column keyed-table shape."""
    return clean_archive(json_objects(archive_objects(spark, data_dir)))


def archive_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object sizes by folder depth and key suffix, to size the archive scan and to spot oversized bodies.

    The suffix is the end of the file name from its last dot on, '' without one. The median is the smallest size that
    half of a group's objects don't exceed. The folder's placeholder isn't counted.
    """
    key = F.col("object_key")
    name = F.substring_index(key, "/", -1)
    objects = read_table(spark, data_dir, "archive_objects").filter(key != ARCHIVE_FOLDER + "/")
    sized = objects.select(
        F.regexp_count(key, F.lit("/")).alias("depth"),
        F.when(F.contains(name, F.lit(".")), F.concat(F.lit("."), F.substring_index(name, ".", -1)))
        .otherwise("")
        .alias("suffix"),
        "size_bytes",
        "object_key",
    )
    return sized.groupBy("depth", "suffix").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.expr("CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY size_bytes) AS BIGINT)").alias("median_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.min_by("object_key", F.struct(-F.col("size_bytes"), "object_key")).alias("largest_key"),
    )


def load_archive(objects: DataFrame, write: Callable[[DataFrame], object]) -> None:
    """Clean archived objects and hand one row per post, in the keyed table's shape, to ``write``.

    ``objects`` is an archive table or a folder of JSON files read by ``read_object_store``. ``write`` upserts by
    ``unique_id``, as ``KeyedTable.upsert`` or a function that calls ``write_keyed_store`` does. When several objects
    give one post id, the latest ``last_modified`` wins, then the greatest key.
    """
    cleaned = clean_archive(json_objects(objects), keep=["last_modified"])
    winners = latest_per_key(cleaned, "unique_id", ["last_modified", "object_key"])
    posts = winners.filter(F.col("unique_id").isNotNull()).select(*KEYED_TABLE.fieldNames())
    write(written(posts, "archived_posts"))


def archive_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the archive, clean it, upsert it into the keyed serving table by unique_id and read the table back."""
    store = new_table(spark, "post_store", KEYED_TABLE, ["unique_id"])
    store.append(read_table(spark, data_dir, "pin_store"))
    load_archive(archive_objects(spark, data_dir), store.upsert)
    return store.read()


def compact_archive(objects: DataFrame, folder: str) -> DataFrame:
    """Pack the posts of an archive into few JSON Lines files, one post per line, and read them back as raw posts.

    Of several objects with one post id the latest ``last_modified`` wins, then the greatest key. Objects whose body isn't
    one JSON object with a text ``unique_id`` are listed in ``<folder>/quarantine``. Nothing is cleaned, fields that a post
    doesn't have stay absent, and ``objects`` are left as they are.
    """
    checked = json_objects(objects).select("object_key", "last_modified", "body", json_object("body").alias("_obj"))
    id_type = field_type(F.col("_obj"), "unique_id")
    reason = F.when(F.col("_obj").isNull(), "not_json").when(id_type.isNull() | (id_type != "STRING"), "no_unique_id")
    unique_id = F.when(reason.isNull(), F.try_variant_get("_obj", "$.unique_id", "string"))
    checked = checked.select("object_key", "last_modified", "body", reason.alias("reason"), unique_id.alias("unique_id"))
    checked = written(checked, "checked_objects")
    checked.filter(F.col("reason").isNotNull()).select("object_key", "reason").write.mode("errorifexists").parquet(
        folder + "/quarantine"
    )
    winners = latest_per_key(checked.filter(F.col("reason").isNull()), "unique_id", ["last_modified", "object_key"])
    # Spark evens out the files towards its advisory partition size.
    write_json_lines(winners.select("body").hint("rebalance"), folder + "/posts")
    lines = read_lines(objects.sparkSession, folder + "/posts")
    parsed = parse_posts(lines, "body", ["body"])
    return parsed.select("unique_id", *[c for c in RAW_FIELDS if c != "unique_id"], "body")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's posts, read back from a compacted copy with one post per line."""
    return compact_archive(archive_objects(spark, data_dir), run_folder(spark, "compact_archive"))


def _archive_candidates(records: DataFrame) -> DataFrame:
    """Post-topic records with their raw text, parsed post id and reject reason (NULL when usable)."""
    decoded = records.select("partition", "offset", "value", decode_utf8("value").alias("body"))
    checked = decoded.withColumn("_obj", json_object("body"))
    unique_id = F.try_variant_get(F.col("_obj"), "$.unique_id", "string")
    reason = F.coalesce(
        reject_reason(F.col("value"), F.col("_obj")),
        F.when(object_key(unique_id).isNull(), F.lit("unusable_id")),
    )
    return checked.select("partition", "offset", "body", unique_id.alias("unique_id"), reason.alias("reason"))


def archive_latest(records: DataFrame, folder: str) -> DataFrame:
    """Archive, per post id, the record with the highest offset as one object of ``<folder>/objects``
    (``object_key``, size, time, etag, ``body``, ``unique_id``, ``offset``); returns the objects as written.

    Each record is parsed once, into ``<folder>/candidates``, whose part ``usable=false`` lists the records without a usable
    post id and the reason. Copies of a record may be among ``records``.
    """
    spark = records.sparkSession
    checked = _archive_candidates(records).withColumn("usable", F.col("reason").isNull())
    checked.write.mode("errorifexists").partitionBy("usable").parquet(folder + "/candidates")
    usable = spark.read.schema(checked.schema).parquet(folder + "/candidates").filter("usable")
    winners = latest_per_key(usable, "unique_id", "offset")
    objects = winners.select(object_key("unique_id").alias("object_key"), "unique_id", "offset", "body")
    write_archive(objects, folder + "/objects", extra=["unique_id", "offset"])
    return read_archive(spark, folder + "/objects")


def archive_new_records(
    spark: SparkSession,
    log: TopicLog,
    ledger: ProgressLedger,
    folder: str,
    query_name: str,
    topic: str = POST_TOPIC,
    deliver: Callable[[DataFrame], object] | None = None,
) -> DataFrame | None:
    """One archive run: ``archive_latest`` over the records after the query's committed offset, which is then moved to the
    end of the log. Gives None, and writes nothing, if there are none.

    The end is fixed before the records are read, so those that arrive during the run wait for the next one. The objects are
    handed to ``deliver`` before the offset moves, so a run that fails is done again.
    """
    reached = ledger.resume(query_name, topic) or "earliest"
    ends = log.end_offsets(spark, topic, reached)
    if not ends:
        return None
    objects = archive_latest(log.read(spark, topic, reached, ends), folder)
    if deliver:
        deliver(objects)
    done = spark.read.schema("partition int, offset long").parquet(folder + "/candidates")
    ledger.commit(done, query_name, topic, ledger.next_batch_id(query_name))
    return objects


def topic_archive_by_key(spark: SparkSession, data_dir: str, topic: str = POST_TOPIC) -> DataFrame:
    """Replay the topic from its first offset to the end fixed at start and archive each post's latest raw
    record as one object per key; commits the end offset as progress and returns the archive read back."""
    folder = run_folder(spark, "topic_archive")
    ledger = ProgressLedger(spark, folder + "/progress")
    columns = "object_key string, unique_id string, offset bigint, body string"
    objects = archive_new_records(spark, topic_log_of(data_dir), ledger, folder, "topic_archive", topic)
    return spark.createDataFrame([], columns) if objects is None else objects.select("object_key", "unique_id", "offset", "body")


def drain_into_archive(
    spark: SparkSession,
    log: TopicLog,
    archive: DataFrame,
    ledger: ProgressLedger,
    folder: str,
    query_name: str = "archive_drain",
    topic: str = POST_TOPIC,
) -> DataFrame:
    """One scheduled archive run: take records after the query's committed offset, write each post's latest one to
    ``<folder>/objects`` and commit the new end offset.

    Returns the whole new archive: the objects that stay as they are, read from ``archive``, and the new ones. Only the
    new ones are written, and a run without new records writes nothing.
    """
    kept_columns = ["object_key", F.lit("kept").alias("source"), F.lit(None).cast("bigint").alias("offset"), "body"]
    winners = archive_new_records(spark, log, ledger, folder, query_name, topic)
    if winners is None:
        return archive.select(*kept_columns)
    kept = archive.join(winners.select("object_key"), "object_key", "left_anti").select(*kept_columns)
    return kept.unionByName(winners.select("object_key", F.lit("topic").alias("source"), "offset", "body"))


def drain_into_objects(
    spark: SparkSession,
    log: TopicLog,
    root: str,
    ledger: ProgressLedger,
    folder: str,
    query_name: str = "archive_drain",
    topic: str = POST_TOPIC,
) -> int:
    """One scheduled archive run in the one-object-per-key layout: each post's latest record after the committed
    offset is written as ``<root>/pins/<unique_id>.json``, replacing an older object, and nothing else is touched.
    Commits the new end offset; returns the number of objects written (0 when nothing was new)."""
    written_objects = []
    archive_new_records(
        spark, log, ledger, folder, query_name, topic, lambda new: written_objects.append(write_object_files(new, root))
    )
    return sum(written_objects)


def daily_archive_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled incremental archive run resuming after the committed offset of query 'archive_drain'."""
    folder = run_folder(spark, "archive_drain")
    ledger = ProgressLedger(spark, folder + "/progress").seed(read_table(spark, data_dir, "stream_checkpoints"))
    return drain_into_archive(spark, topic_log_of(data_dir), archive_objects(spark, data_dir), ledger, folder + "/run0")


def topic_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw archive with the topic: each post id is missing, orphan, current or stale."""
    topic_side = latest_per_key_records(spark, data_dir).select(
        "unique_id", *[F.col(c).alias("t_" + c) for c in RAW_FIELDS], F.lit(True).alias("_in_topic")
    )
    objects = archive_objects(spark, data_dir).withColumn("_id", id_from_object_key("object_key"))
    objects = _line_json(objects.filter(F.col("_id").isNotNull()))
    parsed = parse_posts(objects, "_text", ["_id"])
    archive_side = parsed.select(
        F.col("_id").alias("unique_id"), *[F.col(c).alias("a_" + c) for c in RAW_FIELDS], F.lit(True).alias("_in_archive")
    )
    joined = topic_side.join(archive_side, "unique_id", "full")
    differ = F.size(differing_columns("t_", "a_", [(c, c, c) for c in RAW_FIELDS])) > 0
    status = (
        F.when(F.col("_in_archive").isNull(), "missing")
        .when(F.col("_in_topic").isNull(), "orphan")
        .when(differ, "stale")
        .otherwise("current")
    )
    return joined.select("unique_id", status.alias("status"))
