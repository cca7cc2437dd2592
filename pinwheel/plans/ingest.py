"""Ingest jobs: validate request bodies against the post model, quarantine rejects, publish accepted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel.functions import json_object, object_key
from pinwheel.functions.records import ROOT_ERROR, coerced_value, field_type, text_values
from pinwheel.operators.cleaning import parse_messages, settled
from pinwheel.operators.keys import latest_per_key, salted_lookup
from pinwheel.schema import RAW_FIELDS
from pinwheel.sources.archive import write_archive, read_archive
from pinwheel.sources.tables import read_table, written
from pinwheel.sources.topic import POST_TOPIC, TopicLog, header, header_value, main_records, topic_log_of
from pinwheel.storage import run_folder

# Topic partitions that published requests are spread over.
TOPIC_PARTITIONS = 8

VALIDATED_COLUMNS = ["request_id", "accepted", "errors", *RAW_FIELDS]


def validate_requests(requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Each request's columns ``keep`` with ``accepted``, ``errors`` and the 11 coerced fields (NULL when rejected).

    Every field of the post model must be present and have a value that ``coerced_value`` accepts; unknown fields are
    dropped. ``errors`` lists the failing fields in schema order, or '__root__' alone when the body is not one JSON
    object. The steps are staged so that each field's type and coerced value are computed once per row: Spark keeps a
    projection separate when its costly results are used more than once.
    """
    parsed = requests.select(*keep, json_object("body").alias("_obj"), text_values("body").alias("_texts"))
    obj = F.col("_obj")
    typed = parsed.select(*keep, "_obj", "_texts", *[field_type(obj, f).alias("_t_" + f) for f in RAW_FIELDS])
    coerced = typed.select(
        *keep,
        obj.isNull().alias("_not_object"),
        *[coerced_value(obj, f, F.col("_t_" + f), F.col("_texts")[f]).alias("_c_" + f) for f in RAW_FIELDS],
    )
    failures = F.filter(
        F.array(*[F.when(F.col("_c_" + f).isNull(), F.lit(f)) for f in RAW_FIELDS]), lambda e: e.isNotNull()
    )
    checked = coerced.select(
        *keep,
        F.when(F.col("_not_object"), F.array(F.lit(ROOT_ERROR))).otherwise(failures).alias("errors"),
        *[F.col("_c_" + f) for f in RAW_FIELDS],
    ).withColumn("accepted", F.size("errors") == 0)
    return settled(
        checked.select(
            *keep,
            "accepted",
            "errors",
            *[F.when(F.col("accepted"), F.col("_c_" + f)).alias(f) for f in RAW_FIELDS],
        )
    )


def validate_post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every ingest request body against the strict 11-field post model."""
    return validate_requests(read_table(spark, data_dir, "api_requests"))


def validation_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per failing field ('__root__' for bodies that are not one JSON object)."""
    # Accepted requests have no errors, so exploding every request's errors counts the rejected ones only.
    validated = validate_post_bodies(spark, data_dir)
    return (
        validated.select("request_id", F.explode(F.array_distinct("errors")).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _post_json() -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in RAW_FIELDS]))


def split_requests(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Validate requests in one pass into ``<folder>/requests``, split by outcome: ``accepted=false`` is the
    quarantine of rejected requests with their failing fields; the accepted ones are returned."""
    validated = validate_post_bodies(spark, data_dir)
    validated.write.mode("errorifexists").partitionBy("accepted").parquet(folder + "/requests")
    # With the schema given, a folder without any accepted request reads as an empty table.
    written = spark.read.schema(validated.schema).parquet(folder + "/requests")
    return written.filter("accepted").select(*VALIDATED_COLUMNS)


def publish_requests(
    spark: SparkSession, data_dir: str, folder: str, topic: str = POST_TOPIC, partitions: int = TOPIC_PARTITIONS
) -> TopicLog:
    """Validate request bodies, quarantine rejects, and publish accepted records as unkeyed JSON messages in request
    order to a new topic log in ``folder``.

    A post's requests go to one of ``partitions`` topic partitions, each of which is in request order and has a task of its
    own to send it. With one partition, the whole topic is in request order.
    """
    log = TopicLog(location=folder + "/topic")
    publish_posts(split_requests(spark, data_dir, folder), log, topic, partitions)
    return log


def publish_posts(
    accepted: DataFrame, log: TopicLog, topic: str = POST_TOPIC, partitions: int = TOPIC_PARTITIONS, begin: int = 0
) -> None:
    """Publish accepted requests (``request_id`` and the 11 fields) in request order (see ``publish_requests``).

    A file log has no broker to give offsets, so they are from ``begin`` on there.
    """
    # Offsets follow request ids from the first accepted one, so the log keeps request order without a global
    # sort; rejected requests leave gaps, as deleted records do in any log.
    first = accepted.agg(F.min("request_id")).first()[0] or 0
    messages = accepted.select(
        F.lit(None).cast("binary").alias("key"),
        _post_json().alias("value"),
        header("request_id", F.col("request_id")).alias("headers"),
        F.pmod(F.xxhash64("unique_id"), F.lit(partitions)).cast("int").alias("partition"),
        (F.col("request_id") - F.lit(first) + F.lit(begin)).alias("offset"),
    )
    log.publish(messages, topic, ordered=True)


def _content() -> F.Column:
    """A digest of the 11 fields of a post."""
    return F.sha2(F.to_json(F.struct(*RAW_FIELDS)), 256).alias("content")


def lost_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Accepted ``requests`` that no record of the topic equals in all 11 fields, with ``superseded``.

    A lost request is superseded if a later one was accepted for the same post, or if the topic has a record of the post
    from after it was received: sending it again would bring back an old state. ``requests`` has ``request_id``,
    ``received_at`` and ``body``, ``records`` the envelope of the topic. Contents are compared by their SHA-256.
    """
    accepted = validate_requests(requests, keep=("request_id", "received_at")).filter("accepted")
    accepted = written(accepted.select("*", _content()), "accepted_requests")
    posts = parse_messages(records, keep=["timestamp"], integer_type="bigint").filter(F.col("unique_id").isNotNull())
    published = written(posts.select("unique_id", "timestamp", _content()), "published_posts")

    # Very many requests may have one content, or be about one post.
    known = published.select("content").distinct().withColumn("known", F.lit(True))
    lost = salted_lookup(accepted.select("request_id", "content"), known, "content").filter("known IS NULL")
    newest = published.groupBy("unique_id").agg(F.max("timestamp").alias("last_record"))
    newest = newest.join(
        accepted.groupBy("unique_id").agg(F.max("request_id").alias("last_request")), "unique_id", "full"
    )
    rows = accepted.drop("content").join(lost.select("request_id"), "request_id", "left_semi")
    later = (F.col("last_request") > F.col("request_id")) | F.coalesce(
        F.col("last_record") > F.col("received_at"), F.lit(False)
    )
    return salted_lookup(rows, newest, "unique_id").select("request_id", later.alias("superseded"), *RAW_FIELDS)


def lost_request_recovery(spark: SparkSession, data_dir: str, topic: str = POST_TOPIC) -> DataFrame:
    """Find accepted requests that never reached the topic and publish those that nothing newer replaces.

    Returns all lost requests with their message. The messages go to a log of their own, behind the end of the topic.
    """
    log = topic_log_of(data_dir)
    ends = log.end_offsets(spark, topic)
    requests = read_table(spark, data_dir, "api_requests")
    lost = written(lost_requests(requests, log.read(spark, topic, "earliest", ends)), "lost_requests")
    recovered = TopicLog(location=run_folder(spark, "recovered_topic"))
    publish_posts(lost.filter("NOT superseded"), recovered, topic, begin=max(ends.values(), default=0))
    return lost.select("request_id", "unique_id", "superseded", _post_json().alias("value"))


def ingest_validate_publish(spark: SparkSession, data_dir: str, topic: str = POST_TOPIC) -> DataFrame:
    """Validate request bodies, quarantine rejects, and publish accepted records in request order; returns the
    published messages read back from the topic."""
    published = publish_requests(spark, data_dir, run_folder(spark, "ingest"), topic).read(spark, topic)
    return published.select(
        header_value("request_id").cast("bigint").alias("request_id"),
        F.get_json_object(F.col("value").cast("string"), "$.unique_id").alias("unique_id"),
        "key",
        F.col("value").cast("string").alias("value"),
    )


def _hour(time: str) -> F.Column:
    """Start of the UTC hour that a time lies in, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / 3_600_000_000) * 3600)


def api_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: requests received, requests accepted, records that reached the post topic, and the backlog.

    The backlog is everything accepted less everything published up to the end of the hour. Other producers write to
    the topic too, so it can be negative. Late rows count in the hour of their own time.
    """
    requests = validate_requests(read_table(spark, data_dir, "api_requests"), keep=("received_at",)).select(
        _hour("received_at").alias("hour"),
        F.lit(1).alias("requests"),
        F.col("accepted").cast("int").alias("accepted"),
        F.lit(0).alias("published"),
    )
    records = main_records(read_table(spark, data_dir, "topic_messages"), POST_TOPIC, ["timestamp"]).select(
        _hour("timestamp").alias("hour"),
        F.lit(0).alias("requests"),
        F.lit(0).alias("accepted"),
        F.lit(1).alias("published"),
    )
    counts = ["requests", "accepted", "published"]
    hours = requests.unionByName(records).groupBy("hour").agg(*[F.sum(c).alias(c) for c in counts])
    # One row per hour, however many requests there are.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("backlog", F.sum(F.col("accepted") - F.col("published")).over(so_far))


def api_to_archive_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive object each post id ends with once accepted requests are published in request order and
    archived by key: the accepted request with the highest request_id wins."""
    folder = run_folder(spark, "api_archive")
    accepted = split_requests(spark, data_dir, folder).withColumn("object_key", object_key("unique_id"))
    accepted.filter(F.col("object_key").isNull()).select("request_id", "unique_id").write.mode(
        "errorifexists"
    ).parquet(folder + "/unusable_ids")
    winners = latest_per_key(accepted.filter(F.col("object_key").isNotNull()), "unique_id", "request_id")
    objects = winners.select("object_key", "unique_id", "request_id", _post_json().alias("body"))
    write_archive(objects, folder + "/archive", extra=["unique_id", "request_id"])
    return read_archive(spark, folder + "/archive").select("object_key", "unique_id", "request_id", "body")
