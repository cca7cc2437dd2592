"""Jobs over the post topic: parsing, cleaning, keeping the latest record per post, and auditing keys and offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.functions import decode_utf8, is_valid_utf8, json_object, split_tags
from pinwheel.functions.records import field_type
from pinwheel.functions.text import plain_label, tag_set
from pinwheel.operators.cleaning import clean_keyed, clean_stream, parse_messages
from pinwheel.operators.keys import keyed_conflicts, latest_per_key
from pinwheel.operators.offsets import offset_gaps
from pinwheel.operators.similar import most_similar
from pinwheel.operators.versions import block_runs, join_runs
from pinwheel.schema import RAW_FIELDS
from pinwheel.sources.tables import read_table
from pinwheel.sources.topic import POST_TOPIC, main_records
from pinwheel.storage import run_folder


# Equivalent SQL over views named like the tables (DuckDB dialect), used to test the jobs.
OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
     l AS (SELECT topic, "partition", "offset" AS b,
                  lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS a FROM o)
SELECT topic, "partition", a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM l WHERE b > a + 1
"""

CHECKPOINT_LAG_SQL = """
WITH c AS (SELECT * FROM stream_checkpoints WHERE topic = 'pin-posts' AND "partition" = 0),
     q AS (SELECT query_name, max(end_offset) AS committed_offset, count(DISTINCT batch_id) AS batches,
                  count(*) - count(DISTINCT batch_id) AS reruns, timezone('UTC', max(committed_at)) AS last_commit
           FROM c GROUP BY query_name),
     o AS (SELECT DISTINCT "offset" FROM topic_messages WHERE topic = 'pin-posts')
SELECT q.query_name, q.committed_offset, q.batches, q.reruns,
       (SELECT count(*) FROM o WHERE o."offset" >= q.committed_offset) AS pending, q.last_commit
FROM q
"""


def topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the post topic (partition, offset and value), each offset once."""
    return main_records(topic_envelopes(spark, data_dir), POST_TOPIC, ["value"])


def parse_topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post-topic record with its offset, its value decoded and parsed permissively into the 11 raw fields."""
    return parse_messages(post_records(spark, data_dir))


def clean_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post-topic record cleaned into the 13-column stream shape, with its offset; nothing merged."""
    return clean_stream(parse_topic_values(spark, data_dir), keep=["offset"])


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    # A redelivered copy of a record has the same offset and content, so copies need no separate pass here.
    envelopes = topic_envelopes(spark, data_dir).filter(F.col("topic") == POST_TOPIC)
    # Spark moves the NULL-id filter to just after the parse, ahead of the window's shuffle.
    latest = latest_per_key(parse_messages(envelopes), "unique_id", "offset")
    return latest.filter(F.col("unique_id").isNotNull())


def latest_per_key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last delivery of each post id on the topic, uncleaned, with its offset."""
    return _latest(spark, data_dir).select("unique_id", "offset", *[c for c in RAW_FIELDS if c != "unique_id"])


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cleaned record of every post: its latest delivery, cleaned into the 12-column keyed-table shape."""
    return clean_keyed(_latest(spark, data_dir))


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that the keyed table would have held for each post, and the offsets over which it was valid.

    A record whose cleaned columns all equal those of the post's record before it adds to that version's deliveries. A
    state that comes back later is a new version. The versions without an end are the current posts.
    """
    parsed = parse_topic_values(spark, data_dir).filter(F.col("unique_id").isNotNull())
    path = run_folder(spark, "post_history") + "/runs"
    block_runs(clean_keyed(parsed, keep=["offset"]), "unique_id", "offset").write.mode("errorifexists").parquet(path)
    return join_runs(spark.read.parquet(path), "unique_id")


def current_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag piece of each post's current record, with its 1-based position."""
    latest = _latest(spark, data_dir).select("unique_id", split_tags("tag_list").alias("_tags"))
    return latest.select("unique_id", F.posexplode("_tags").alias("_pos", "tag")).select(
        "unique_id", (F.col("_pos") + 1).cast("int").alias("position"), "tag"
    )


def tag_reach_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tags each category's current posts use, on how many posts, and how many followers those posts reach.

    Letter case and surrounding white space of tags and categories don't matter. A tag counts once per post, empty tags
    don't count, and an unreadable follower count adds nothing.
    """
    posts = current_posts(spark, data_dir).select(
        plain_label("category").alias("category"), F.explode(tag_set("tag_list")).alias("tag"), "follower_count"
    )
    return posts.groupBy("category", "tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.coalesce(F.col("follower_count").cast("bigint"), F.lit(0))).alias("followers"),
    )


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current post, the ten others whose tags are most like its own, to recommend beside it.

    The similarity of two posts is the share of their different tags that both have. Posts without a common tag aren't
    related, so some posts have fewer than ten rows, or none.
    """
    posts = current_posts(spark, data_dir).select("unique_id", tag_set("tag_list").alias("tags"))
    return most_similar(posts, "unique_id", "tags").withColumnRenamed("other", "related_id")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids a primary key would refuse: ids in two or more records, and one row for NULL ids if any."""
    envelopes = topic_envelopes(spark, data_dir).filter(F.col("topic") == POST_TOPIC)
    parsed = parse_messages(envelopes, keep=["partition", "offset"], fields=["unique_id"])
    # Counting distinct (partition, offset) ignores redelivered copies without a separate de-duplication shuffle.
    counts = parsed.groupBy("unique_id").agg(F.count_distinct("partition", "offset").alias("records"))
    return counts.filter(F.col("unique_id").isNull() | (F.col("records") >= 2))


def repeated_key_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts delivered more than once: how often, over which offsets, how many versions, and whether the
    download flag changed between the first and the last delivery."""
    parsed = parse_topic_values(spark, data_dir)
    profile = parsed.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*RAW_FIELDS)).alias("versions"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min_by("downloaded", "offset").alias("_first_dl"),
        F.max_by("downloaded", "offset").alias("_last_dl"),
    )
    return profile.filter(F.col("unique_id").isNotNull() & (F.col("deliveries") >= 2)).select(
        "unique_id",
        "deliveries",
        "versions",
        "first_offset",
        "last_offset",
        (~F.col("_first_dl").eqNullSafe(F.col("_last_dl"))).alias("downloaded_changed"),
    )


def reject_reason(value: F.Column, obj: F.Column) -> F.Column:
    """First reason a record cannot yield a keyed post, from its raw value and its parsed object; NULL if none."""
    id_type = field_type(obj, "unique_id")
    return (
        F.when(value.isNull(), "null_value")
        .when(~is_valid_utf8(value), "bad_utf8")
        .when(obj.isNull(), "not_json")
        .when(id_type.isNull() | (id_type != "STRING"), "no_unique_id")
    )


def unparseable_reasons(records: DataFrame) -> DataFrame:
    """Post-topic records that cannot yield a keyed post, with the first reason that applies."""
    checked = records.select("offset", "value", json_object(decode_utf8("value")).alias("_obj"))
    reason = reject_reason(F.col("value"), F.col("_obj"))
    return checked.select("offset", reason.alias("reason")).filter(F.col("reason").isNotNull())


def reject_unparseable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine post-topic records that cannot yield a keyed post; returns the quarantine table as written."""
    rejects = unparseable_reasons(post_records(spark, data_dir))
    path = run_folder(spark, "quarantine") + "/topic_rejects"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned topic records a primary key on unique_id would refuse when appended to the relational table."""
    # Written once: the comparison reads the records three times, and each would parse the topic.
    path = run_folder(spark, "append_keys") + "/records"
    parse_messages(post_records(spark, data_dir), fields=["unique_id"]).write.mode("errorifexists").parquet(path)
    records = spark.read.parquet(path)
    stored = read_table(spark, data_dir, "pin_rows").select("unique_id")
    return keyed_conflicts(records, "unique_id", "offset", stored)


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets missing between present records of each topic partition."""
    return offset_gaps(topic_envelopes(spark, data_dir))


def checkpoint_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stream query's committed progress is behind the post topic, and how often batches re-ran."""
    progress = read_table(spark, data_dir, "stream_checkpoints").filter(
        (F.col("topic") == POST_TOPIC) & (F.col("partition") == 0)
    )
    per_query = progress.groupBy("query_name").agg(
        F.max("end_offset").alias("committed_offset"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("_commits"),
        F.max("committed_at").alias("last_commit"),
    )
    offsets = (
        topic_envelopes(spark, data_dir)
        .filter(F.col("topic") == POST_TOPIC)
        .select("offset")
        .distinct()
    )
    # One committed offset per stream query reaches the driver; the backlog of every query is then counted in a
    # single aggregation over the offsets, with no join that would pair offsets with queries.
    committed = per_query.select("query_name", "committed_offset").collect()
    if committed:
        counts = offsets.agg(
            F.array(
                *[
                    F.struct(
                        F.lit(r["query_name"]).alias("query_name"),
                        F.count_if(F.col("offset") >= r["committed_offset"]).alias("pending"),
                    )
                    for r in committed
                ]
            ).alias("_pending")
        )
        pending = counts.select(F.inline("_pending"))
    else:
        pending = spark.createDataFrame([], "query_name string, pending bigint")
    return per_query.join(pending, "query_name", "left").select(
        "query_name",
        "committed_offset",
        "batches",
        (F.col("_commits") - F.col("batches")).alias("reruns"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
        "last_commit",
    )
