"""Jobs over the relational source table of posts: scans, column rules, paging, sampling and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.functions import (
    count_tags,
    follower_count_legacy,
    follower_count_scaled,
    object_key as object_key_of,
    split_tags,
    strip_location_prefix,
)
from pinwheel.operators.paging import page, sample_positions, with_position
from pinwheel.schema import RAW_FIELDS
from pinwheel.sources.tables import read_table
from pinwheel.sources.topic import POST_TOPIC, TopicLog
from pinwheel.storage import run_folder

SOURCE_COLUMNS = [
    "unique_id",
    "index",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
    "category",
]

# Paging parameters of the replayed traffic: a page of 25 rows starting at row 10.
PAGE_OFFSET = 10
PAGE_LIMIT = 25
# Seed of the replayed traffic's random draws.
SAMPLE_SEED = 100

# Equivalent SQL for the column rules, over a view named pin_source (DuckDB dialect), used to test the jobs.
FOLLOWER_COUNT_LEGACY_SQL = r"""
WITH t AS (
  SELECT unique_id, follower_count,
         regexp_replace(replace(replace(follower_count, 'k', '000'), 'M', '000000'), '^\s+|\s+$', '', 'g') AS s
  FROM pin_source)
SELECT unique_id, follower_count,
       CASE WHEN regexp_matches(s, '^[+-]?[0-9]+([.][0-9]*)?$')
            THEN TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+)', 1) AS INTEGER)
            WHEN regexp_matches(s, '^[+-]?[.][0-9]*$') THEN 0 END AS followers
FROM t
"""

FOLLOWER_COUNT_SCALED_SQL = r"""
WITH t AS (SELECT unique_id, follower_count, regexp_replace(follower_count, '^\s+|\s+$', '', 'g') AS s
           FROM pin_source)
SELECT unique_id, follower_count,
       CASE WHEN regexp_matches(s, '^[0-9]{1,12}([.][0-9]{1,6})?[kKmM]?$')
            THEN CAST(floor(CAST(regexp_extract(s, '^([0-9]{1,12}([.][0-9]{1,6})?)', 1) AS DECIMAL(18,6))
                            * CASE lower(right(s, 1)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END)
                      AS BIGINT) END AS followers
FROM t
"""

COUNT_TAGS_SQL = """
SELECT unique_id,
       CAST(CASE WHEN tag_list IS NULL THEN -1 ELSE len(string_split(tag_list, ',')) END AS INTEGER) AS number_of_tags
FROM pin_source
"""

SPLIT_TAGS_SQL = """
SELECT unique_id, tag_list, string_split(tag_list, ',') AS tag_list_clean FROM pin_source
"""

FOLLOWER_COUNT_MODE_DIFF_SQL = f"""
WITH legacy AS ({FOLLOWER_COUNT_LEGACY_SQL}), scaled AS ({FOLLOWER_COUNT_SCALED_SQL})
SELECT l.unique_id, l.follower_count, l.followers AS legacy, s.followers AS scaled
FROM legacy AS l JOIN scaled AS s USING (unique_id)
WHERE CAST(l.followers AS BIGINT) IS DISTINCT FROM s.followers
"""

STRIP_LOCATION_PREFIX_SQL = """
SELECT unique_id, save_location, substring(save_location, 16) AS location FROM pin_source
"""

OBJECT_KEY_SQL = """
SELECT unique_id,
       CASE WHEN unique_id = '' OR contains(unique_id, '/') THEN NULL ELSE 'pins/' || unique_id || '.json' END
         AS object_key
FROM pin_source
"""

SOURCE_TABLE_SCAN_SQL = """
SELECT unique_id, index, title, description, follower_count, tag_list, is_image_or_video, image_src, downloaded,
       save_location, category
FROM pin_source
"""

OFFSET_LIMIT_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY index ASC NULLS LAST, unique_id ASC) - 1 AS BIGINT) AS position,
         unique_id, index, title, description, follower_count, tag_list, is_image_or_video, image_src, downloaded,
         save_location, category
  FROM pin_source) AS p
WHERE position >= 10 AND position < 35
"""


CATEGORY_VARIANTS_SQL = """
SELECT lower(trim(category)) AS category, list_sort(list(DISTINCT category)) AS variants, count(*) AS posts
FROM pin_source WHERE category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT category) >= 2
"""

UNREADABLE_FOLLOWER_COUNTS_SQL = f"""
SELECT follower_count, count(*) AS posts
FROM ({FOLLOWER_COUNT_LEGACY_SQL}) AS l
WHERE follower_count IS NOT NULL AND followers IS NULL
GROUP BY follower_count
"""


def source_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pin_source")


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row and column as stored (``read_jdbc_table`` reads the same table from a database)."""
    return source_posts(spark, data_dir).select(*SOURCE_COLUMNS)


def split_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source post's tag text split into an array at every comma, pieces untrimmed."""
    return source_posts(spark, data_dir).select(
        "unique_id", "tag_list", split_tags("tag_list").alias("tag_list_clean")
    )


def count_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of comma pieces in each source post's tag text, -1 when it is missing."""
    return source_posts(spark, data_dir).select("unique_id", count_tags("tag_list").alias("number_of_tags"))


def strip_location_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source post's save location without its 15-character storage prefix."""
    return source_posts(spark, data_dir).select(
        "unique_id", "save_location", strip_location_prefix("save_location").alias("location")
    )


def follower_counts_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower-count text read by suffix substitution and the lenient legacy cast (32-bit)."""
    return source_posts(spark, data_dir).select(
        "unique_id", "follower_count", follower_count_legacy("follower_count").alias("followers")
    )


def follower_counts_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower-count text with its k/M suffix multiplied out, ignoring case (64-bit)."""
    return source_posts(spark, data_dir).select(
        "unique_id", "follower_count", follower_count_scaled("follower_count").alias("followers")
    )


def follower_count_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source posts whose legacy and scaled follower counts differ, with both readings."""
    both = source_posts(spark, data_dir).select(
        "unique_id",
        "follower_count",
        follower_count_legacy("follower_count").alias("legacy"),
        follower_count_scaled("follower_count").alias("scaled"),
    )
    return both.filter(~F.col("legacy").cast("bigint").eqNullSafe(F.col("scaled")))


def object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive object key of each source post; NULL for ids that would change the path."""
    return source_posts(spark, data_dir).select("unique_id", object_key_of("unique_id").alias("object_key"))


def _replay_order():
    return [F.col("index").asc_nulls_last(), F.col("unique_id").asc()]


def offset_limit(spark: SparkSession, data_dir: str, offset: int = PAGE_OFFSET, limit: int = PAGE_LIMIT) -> DataFrame:
    """A page of source rows from a zero-based offset, ordered by index (NULLs last) then unique_id."""
    rows = page(source_posts(spark, data_dir), _replay_order(), offset, limit)
    return rows.select("position", *SOURCE_COLUMNS)


def sample_with_replacement(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded uniform sample of source rows with replacement, as many draws as the table has rows."""
    positioned = with_position(source_posts(spark, data_dir).select("unique_id", "index"), _replay_order())
    population = positioned.count()
    if population == 0:
        return spark.createDataFrame([], "draw bigint, position bigint, unique_id string")
    draws = sample_positions(spark, population, population, seed)
    return draws.join(positioned.select("position", "unique_id"), "position").select("draw", "position", "unique_id")


def source_topic_publish(spark: SparkSession, data_dir: str, topic: str = POST_TOPIC) -> DataFrame:
    """Publish source posts as unkeyed JSON messages, refusing rows with any NULL field; returns the messages
    read back from the topic (with the post id they carry)."""
    posts = source_posts(spark, data_dir)
    complete = F.lit(True)
    for c in RAW_FIELDS:
        complete = complete & F.col(c).isNotNull()
    folder = run_folder(spark, "source_publish")
    rejected = posts.filter(~complete)
    rejected.write.mode("errorifexists").parquet(folder + "/rejected")
    # The rejected-row count, kept beside the rejects for monitoring.
    spark.read.parquet(folder + "/rejected").agg(F.count(F.lit(1)).alias("rejected")).write.mode(
        "errorifexists"
    ).parquet(folder + "/rejected_count")
    # A file log needs offsets; unique, increasing ids serve without sorting the table (a broker assigns its own).
    accepted = posts.filter(complete).withColumn("position", F.monotonically_increasing_id())
    messages = accepted.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(
            F.struct(
                *[F.col(c).cast("bigint").alias(c) if c in ("index", "downloaded") else F.col(c) for c in RAW_FIELDS]
            )
        ).alias("value"),
        F.lit(0).alias("partition"),
        F.col("position").alias("offset"),
    )
    log = TopicLog(location=folder + "/topic")
    log.publish(messages, topic)
    published = log.read(spark, topic)
    return published.select(
        F.get_json_object(F.col("value").cast("string"), "$.unique_id").alias("unique_id"),
        "key",
        F.col("value").cast("string").alias("value"),
    )


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories written in more than one way (case or surrounding spaces), with every spelling and the number
    of source posts, so the spellings can be reconciled before grouping by category."""
    posts = source_posts(spark, data_dir).filter(F.col("category").isNotNull())
    spelled = posts.groupBy(F.lower(F.trim("category")).alias("category_key"), F.col("category")).agg(
        F.count(F.lit(1)).alias("_posts")
    )
    return (
        spelled.groupBy("category_key")
        .agg(F.sort_array(F.collect_list("category")).alias("variants"), F.sum("_posts").alias("posts"))
        .filter(F.size("variants") >= 2)
        .select(F.col("category_key").alias("category"), "variants", "posts")
    )


def unreadable_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower-count texts that the legacy rule cannot read (it gives NULL), with how many source posts carry
    each, to show which spellings senders use that the cleaning drops."""
    counts = follower_counts_legacy(spark, data_dir)
    return (
        counts.filter(F.col("follower_count").isNotNull() & F.col("followers").isNull())
        .groupBy("follower_count")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
