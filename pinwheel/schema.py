"""Schemas of a post record at each stage, and helpers that conform a DataFrame to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 11 fields of a raw post, in the order the ingest model declares them.
RAW_FIELDS = [
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
]
INTEGER_FIELDS = ("index", "downloaded")
TEXT_FIELDS = tuple(f for f in RAW_FIELDS if f not in INTEGER_FIELDS)


def raw_post_schema(integer_type: T.DataType = T.IntegerType()) -> T.StructType:
    """Raw post with every field nullable; ``integer_type`` is the type of ``index`` and ``downloaded``."""
    return T.StructType(
        [
            T.StructField(f, integer_type if f in INTEGER_FIELDS else T.StringType(), True)
            for f in RAW_FIELDS
        ]
    )


RAW_POST = raw_post_schema()

# The keyed serving table: primary key unique_id, `index` renamed because the keyed store reserves the word.
KEYED_COLUMNS = [
    "unique_id",
    "category",
    "title",
    "description",
    "index_var",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
    "tag_list_count",
]
KEYED_TABLE = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType()
            if c in ("index_var", "follower_count", "downloaded", "tag_list_count")
            else T.StringType(),
            c != "unique_id",
        )
        for c in KEYED_COLUMNS
    ]
)
# Non-key columns of the keyed table, in table order; diffs report names in this order.
KEYED_VALUE_COLUMNS = KEYED_COLUMNS[1:]

# The relational serving table written by the stream: the raw fields cleaned, plus the split tags and their count.
# One schema drives both the table definition and the stream output, so they cannot drift apart.
STREAM_COLUMNS = RAW_FIELDS + ["tag_list_clean", "number_of_tags"]
STREAM_TABLE = T.StructType(
    [
        T.StructField(
            c,
            T.ArrayType(T.StringType(), True)
            if c == "tag_list_clean"
            else T.IntegerType()
            if c in ("index", "follower_count", "downloaded", "number_of_tags")
            else T.StringType(),
            c != "unique_id",
        )
        for c in STREAM_COLUMNS
    ]
)

# Where a record came from: the log and topic it was read from, and its place there.
POSITION = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
    ]
)

# Spark's Kafka source schema with headers included.
TOPIC_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)]
                ),
                True,
            ),
            True,
        ),
    ]
)

# Committed progress of stream queries: one row per committed micro-batch and topic partition.
PROGRESS = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), False),
        T.StructField("query_name", T.StringType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("start_offset", T.LongType(), False),
        T.StructField("end_offset", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

# Archive bucket listing with object contents.
ARCHIVE_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("etag", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to a sink's schema by name: select them in the sink's order and cast to its types.

    Integers inferred as ``bigint`` are narrowed with ``try_cast`` so that a value the sink cannot hold becomes
    NULL instead of failing the load.
    """
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name)
        cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
