"""The format of the raw posts that arrive: which fields and JSON types they carry, wherever they are kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.functions import decode_utf8
from pinwheel.functions.records import json_type, top_level_fields, whole_object
from pinwheel.schema import RAW_FIELDS
from pinwheel.sources.archive import json_objects
from pinwheel.sources.tables import read_table
from pinwheel.sources.topic import main_records


def field_types(payloads: DataFrame) -> DataFrame:
    """Per origin, field and JSON type, the number of payloads and when the first and last of them came.

    ``payloads`` has the columns origin, time and text. A raw field that an object lacks counts as 'missing', and a name that
    repeats counts with its last value. A text that isn't exactly one JSON object, NULL included, counts once as 'not_object'
    without a field; so does an object with a value in which a name repeats.
    """
    parsed = payloads.select("origin", "time", F.when(whole_object("text"), top_level_fields("text")).alias("fields"))
    named = parsed.select("origin", "time", "fields", F.col("fields.name").alias("names"))
    last = F.filter("fields", lambda f, i: ~F.array_contains(F.slice("names", i + 2, F.size("names")), f["name"]))
    once = F.when(F.size(F.array_distinct("names")) == F.size("names"), F.col("fields")).otherwise(last)
    present = F.transform(
        once, lambda f: F.struct(f["name"].alias("field"), json_type(f["value"], f["text"]).alias("json_type"))
    )
    missing = F.transform(
        F.array_except(F.array(*map(F.lit, RAW_FIELDS)), "names"),
        lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")),
    )
    no_object = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("not_object").alias("json_type")))
    found = F.when(F.col("fields").isNull(), no_object).otherwise(F.concat(present, missing))
    return named.select("origin", "time", F.inline(found)).groupBy("origin", "field", "json_type").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and JSON types request bodies, topic records and archived objects carry, and since when.

    A sender that changes the format shows as a new field or type with a recent first time.
    """
    records = main_records(read_table(spark, data_dir, "topic_messages"), columns=["timestamp", "value"])
    objects = json_objects(read_table(spark, data_dir, "archive_objects"))
    origins = [
        ("api", "received_at", read_table(spark, data_dir, "api_requests").withColumn("text", F.col("body"))),
        ("topic", "timestamp", records.withColumn("text", decode_utf8("value"))),
        ("archive", "last_modified", objects.withColumn("text", F.col("body"))),
    ]
    payloads = [df.select(F.lit(name).alias("origin"), F.col(time).alias("time"), "text") for name, time, df in origins]
    return field_types(reduce(DataFrame.unionByName, payloads))
