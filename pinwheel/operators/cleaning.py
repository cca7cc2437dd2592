"""The cleaning step shared by the batch and the stream routes.

Both routes apply the same column rules to raw posts: the storage prefix is cut from ``save_location``, follower
counts become integers by the legacy rule, and the tag text is split (stream) or counted (batch). Every other field
passes unchanged, NULL included. Cleaning is applied once, to raw values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinwheel.functions import (
    count_tags,
    decode_utf8,
    follower_count_legacy,
    follower_count_scaled,
    json_object,
    post_from_object,
    split_tags,
    strip_location_prefix,
)
from pinwheel.functions.records import text_values
from pinwheel.schema import INTEGER_FIELDS, KEYED_COLUMNS, RAW_FIELDS, STREAM_COLUMNS


def settled(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters evaluated on the computed values.

    Spark pushes a filter beneath the projection that computes the filtered column by substituting the defining
    expression, so a filter on a parsed field would parse every value a second time (and before any shuffle that
    spreads the work). Expanding a one-element array of the row is a point filters on its output cannot pass.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_posts(
    df: DataFrame, text: str, keep: list[str], integer_type: str = "int", fields: list[str] = RAW_FIELDS
) -> DataFrame:
    """Parse JSON text column ``text`` into raw post fields, keeping the columns ``keep`` in front.

    Later steps can't take unused fields out of the parse, so name the ``fields`` that are needed.
    """
    texts = [f for f in fields if f not in INTEGER_FIELDS] or fields[:1]
    parsed = df.select(*keep, json_object(text).alias("_obj"), text_values(text, texts).alias("_texts"))
    post = post_from_object("_obj", "_texts", integer_type, fields)
    return settled(parsed.select(*keep, post.alias("_post")).select(*keep, "_post.*"))


def parse_messages(
    records: DataFrame, keep: list[str] | None = None, fields: list[str] = RAW_FIELDS, integer_type: str = "int"
) -> DataFrame:
    """Decode topic values as UTF-8 and parse them into raw post fields (``offset`` kept by default)."""
    keep = keep or ["offset"]
    decoded = records.select(*keep, decode_utf8("value").alias("_text"))
    return parse_posts(decoded, "_text", keep, integer_type, fields)


def _followers(mode: str):
    if mode == "legacy":
        return follower_count_legacy("follower_count")
    if mode == "scaled":
        return follower_count_scaled("follower_count")
    raise ValueError(f"follower count mode must be 'legacy' or 'scaled', not {mode!r}")


def clean_stream(posts: DataFrame, keep: list[str] | None = None, followers: str = "legacy") -> DataFrame:
    """Raw posts to the 13-column stream shape (plus ``keep`` columns in front).

    ``followers='scaled'`` opts into multiplying follower-count suffixes out (a 64-bit column).
    """
    keep = keep or []
    return posts.select(
        *keep,
        *[
            strip_location_prefix("save_location").alias(c)
            if c == "save_location"
            else _followers(followers).alias(c)
            if c == "follower_count"
            else F.col(c).try_cast("int").alias(c)
            if c in ("index", "downloaded")
            else F.col(c)
            for c in RAW_FIELDS
        ],
        split_tags("tag_list").alias("tag_list_clean"),
        count_tags("tag_list").alias("number_of_tags"),
    ).select(*keep, *STREAM_COLUMNS)


def clean_keyed(posts: DataFrame, keep: list[str] | None = None, followers: str = "legacy") -> DataFrame:
    """Raw posts to the 12-column keyed-table shape (plus ``keep`` columns in front).

    ``index`` is renamed ``index_var`` and integers are narrowed to the table's 32-bit type;
    ``followers='scaled'`` opts into the multiplied follower count (64-bit).
    """
    keep = keep or []
    cleaned = posts.select(
        *keep,
        F.col("unique_id"),
        F.col("category"),
        F.col("title"),
        F.col("description"),
        F.col("index").try_cast("int").alias("index_var"),
        _followers(followers).alias("follower_count"),
        F.col("tag_list"),
        F.col("is_image_or_video"),
        F.col("image_src"),
        F.col("downloaded").try_cast("int").alias("downloaded"),
        strip_location_prefix("save_location").alias("save_location"),
        count_tags("tag_list").alias("tag_list_count"),
    )
    return cleaned.select(*keep, *KEYED_COLUMNS)
