"""Column functions: every one maps Columns to a Column and stays inside Spark's built-in expressions."""

from pinwheel.functions.counts import follower_count_legacy, follower_count_scaled
from pinwheel.functions.records import (
    decode_utf8,
    encode_json,
    is_valid_utf8,
    json_object,
    parse_raw_post,
    post_from_object,
)
from pinwheel.functions.text import (
    count_tags,
    object_file_name,
    object_key,
    split_tags,
    strip_location_prefix,
)

__all__ = [
    "count_tags",
    "decode_utf8",
    "encode_json",
    "follower_count_legacy",
    "follower_count_scaled",
    "is_valid_utf8",
    "json_object",
    "object_file_name",
    "object_key",
    "parse_raw_post",
    "post_from_object",
    "split_tags",
    "strip_location_prefix",
]
