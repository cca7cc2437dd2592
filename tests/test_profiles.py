"""Profiles of the archive and of tags, on rows made up for the test and with results worked out by hand."""

import json
import tempfile

from pinwheel.plans import archive, topic
from pinwheel.schema import RAW_FIELDS


def test_archive_size_profile(spark):
    folder = tempfile.mkdtemp(prefix="pinwheel-profile-")
    rows = [("pins/", 0), ("pins/b.json", 9), ("pins/a.json", 9), ("pins/c.json", 1), ("pins/d.json", 2)]
    rows += [("x.json.tmp", 5), ("pins/2.5/e", 7)]
    spark.createDataFrame(rows, "object_key string, size_bytes long").write.parquet(folder + "/archive_objects.parquet")
    assert sorted(tuple(r) for r in archive.archive_size_profile(spark, folder).collect()) == [
        (0, ".tmp", 1, 5, 5, 5, "x.json.tmp"),
        (1, ".json", 4, 21, 2, 9, "pins/a.json"),
        (2, "", 1, 7, 7, 7, "pins/2.5/e"),
    ]


def test_tag_reach_by_category(spark):
    folder = tempfile.mkdtemp(prefix="pinwheel-profile-")

    def message(offset, uid, category, tags, followers):
        post = dict.fromkeys(RAW_FIELDS, "x") | {"unique_id": uid, "category": category, "tag_list": tags}
        return bytearray(json.dumps(post | {"follower_count": followers}).encode()), "pin-posts", 0, offset

    rows = [
        message(0, "a", "Art", "old", "1k"),
        message(1, "a", " Art", "Red, red ,,blue", "2k"),
        message(2, "b", "art\n", "RED", "unknown"),
        message(3, "c", None, "red", "-3"),
        message(4, "d", "art", None, "9k"),
    ]
    schema = "value binary, topic string, partition int, offset long"
    spark.createDataFrame(rows, schema).write.parquet(folder + "/topic_messages.parquet")
    got = {(r.category, r.tag): (r.posts, r.followers) for r in topic.tag_reach_by_category(spark, folder).collect()}
    assert got == {("art", "red"): (2, 2000), ("art", "blue"): (1, 2000), (None, "red"): (1, -3)}
