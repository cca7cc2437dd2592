"""Ingest without any accepted request, and posts whose ids hold a slash. All rows are made up for the test."""

import json
import tempfile

from pinwheel.plans import ingest, serving, topic
from pinwheel.schema import RAW_FIELDS


def _body(uid, title="t"):
    return json.dumps(dict.fromkeys(RAW_FIELDS, "x") | {"unique_id": uid, "title": title, "index": 1, "downloaded": 0})


def _tables(spark, uid):
    folder = tempfile.mkdtemp(prefix="pinwheel-tables-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("api_requests", [(1, "{broken")], "request_id long, body string")
    write("pin_source", [(uid,)], "unique_id string")
    write("pin_store", [(uid,)], "unique_id string")
    write("pin_rows", [("other",)], "unique_id string")
    write(
        "archive_objects",
        [(f"pins/{uid}.json", 1, "e", _body(uid, "old"))],
        "object_key string, size_bytes long, etag string, body string",
    )
    write(
        "topic_messages",
        [(bytearray(_body(uid).encode()), "pin-posts", 0, 5)],
        "value binary, topic string, partition int, offset long",
    )
    return folder


def test_no_accepted_request_gives_no_messages(spark):
    folder = _tables(spark, "a")
    assert ingest.ingest_validate_publish(spark, folder).count() == 0
    assert ingest.api_to_archive_end_to_end(spark, folder).count() == 0


def test_slash_in_post_id(spark):
    folder = _tables(spark, "x/y")
    assert [tuple(r) for r in serving.post_lineage(spark, folder).collect()] == [("x/y", 0, 1, True, True, False)]
    assert [tuple(r) for r in serving.route_agreement(spark, folder).collect()] == [("x/y", ["title"])]


def test_ids_alone_are_parsed_for_key_violations(spark, sf001):
    plan = topic.key_violations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "unique_id" in plan and "save_location" not in plan
