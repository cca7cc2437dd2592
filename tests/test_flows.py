"""The whole flow, the repair of the serving tables, post histories, compaction and ingest lag, on rows made up for the
test and with results worked out by hand or by a plain loop."""

import datetime
import json
import random
import tempfile

import pyarrow.parquet as pq
from pyspark.sql.streaming import DataStreamReader

from pinwheel.operators.versions import block_runs, join_runs
from pinwheel.plans import archive, flows, ingest
from pinwheel.schema import KEYED_TABLE, RAW_FIELDS, STREAM_COLUMNS, TOPIC_ENVELOPE
from pinwheel.sources.topic import POST_TOPIC, TopicLog
from pinwheel.streaming.writers import append_records, record_table

NOON = datetime.datetime(2026, 2, 1, 12, tzinfo=datetime.timezone.utc)


def post(uid, **changed):
    return dict.fromkeys(RAW_FIELDS, "x") | {"unique_id": uid, "index": 1, "downloaded": 1, "tag_list": "a,b"} | changed


def later(minutes):
    return NOON + datetime.timedelta(minutes=minutes)


def test_versions_match_a_plain_loop(spark):
    draw = random.Random(7)
    rows = [(offset, draw.choice("ab"), draw.choice(["s", "t", None])) for offset in range(0, 120, 2)]
    expected = []
    for key in "ab":
        versions = []
        for offset, _, state in (r for r in rows if r[1] == key):
            if versions and versions[-1][3] == state:
                versions[-1][2] += 1
            else:
                versions.append([offset, None, 1, state])
        for now, after in zip(versions, versions[1:]):
            now[1] = after[0]
        expected += [(key, n, *v) for n, v in enumerate(versions, 1)]
    records = spark.createDataFrame(rows, "offset long, id string, state string")
    # Blocks of 7 offsets hold few records of a key, so most versions reach over several blocks.
    runs = block_runs(records, "id", "offset", block=7)
    assert sorted(tuple(r) for r in join_runs(runs, "id").collect()) == expected


def test_compaction_keeps_the_latest_object_of_a_post(spark):
    bodies = [
        ("pins/a.json", later(0), json.dumps(post("a", title="old"))),
        ("pins/2025/a.json", later(1), '{\n "unique_id": "a",\r\n "extra": 1.50, "title": null}\n'),
        ("pins/b.json", later(0), '{"unique_id": 7}'),
        ("pins/c.json", later(0), '{"unique_id": "c"'),
        ("pins/d.json.tmp", later(0), json.dumps(post("d"))),
        ("pins/", later(0), ""),
    ]
    objects = spark.createDataFrame(bodies, "object_key string, last_modified timestamp, body string")
    folder = tempfile.mkdtemp(prefix="pinwheel-compact-") + "/run"
    rows = archive.compact_archive(objects, folder).collect()
    assert [(r.unique_id, r.title, r["index"]) for r in rows] == [("a", None, None)]
    assert json.loads(rows[0].body) == {"unique_id": "a", "extra": 1.5, "title": None} and "1.50" in rows[0].body
    rejects = {tuple(r) for r in spark.read.parquet(folder + "/quarantine").collect()}
    assert rejects == {("pins/b.json", "no_unique_id"), ("pins/c.json", "not_json")}


def test_request_latency(spark):
    folder = tempfile.mkdtemp(prefix="pinwheel-latency-")
    requests = [(1, later(0), json.dumps(post("a"))), (2, later(59), "{}"), (3, later(180), json.dumps(post("b")))]
    spark.createDataFrame(requests, "request_id long, received_at timestamp, body string").write.parquet(
        folder + "/api_requests.parquet"
    )
    records = [("pin-posts", 0, 1, later(60)), ("pin-posts", 0, 1, later(60)), ("pin-posts", 0, 2, later(61))]
    records += [("other", 0, 3, later(0))]
    spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp").write.parquet(
        folder + "/topic_messages.parquet"
    )
    rows = ingest.api_request_latency(spark, folder).selectExpr("hour(hour) h", "requests", "accepted", "published", "backlog")
    assert sorted(tuple(r) for r in rows.collect()) == [(12, 2, 1, 0, 1), (13, 0, 0, 2, -1), (15, 1, 1, 0, 0)]


def test_lacking_posts_take_the_first_origin(spark):
    raw = "category string, index int, unique_id string, title string, description string, follower_count string, " \
          "tag_list string, is_image_or_video string, image_src string, downloaded int, save_location string"

    def posts(*rows):
        return spark.createDataFrame([tuple(r[f] for f in RAW_FIELDS) for r in rows], raw)

    topic = posts(post("both"), post("new", title="topic"), post(None))
    stored = spark.createDataFrame(
        [(*post(uid, title=title).values(), later(m), f"pins/{m}/{uid}.json") for uid, title, m in
         [("new", "archive", 9), ("old", "first", 0), ("old", "second", 1)]],
        raw + ", last_modified timestamp, object_key string",
    )
    source = posts(post("old", title="source"), post("rare", title="source"), post("partial", title=None))
    store, rows = (spark.createDataFrame([(k,) for k in ids], "unique_id string") for ids in (["both", "old"], ["both"]))
    lacking = flows.lacking_posts(topic, stored, source, store, rows)
    assert {(r.unique_id, r.origin, r.title, r.to_store, r.to_rows) for r in lacking.collect()} == {
        ("new", "topic", "topic", True, True),
        ("old", "archive", "second", False, True),
        ("rare", "source", "source", True, True),
    }
    given = {}
    flows.insert_lacking(lacking, lambda df: given.update(store=df), lambda df: given.update(rows=df))
    assert given["store"].columns == KEYED_TABLE.fieldNames() and given["rows"].columns == STREAM_COLUMNS
    assert {r.unique_id for r in given["store"].collect()} == {"new", "rare"}


def test_requests_reach_both_serving_tables(spark):
    folder = tempfile.mkdtemp(prefix="pinwheel-flow-")
    bodies = [post("a", title="first"), post("x/y"), {"unique_id": "bad"}, post("a", title="last", index=1 << 40), post("")]
    rows = [(n, NOON, json.dumps(body)) for n, body in enumerate(bodies)]
    spark.createDataFrame(rows, "request_id long, received_at timestamp, body string").write.parquet(
        folder + "/api_requests.parquet"
    )
    served = flows.api_to_serving_end_to_end(spark, folder).collect()
    assert {(r.unique_id, r.title, r["index"], r.number_of_tags, r.in_store) for r in served} == {
        ("a", "last", None, 2, True),
        ("x/y", "x", 1, 2, False),
        ("", "x", 1, 2, False),
    }


def test_records_that_arrive_during_a_run_wait_for_the_next(spark):
    def records_now(folder):
        return [tuple((r | {"timestamp": None}).values()) for r in pq.read_table(folder).to_pylist()]

    class GrowingLog(TopicLog):
        """Finds its end anew for every action, as a Kafka log does."""

        def _files(self, reader):
            if isinstance(reader, DataStreamReader):
                return super()._files(reader)
            folders = spark.sparkContext.parallelize([self.location], 1)
            return spark.createDataFrame(folders.flatMap(records_now), TOPIC_ENVELOPE)

    folder = tempfile.mkdtemp(prefix="pinwheel-late-")
    log = GrowingLog(folder + "/topic")
    rows = append_records(record_table(spark, "late_rows"))
    runs = []

    def publish(uid, partition, offset):
        message = (None, json.dumps(post(uid)), partition, offset)
        log.publish(spark.createDataFrame([message], "key binary, value string, partition int, offset long"), POST_TOPIC)

    def upsert(posts):
        runs.append({r.unique_id for r in posts.collect()})
        if len(runs) == 1:
            publish("b", 0, 1)
            publish("c", 1, 0)

    publish("a", 0, 0)
    for _ in range(3):
        flows.serve_topic(spark, log, rows, upsert, folder)
    assert runs == [{"a"}, {"b", "c"}]
