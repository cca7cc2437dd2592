"""Jobs over whole test tables compared with the plain-Python rules in ``model``."""

import pyarrow.parquet as pq

from pinwheel.plans import archive, ingest, topic
from tests import model


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _key(rows, k):
    return {r[k]: r for r in rows}


def test_parse_topic_values(spark, tables):
    expected = {}
    for r in model.main_records(_table(tables, "topic_messages")):
        expected[r["offset"]] = {"offset": r["offset"], **model.parse(model.decode(r["value"]))}
    got = [r.asDict() for r in topic.parse_topic_values(spark, tables).collect()]
    assert len(got) == len(expected)
    assert _key(got, "offset") == expected


def test_latest_and_current_posts(spark, tables):
    latest = {}
    for r in sorted(model.main_records(_table(tables, "topic_messages")), key=lambda r: r["offset"]):
        p = model.parse(model.decode(r["value"]))
        if p["unique_id"] is not None:
            latest[p["unique_id"]] = {"offset": r["offset"], **p}
    got = _key([r.asDict() for r in topic.latest_per_key_records(spark, tables).collect()], "unique_id")
    assert got == latest
    current = _key([r.asDict() for r in topic.current_posts(spark, tables).collect()], "unique_id")
    assert current == {k: model.clean_keyed(v) for k, v in latest.items()}


def test_key_violations(spark, tables):
    counts = {}
    for r in model.main_records(_table(tables, "topic_messages")):
        uid = model.parse(model.decode(r["value"]))["unique_id"]
        counts[uid] = counts.get(uid, 0) + 1
    expected = {k: v for k, v in counts.items() if k is None or v >= 2}
    got = {r.unique_id: r.records for r in topic.key_violations(spark, tables).collect()}
    assert got == expected


def test_reject_reasons(spark, tables):
    expected = {}
    for r in model.main_records(_table(tables, "topic_messages")):
        v = r["value"]
        if v is None:
            reason = "null_value"
        else:
            try:
                v.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            obj = model.load_object(model.decode(v))
            if not valid:
                reason = "bad_utf8"
            elif obj is None:
                reason = "not_json"
            elif not isinstance(obj.get("unique_id"), str):
                reason = "no_unique_id"
            else:
                reason = None
        if reason:
            expected[r["offset"]] = reason
    got = {r.offset: r.reason for r in topic.reject_unparseable_messages(spark, tables).collect()}
    assert got == expected


def test_validate_post_bodies(spark, tables):
    expected = {}
    for r in _table(tables, "api_requests"):
        accepted, errors, values = model.validate(r["body"])
        expected[r["request_id"]] = {"request_id": r["request_id"], "accepted": accepted, "errors": errors, **values}
    got = _key([r.asDict() for r in ingest.validate_post_bodies(spark, tables).collect()], "request_id")
    assert got == expected


def test_clean_batch_records(spark, tables):
    expected = {}
    for r in _table(tables, "archive_objects"):
        k = r["object_key"]
        if not (k.startswith("pins/") and k != "pins/" and k.endswith(".json")):
            continue
        body = r["body"]
        text = None if ("\n" in body or "\r" in body) else body
        expected[k] = {"object_key": k, **model.clean_keyed(model.parse(text))}
    got = _key([r.asDict() for r in archive.clean_batch_records(spark, tables).collect()], "object_key")
    assert got == expected


def test_archive_json_scan_types(spark, sf01):
    df = archive.archive_json_scan(spark, sf01)
    types = dict(df.dtypes)
    assert types["index"] == "bigint" and types["downloaded"] == "bigint"
    assert df.columns[1:] == sorted(model.RAW)
