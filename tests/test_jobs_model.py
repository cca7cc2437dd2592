"""Every job over whole test tables, compared with a plain-Python statement of what it returns."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pinwheel.plans import archive, ingest, serving, source, streams, topic
from tests import model
from tests.model import RAW

KEYED = ["category", "title", "description", "index_var", "follower_count", "tag_list", "is_image_or_video",
         "image_src", "downloaded", "save_location", "tag_list_count"]


class World:
    """The test tables as Python rows, with the derived views the jobs build on."""

    def __init__(self, folder):
        def load(name):
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        self.source = load("pin_source")
        self.requests = load("api_requests")
        self.topic = load("topic_messages")
        self.archive = load("archive_objects")
        self.store = load("pin_store")
        self.rows = load("pin_rows")
        self.checkpoints = load("stream_checkpoints")
        self.main = sorted(model.main_records(self.topic), key=lambda r: r["offset"])
        self.parsed = [{"offset": r["offset"], **model.parse(model.decode(r["value"]))} for r in self.main]
        self.latest = {}
        for p in self.parsed:
            if p["unique_id"] is not None:
                self.latest[p["unique_id"]] = p
        self.current = {k: model.clean_keyed(v) for k, v in self.latest.items()}


@pytest.fixture(scope="module")
def world(tables):
    return World(tables)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def _dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _diff(a, b, pairs):
    return [name for name, x, y in pairs if a[x] != b[y]]


def test_repeated_key_deliveries(spark, tables, world):
    groups = {}
    for p in world.parsed:
        if p["unique_id"] is not None:
            groups.setdefault(p["unique_id"], []).append(p)
    expected = {}
    for uid, ps in groups.items():
        if len(ps) < 2:
            continue
        expected[uid] = {
            "unique_id": uid,
            "deliveries": len(ps),
            "versions": len({tuple(p[f] for f in RAW) for p in ps}),
            "first_offset": ps[0]["offset"],
            "last_offset": ps[-1]["offset"],
            "downloaded_changed": ps[0]["downloaded"] != ps[-1]["downloaded"],
        }
    assert _by(_dicts(topic.repeated_key_deliveries(spark, tables)), "unique_id") == expected


def test_current_post_tags(spark, tables, world):
    expected = set()
    for uid, p in world.latest.items():
        for i, t in enumerate(model.tags(p["tag_list"]) or []):
            expected.add((uid, i + 1, t))
    got = [(r.unique_id, r.position, r.tag) for r in topic.current_post_tags(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_append_key_conflicts(spark, tables, world):
    stored = {r["unique_id"] for r in world.rows}
    first, expected = {}, {}
    for p in world.parsed:
        uid = p["unique_id"]
        if uid is not None:
            first.setdefault(uid, p["offset"])
    for p in world.parsed:
        uid = p["unique_id"]
        reason = (
            "null_key" if uid is None else "stored" if uid in stored else "repeat" if p["offset"] > first[uid] else None
        )
        if reason:
            expected[p["offset"]] = (uid, reason)
    got = {r.offset: (r.unique_id, r.reason) for r in topic.append_key_conflicts(spark, tables).collect()}
    assert got == expected


def test_offset_gap_report(spark, tables, world):
    offsets = {}
    for r in world.topic:
        offsets.setdefault((r["topic"], r["partition"]), set()).add(r["offset"])
    expected = set()
    for (t, p), os_ in offsets.items():
        s = sorted(os_)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                expected.add((t, p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in topic.offset_gap_report(spark, tables).collect()}
    assert got == expected


def test_checkpoint_lag(spark, tables, world):
    main_offsets = {r["offset"] for r in world.main}
    per = {}
    for r in world.checkpoints:
        if r["topic"] == "pin-posts" and r["partition"] == 0:
            per.setdefault(r["query_name"], []).append(r)
    expected = {}
    for q, rs in per.items():
        committed = max(r["end_offset"] for r in rs)
        batches = len({r["batch_id"] for r in rs})
        expected[q] = (committed, batches, len(rs) - batches, sum(1 for o in main_offsets if o >= committed),
                       max(r["committed_at"] for r in rs).replace(tzinfo=None))
    got = {r.query_name: (r.committed_offset, r.batches, r.reruns, r.pending, r.last_commit)
           for r in topic.checkpoint_lag(spark, tables).collect()}
    assert got == expected


def test_keyed_store_diff(spark, tables, world):
    stored = _by(world.store, "unique_id")
    expected = {}
    for uid in set(stored) | set(world.current):
        if uid not in stored:
            expected[uid] = ("insert", [])
        elif uid not in world.current:
            expected[uid] = ("absent", [])
        else:
            d = _diff(world.current[uid], stored[uid], [(c, c, c) for c in KEYED])
            expected[uid] = ("update", d) if d else ("same", [])
    got = {r.unique_id: (r.change, r.differing) for r in serving.keyed_store_diff(spark, tables).collect()}
    assert got == expected


def test_upserts(spark, tables, world):
    stored = _by(world.store, "unique_id")
    expected = {**stored, **world.current}
    got = _by(_dicts(serving.topic_upsert_keyed_store(spark, tables)), "unique_id")
    assert got == expected

    new = {}
    for o in sorted(world.archive, key=lambda r: (r["last_modified"], r["object_key"])):
        k = o["object_key"]
        if k.startswith("pins/") and k != "pins/" and k.endswith(".json"):
            body = None if ("\n" in o["body"] or "\r" in o["body"]) else o["body"]
            c = model.clean_keyed(model.parse(body))
            if c["unique_id"] is not None:
                new[c["unique_id"]] = c
    got = _by(_dicts(archive.archive_clean_upsert(spark, tables)), "unique_id")
    assert got == {**stored, **new}


def _archive_side(world):
    side = {}
    for o in world.archive:
        k = o["object_key"]
        if k.startswith("pins/") and k.endswith(".json") and "/" not in k[5:-5]:
            body = None if ("\n" in o["body"] or "\r" in o["body"]) else o["body"]
            side[k[5:-5]] = model.parse(body)
    return side


def test_topic_archive_reconcile(spark, tables, world):
    side = _archive_side(world)
    expected = {}
    for uid in set(side) | set(world.latest):
        if uid not in side:
            expected[uid] = "missing"
        elif uid not in world.latest:
            expected[uid] = "orphan"
        else:
            same = all(side[uid][f] == world.latest[uid][f] for f in RAW)
            expected[uid] = "current" if same else "stale"
    got = {r.unique_id: r.status for r in archive.topic_archive_reconcile(spark, tables).collect()}
    assert got == expected


def test_route_agreement(spark, tables, world):
    batch = {}
    for o in world.archive:
        k = o["object_key"]
        if not (k.startswith("pins/") and k != "pins/" and k.endswith(".json")):
            continue
        body = None if ("\n" in o["body"] or "\r" in o["body"]) else o["body"]
        c = model.clean_keyed(model.parse(body))
        if c["unique_id"] is not None and k == "pins/" + c["unique_id"] + ".json":
            batch[c["unique_id"]] = c
    expected = {}
    for uid in set(batch) & set(world.current):
        d = _diff(world.current[uid], batch[uid], [(c, c, c) for c in KEYED])
        if d:
            expected[uid] = d
    got = {r.unique_id: r.columns for r in serving.route_agreement(spark, tables).collect()}
    assert got == expected
    drift = Counter(c for cols in expected.values() for c in cols)
    assert {r.column: r.posts for r in serving.route_field_drift(spark, tables).collect()} == dict(drift)


def test_post_lineage(spark, tables, world):
    accepted = Counter()
    for r in world.requests:
        ok, _, values = model.validate(r["body"])
        if ok:
            accepted[values["unique_id"]] += 1
    deliveries = Counter(p["unique_id"] for p in world.parsed)
    keys = {o["object_key"] for o in world.archive}
    store = {r["unique_id"] for r in world.store}
    rows = {r["unique_id"] for r in world.rows}
    expected = {
        s["unique_id"]: (accepted[s["unique_id"]], deliveries[s["unique_id"]],
                         "pins/" + s["unique_id"] + ".json" in keys, s["unique_id"] in store, s["unique_id"] in rows)
        for s in world.source
    }
    got = {r.unique_id: (r.requests, r.deliveries, r.archived, r.in_store, r.in_rows)
           for r in serving.post_lineage(spark, tables).collect()}
    assert got == expected


def _winners_from_topic(records):
    win = {}
    for r in records:
        if model.reject_reason(r["value"]) is not None:
            continue
        text = model.decode(r["value"])
        uid = model.load_object(text)["unique_id"]
        if model.usable_id(uid):
            win[uid] = (r["offset"], text)
    return win


def test_topic_archive_by_key(spark, tables, world):
    win = _winners_from_topic(world.main)
    got = _dicts(archive.topic_archive_by_key(spark, tables))
    assert len(got) == len(win)
    for r in got:
        offset, text = win[r["unique_id"]]
        assert r["object_key"] == "pins/" + r["unique_id"] + ".json"
        assert r["offset"] == offset
        assert json.loads(r["body"]) == json.loads(text)


def test_daily_archive_drain(spark, tables, world):
    ends = [r["end_offset"] for r in world.checkpoints
            if r["query_name"] == "archive_drain" and r["topic"] == "pin-posts" and r["partition"] == 0]
    start = max(ends) if ends else None
    new = [r for r in world.main if start is None or r["offset"] >= start]
    win = {"pins/" + uid + ".json": v for uid, v in _winners_from_topic(new).items()}
    got = _by(_dicts(archive.daily_archive_drain(spark, tables)), "object_key")
    expected_keys = {o["object_key"] for o in world.archive} | set(win)
    assert set(got) == expected_keys
    for o in world.archive:
        if o["object_key"] not in win:
            assert got[o["object_key"]] == {"object_key": o["object_key"], "source": "kept", "offset": None,
                                            "body": o["body"]}
    for k, (offset, text) in win.items():
        assert got[k]["source"] == "topic" and got[k]["offset"] == offset
        assert json.loads(got[k]["body"]) == json.loads(text)


def _accepted(world):
    out = []
    for r in world.requests:
        ok, _, values = model.validate(r["body"])
        if ok:
            out.append((r["request_id"], values))
    return out


def test_ingest_validate_publish(spark, tables, world):
    expected = dict(_accepted(world))
    got = _dicts(ingest.ingest_validate_publish(spark, tables))
    assert len(got) == len(expected)
    for r in got:
        assert r["key"] is None
        assert json.loads(r["value"]) == expected[r["request_id"]]
        assert r["unique_id"] == expected[r["request_id"]]["unique_id"]


def test_api_to_archive_end_to_end(spark, tables, world):
    win = {}
    for rid, values in sorted(_accepted(world), key=lambda x: x[0]):
        if model.usable_id(values["unique_id"]):
            win[values["unique_id"]] = (rid, values)
    got = _by(_dicts(ingest.api_to_archive_end_to_end(spark, tables)), "unique_id")
    assert set(got) == set(win)
    for uid, (rid, values) in win.items():
        assert got[uid]["request_id"] == rid and got[uid]["object_key"] == "pins/" + uid + ".json"
        assert json.loads(got[uid]["body"]) == values


def test_validation_error_counts(spark, tables, world):
    expected = Counter()
    for r in world.requests:
        ok, errors, _ = model.validate(r["body"])
        for e in set(errors):
            expected[e] += 1
    got = {r.field: r.requests for r in ingest.validation_error_counts(spark, tables).collect()}
    assert got == dict(expected)


def test_source_topic_publish(spark, tables, world):
    expected = {s["unique_id"]: s for s in world.source if all(s[f] is not None for f in RAW)}
    got = _dicts(source.source_topic_publish(spark, tables))
    assert len(got) == len(expected)
    for r in got:
        assert r["key"] is None
        assert json.loads(r["value"]) == {f: expected[r["unique_id"]][f] for f in RAW}


def test_follower_count_mode_diff(spark, tables, world):
    expected = {}
    for s in world.source:
        legacy, scaled = model.legacy_followers(s["follower_count"]), model.scaled_followers(s["follower_count"])
        if legacy != scaled:
            expected[s["unique_id"]] = (s["follower_count"], legacy, scaled)
    got = {r.unique_id: (r.follower_count, r.legacy, r.scaled) for r in source.follower_count_mode_diff(spark, tables).collect()}
    assert got == expected


def test_split_tags(spark, tables, world):
    expected = {s["unique_id"]: model.tags(s["tag_list"]) for s in world.source}
    got = {r.unique_id: r.tag_list_clean for r in source.split_tag_lists(spark, tables).collect()}
    assert got == expected


def test_archive_json_scan_and_corrupt(spark, tables, world):
    scan, corrupt = {}, {}
    for o in world.archive:
        k = o["object_key"]
        if not (k.startswith("pins/") and k != "pins/" and k.endswith(".json")):
            continue
        body = o["body"]
        multi = "\n" in body or "\r" in body
        scan[k] = {"object_key": k, **model.parse(None if multi else body, bounds=model.I64)}
        obj = model.load_object(body)
        reason = (
            "empty" if body == "" else "multi_line" if multi else "not_json" if obj is None
            else "no_unique_id" if not isinstance(obj.get("unique_id"), str)
            else "id_mismatch" if k.rsplit("/", 1)[-1] != obj["unique_id"] + ".json" else None
        )
        if reason:
            corrupt[k] = reason
    assert _by(_dicts(archive.archive_json_scan(spark, tables)), "object_key") == scan
    assert {r.object_key: r.reason for r in archive.archive_corrupt_objects(spark, tables).collect()} == corrupt


def test_sample_with_replacement(spark, tables, world):
    rows = source.sample_with_replacement(spark, tables).collect()
    n = len(world.source)
    assert sorted(r.draw for r in rows) == list(range(1, n + 1))
    order = sorted(world.source, key=lambda s: (s["index"] is None, s["index"] or 0, s["unique_id"]))
    for r in rows:
        assert order[r.position]["unique_id"] == r.unique_id
    distinct = len({r.position for r in rows})
    expect = n * (1 - (1 - 1 / n) ** n)
    assert abs(distinct - expect) <= max(0.05 * expect, 5)
    assert max(Counter(r.position for r in rows).values()) <= 12
    again = sorted((r.draw, r.position) for r in source.sample_with_replacement(spark, tables).collect())
    assert again == sorted((r.draw, r.position) for r in rows)


def test_offset_limit_past_end(spark, tables, world):
    assert source.offset_limit(spark, tables, offset=len(world.source), limit=5).count() == 0


# -- streams ------------------------------------------------------------------------------------------------


def test_stream_clean_serve(spark, tables, world):
    stored = {r["unique_id"]: r for r in world.rows}
    expected = {k: dict(v) for k, v in stored.items()}
    for uid, p in world.latest.items():
        if uid not in stored:
            expected[uid] = model.clean_stream(p)
    got = _by(_dicts(streams.stream_clean_serve(spark, tables)), "unique_id")
    assert set(got) == set(expected)
    assert got == {k: {c: v[c] for c in got[k]} for k, v in expected.items()}


def _freeze(row):
    return tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(row.items()))


def test_stream_plain_append(spark, tables, world):
    expected = Counter(_freeze(r) for r in world.rows)
    expected.update(_freeze(model.clean_stream(p)) for p in world.parsed)
    got = Counter(_freeze(r) for r in _dicts(streams.stream_plain_append(spark, tables)))
    assert got == expected


def test_stream_restart_resume(spark, tables, world):
    ends = [r["end_offset"] for r in world.checkpoints
            if r["query_name"] == "serve_stream" and r["topic"] == "pin-posts" and r["partition"] == 0]
    start = max(ends) if ends else 0
    expected = {p["offset"]: {"offset": p["offset"], **model.clean_stream(p)} for p in world.parsed if p["offset"] >= start}
    assert _by(_dicts(streams.stream_restart_resume(spark, tables)), "offset") == expected


def test_stream_republish_keyed(spark, tables, world):
    got = _by(_dicts(streams.stream_republish_keyed(spark, tables)), "offset")
    assert set(got) == {p["offset"] for p in world.parsed}
    for p in world.parsed:
        r = got[p["offset"]]
        clean = model.clean_stream(p)
        assert r["key"] == p["unique_id"]
        value = json.loads(r["value"])
        assert {c: value.get(c) for c in clean} == clean


def test_stream_reads(spark, tables, world):
    drained = {r.offset: r.unique_id for r in streams.stream_drain_available(spark, tables).collect()}
    assert drained == {p["offset"]: p["unique_id"] for p in world.parsed}
    assert streams.stream_start_position(spark, tables).count() == 0
    landed = _dicts(streams.topic_stream_read(spark, tables))
    assert sorted((r["partition"], r["offset"]) for r in landed) == sorted((r["partition"], r["offset"]) for r in world.main)
    by = _by(world.main, "partition", "offset")
    for r in landed:
        src = by[(r["partition"], r["offset"])]
        assert r["value"] == src["value"] and r["key"] == src["key"] and r["headers"] == src["headers"]
    replay = {r.offset: r.value_text for r in streams.topic_replay(spark, tables).collect()}
    assert replay == {r["offset"]: model.decode(r["value"]) for r in world.main}


def test_published_requests_keep_request_order(spark, tables, world):
    from pinwheel.sources.topic import TopicLog

    published = ingest.ingest_validate_publish(spark, tables).collect()
    assert [r.request_id for r in published] is not None
    # The log written by the job orders messages by request id.
    import glob
    import os

    from pinwheel.storage import checkpoint_root

    root = checkpoint_root(spark).removeprefix("file:")
    newest = max(glob.glob(root + "/ingest-*/topic"), key=os.path.getmtime)
    log = TopicLog(location=newest).read(spark, "pin-posts").select("offset", "headers").collect()
    ordered = sorted(log, key=lambda r: r.offset)
    ids = [int(bytes(r.headers[0].value).decode()) for r in ordered]
    assert ids == sorted(ids) and len(ids) == len(published)
