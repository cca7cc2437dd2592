"""The profile of payload fields against Python's JSON reader."""

import datetime
import json
import re
from collections import defaultdict

from pinwheel.plans import payloads
from pinwheel.schema import RAW_FIELDS
from pinwheel.sources.tables import read_table

TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}


def _refuse(_):
    raise ValueError


def _types(text):
    try:
        found = json.loads(text, parse_constant=_refuse) if text is not None else None
    except ValueError:
        found = None
    if not isinstance(found, dict):
        return [(None, "not_object")]
    return [(k, TYPES[type(v)]) for k, v in found.items()] + [(k, "missing") for k in RAW_FIELDS if k not in found]


def _profile(rows):
    times = defaultdict(list)
    for origin, time, text in rows:
        for field, kind in _types(text):
            times[origin, field, kind].append(time)
    return {(*k, len(v), min(v), max(v)) for k, v in times.items()}


def test_odd_payloads(spark):
    # Made-up texts: repeated names, numbers of every form, and texts that only look like one object.
    texts = [
        '{"title": 1, "title": "x", "index": 1.0, "a b": 1e3, "downloaded": 18446744073709551616, "e": null, "f": [1]}',
        '{"g": {"title": 1}, "h": true, "index": "7", "k\\u0041": -3, "": 0.5, "Title": ""}',
        ' {"index"\n: 1}\n', "{}", "[]", "null", "", None, "7", '{"index": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}',
        "{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1', '{"a": 1,}', "{a: 1}",
    ]
    start = datetime.datetime(2026, 2, 1)
    rows = [("api", start + datetime.timedelta(hours=n), text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "origin string, time timestamp, text string")
    assert {tuple(r) for r in payloads.field_types(df).collect()} == _profile(rows)


def test_profile_of_all_origins(spark, tables):
    rows = [("api", r.received_at, r.body) for r in read_table(spark, tables, "api_requests").collect()]
    for r in read_table(spark, tables, "archive_objects").collect():
        if re.fullmatch(r"pins/.*\.json", r.object_key, re.S):
            rows.append(("archive", r.last_modified, r.body))
    records = {
        r.offset: ("topic", r.timestamp, r.value and r.value.decode(errors="replace"))
        for r in read_table(spark, tables, "topic_messages").filter("topic = 'pin-posts'").collect()
    }
    found = {tuple(r) for r in payloads.payload_field_profile(spark, tables).collect()}
    assert found == _profile([*rows, *records.values()])
