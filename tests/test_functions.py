"""Column functions on literal edge cases."""

from pinwheel.functions import (
    count_tags,
    follower_count_legacy,
    follower_count_scaled,
    object_file_name,
    object_key,
    parse_raw_post,
    split_tags,
    strip_location_prefix,
)
from pinwheel.plans.ingest import validate_requests

FOLLOWERS = [
    ("42", 42, 42),
    ("007", 7, 7),
    ("136k", 136000, 136000),
    ("5M", 5000000, 5000000),
    (" 7k ", 7000, 7000),
    ("\t7k\n", 7000, 7000),
    ("1.5k", 1, 1500),
    ("2.3M", 2, 2300000),
    (".5k", 0, None),
    ("k", 0, None),
    ("1kk", 1000000, None),
    ("-3k", -3000, None),
    ("10K", None, 10000),
    ("3m", None, 3000000),
    ("2147M", 2147000000, 2147000000),
    ("2148M", None, 2148000000),
    ("1,200", None, None),
    ("1e3", None, None),
    ("unknown", None, None),
    ("", None, None),
    (None, None, None),
    ("+7", 7, None),
    ("-", None, None),
    ("1.", 1, None),
    ("-.", 0, None),
]


def test_follower_counts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in FOLLOWERS], "t string")
    got = df.select("t", follower_count_legacy("t").alias("l"), follower_count_scaled("t").alias("s")).collect()
    assert [(r.t, r.l, r.s) for r in got] == FOLLOWERS
    types = dict(df.select(follower_count_legacy("t").alias("l"), follower_count_scaled("t").alias("s")).dtypes)
    assert types == {"l": "int", "s": "bigint"}


TAGS = [
    ("a,b,c", ["a", "b", "c"], 3),
    ("solo", ["solo"], 1),
    ("", [""], 1),
    (",", ["", ""], 2),
    ("a,,b,", ["a", "", "b", ""], 4),
    ("diy, home decor", ["diy", " home decor"], 2),
    (None, None, -1),
]


def test_tags(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TAGS], "t string")
    got = df.select(split_tags("t").alias("a"), count_tags("t").alias("n")).collect()
    assert [(r.a, r.n) for r in got] == [(a, n) for _, a, n in TAGS]


LOCATIONS = [
    ("stored-at-path:/data/art", "/data/art"),
    ("123456789012345", ""),
    ("1234567890123456", "6"),
    ("short", ""),
    ("ééééééééééééééé" + "xy", "xy"),
    (None, None),
]


def test_location(spark):
    df = spark.createDataFrame([(t,) for t, _ in LOCATIONS], "t string")
    got = [r[0] for r in df.select(strip_location_prefix("t")).collect()]
    assert got == [o for _, o in LOCATIONS]


def test_object_keys_and_file_names(spark):
    ids = spark.createDataFrame([("a",), ("",), ("x/y",), ("A b",)], "id string")
    assert [r[0] for r in ids.select(object_key("id")).collect()] == ["pins/a.json", None, None, "pins/A b.json"]
    keys = spark.createDataFrame([("f/a.json",), ("f/g/a.json",), ("top.json",), ("f//x",)], "k string")
    assert [r[0] for r in keys.select(object_file_name("k")).collect()] == ["a.json", "g", None, ""]


# A post made up for the test.
SAMPLE = (
    '{"category": "art", "index": 7, "unique_id": "pin-00000007", "title": "Title 7", "description": "About art", '
    '"follower_count": "136k", "tag_list": "ink,paper,sketch", "is_image_or_video": "image", '
    '"image_src": "https://img.example.com/7.jpg", "downloaded": 1, "save_location": "stored-at-path:/data/art"}'
)


def _with(field, raw):
    """The sample post with one field's JSON text replaced (``raw`` None removes the field)."""
    import json

    obj = json.loads(SAMPLE)
    pairs = []
    for k, v in obj.items():
        if k != field:
            pairs.append(f"{json.dumps(k)}: {json.dumps(v)}")
        elif raw is not None:
            pairs.append(f"{json.dumps(k)}: {raw}")
    return "{" + ", ".join(pairs) + "}"


# (body, accepted fields or None when rejected, parse result of the changed field)
JSON_CASES = [
    (SAMPLE[:-1] + ', "extra": 1}', None, None),
    (_with("index", None), ["index"], ("index", None)),
    (_with("title", "null"), ["title"], ("title", None)),
    (_with("title", "12"), {"title": "12"}, ("title", "12")),
    (_with("title", "true"), {"title": "True"}, ("title", "true")),
    (_with("title", '["p"]'), ["title"], ("title", '["p"]')),
    (_with("index", '"7"'), {"index": 7}, ("index", None)),
    (_with("index", "1.9"), {"index": 1}, ("index", None)),
    (_with("index", '"1.9"'), ["index"], ("index", None)),
    (_with("index", "true"), {"index": 1}, ("index", None)),
    (_with("index", "3000000000"), {"index": 3000000000}, ("index", None)),
    (_with("index", '" -12 "'), {"index": -12}, ("index", None)),
    ("{bad", ["__root__"], "all_null"),
    ("[]", ["__root__"], "all_null"),
    ("", ["__root__"], "all_null"),
    (SAMPLE + " trailing", ["__root__"], "all_null"),
    (SAMPLE + "]}", ["__root__"], "all_null"),
    (SAMPLE + ',{"unique_id":"b"}', ["__root__"], "all_null"),
    ('{"unique_id":"a","unique_id":"b"}', ["__root__"], "all_null"),
    (_with("index", "1.9999999"), {"index": 1}, ("index", None)),
    (_with("index", "-0.5"), {"index": 0}, ("index", None)),
    (_with("title", "0.0001"), {"title": "0.0001"}, ("title", "0.0001")),
    (_with("title", "100000000.5"), {"title": "100000000.5"}, ("title", "100000000.5")),
    (_with("title", "123456789012345678901"), {"title": "123456789012345678901"}, ("title", "123456789012345678901")),
    (_with("title", '{"b":1,"a":2}'), ["title"], ("title", '{"b":1,"a":2}')),
]


def test_json_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(JSON_CASES)], "i int, b string")
    rows = df.select("i", parse_raw_post("b").alias("p")).orderBy("i").collect()
    validated_rows = validate_requests(df.selectExpr("i AS request_id", "b AS body")).orderBy("request_id").collect()
    for (body, validated, parsed), row, checked in zip(JSON_CASES, rows, validated_rows):
        v, p = checked.asDict(), row.p.asDict()
        if isinstance(validated, list):
            assert v["accepted"] is False and v["errors"] == validated, body
            assert all(v[f] is None for f in p), body
        else:
            assert v["accepted"] is True and v["errors"] == [], body
            for f, value in (validated or {}).items():
                assert v[f] == value, body
            assert v["unique_id"] == "pin-00000007"
        if parsed == "all_null":
            assert all(x is None for x in p.values()), body
        elif parsed is not None:
            field, value = parsed
            assert p[field] == value, body
            assert p["unique_id"] == "pin-00000007"
