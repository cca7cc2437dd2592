"""Column rules over many generated inputs, compared with the plain-Python rules in ``model``."""

import itertools
import json
import random

from pinwheel.functions import (
    count_tags,
    follower_count_legacy,
    follower_count_scaled,
    parse_raw_post,
    split_tags,
)
from pinwheel.plans.ingest import validate_requests
from tests import model

ALPHABET = ["0", "1", "7", ".", "k", "M", "-", "+", "x", " ", "\t"]


def test_follower_counts_on_every_short_string(spark):
    texts = ["".join(p) for n in range(5) for p in itertools.product(ALPHABET, repeat=n)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", follower_count_legacy("t").alias("l"), follower_count_scaled("t").alias("s")).collect()
    for r in got:
        assert r.l == model.legacy_followers(r.t), repr(r.t)
        assert r.s == model.scaled_followers(r.t), repr(r.t)


def test_tags_on_generated_lists(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(["a", "B", " ", ",", "é", ""]) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts + [None]], "t string")
    for r in df.select("t", split_tags("t").alias("a"), count_tags("t").alias("n")).collect():
        assert r.a == model.tags(r.t) and r.n == model.tag_count(r.t)


def _random_value(rng):
    choice = rng.randrange(12)
    return [
        lambda: rng.choice(["x", "", " 7 ", "7", "-3", "1.9", "Ünï", 'q"uote']),
        lambda: rng.randint(-5, 5),
        lambda: rng.choice([2**31, -(2**31) - 1, 2**40, 2**63 - 1]),
        lambda: rng.choice([1.9, -2.5, 0.0, 1e3]),
        lambda: rng.choice([True, False]),
        lambda: None,
        lambda: [1, "p"],
        lambda: {"a": 1},
        lambda: rng.randint(0, 3000),
        lambda: "pin-" + str(rng.randint(0, 9)),
        lambda: rng.choice(["136k", "2.3M", " 7k "]),
        lambda: "MISSING",
    ][choice]()


def test_parse_and_validate_on_generated_bodies(spark):
    rng = random.Random(5)
    bodies = []
    for _ in range(1500):
        obj = {}
        for f in model.RAW:
            v = _random_value(rng) if rng.random() < 0.4 else ("pin-1" if f == "unique_id" else 1 if f in model.INTS else "v")
            if v != "MISSING":
                obj[f] = v
        if rng.random() < 0.2:
            obj["extra"] = 1
        text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.1:
            text = text[: rng.randint(0, len(text))]
        bodies.append(text)
    bodies += ["", "null", "[]", "{}", "plain text", " {} ", "{} {}", '{"a":1},', None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    rows = df.select("i", parse_raw_post("b").alias("p")).orderBy("i").collect()
    validated_rows = validate_requests(df.selectExpr("i AS request_id", "b AS body")).orderBy("request_id").collect()
    for body, r, checked in zip(bodies, rows, validated_rows):
        accepted, errors, values = model.validate(body) if body is not None else (False, ["__root__"], {})
        v = checked.asDict()
        assert (v["accepted"], v["errors"]) == (accepted, errors), body
        if accepted:
            assert {f: v[f] for f in model.RAW} == values, body
        assert r.p.asDict() == model.parse(body), body


def test_object_keys_round_trip_to_ids(spark):
    from pyspark.sql import functions as F

    from pinwheel.functions import object_key
    from pinwheel.functions.text import id_from_object_key

    rng = random.Random(3)
    pieces = ["a", "Z", " ", ".json", "é", "\n", "-", "/", "", "pins"]
    ids = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(2000)]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    rows = df.select("id", object_key("id").alias("k")).select("id", "k", id_from_object_key("k").alias("back"))
    for r in rows.collect():
        usable = r.id != "" and "/" not in r.id
        assert (r.k is not None) == usable, repr(r.id)
        if usable:
            assert r.k == "pins/" + r.id + ".json" and r.back == r.id, repr(r.id)
    assert df.filter(F.col("id").isNull()).count() == 0
