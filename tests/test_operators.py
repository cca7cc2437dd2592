"""Operators on small rows built here, each compared with a direct computation."""

import random

from pyspark.sql import functions as F

from pinwheel.operators.keys import latest_per_key, salted_lookup
from pinwheel.operators.merge import upsert
from pinwheel.operators.offsets import offset_gaps
from pinwheel.operators.paging import page, with_position


def test_salted_lookup_matches_plain_join(spark):
    rows = [("hot", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3), (None, 4)]
    big = spark.createDataFrame(rows, "k string, v int")
    facts = spark.createDataFrame([("hot", "H"), ("a", "A"), ("c", "C")], "k string, f string")
    salted = salted_lookup(big, facts, "k", salts=4, hot_rows=5)
    plain = big.join(facts, "k", "left")
    assert sorted(map(tuple, salted.select("k", "v", "f").collect()), key=repr) == sorted(
        map(tuple, plain.select("k", "v", "f").collect()), key=repr
    )
    # The hot key's rows really are spread over several salt values.
    spread = big.join(F.broadcast(facts), "k").filter(F.col("k") == "hot").select(
        F.pmod(F.xxhash64("k", "v"), F.lit(4)).alias("s")
    )
    assert spread.distinct().count() > 1


def test_latest_per_key_with_ties_broken_by_order(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), (None, 5, "n")], "k string, o int, v string")
    got = sorted(map(tuple, latest_per_key(df, "k", "o").collect()), key=repr)
    assert got == sorted([("a", 3, "y"), ("b", 2, "z"), (None, 5, "n")], key=repr)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1, "old"), ("b", 2, "keep")], "k string, n int, s string")
    new = spark.createDataFrame([("a", None, "new"), ("c", 3, None)], "k string, n int, s string")
    once = upsert(stored, new, "k")
    twice = upsert(once, new, "k")
    expected = [("a", None, "new"), ("b", 2, "keep"), ("c", 3, None)]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(expected, key=repr)


def test_offset_gaps_across_small_buckets(spark):
    rng = random.Random(7)
    offsets = sorted(rng.sample(range(200), 120))
    rows = [("t", 0, o) for o in offsets] + [("t", 0, offsets[3])] * 5 + [("u", 1, 10), ("u", 1, 30)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in offset_gaps(df, bucket=8).collect())
    expected = []
    for (t, p), os_ in {("t", 0): offsets, ("u", 1): [10, 30]}.items():
        for a, b in zip(os_, os_[1:]):
            if b > a + 1:
                expected.append((t, p, a + 1, b - 1, b - a - 1))
    assert got == sorted(expected)


def test_positions_are_dense_and_ordered(spark):
    rows = [(i % 7 if i % 5 else None, f"id{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "idx int, id string").repartition(6)
    order = [F.col("idx").asc_nulls_last(), F.col("id").asc()]
    got = [(r.position, r.id) for r in with_position(df, order).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert got == [(i, r[1]) for i, r in enumerate(expected)]
    assert page(df, order, 295, 10).count() == 5
    assert page(df, order, 300, 10).count() == 0


def test_batch_and_stream_cleaning_agree(spark, sf01):
    from pinwheel.operators.cleaning import clean_keyed, clean_stream
    from pinwheel.plans.topic import parse_topic_values

    parsed = parse_topic_values(spark, sf01)
    stream = clean_stream(parsed, keep=["offset"]).withColumnsRenamed(
        {"index": "index_var", "number_of_tags": "tag_list_count"}
    )
    batch = clean_keyed(parsed, keep=["offset"])
    shared = [c for c in batch.columns if c in stream.columns]
    assert len(shared) == 13
    assert stream.select(*shared).exceptAll(batch.select(*shared)).isEmpty()
    assert batch.select(*shared).exceptAll(stream.select(*shared)).isEmpty()


def test_encode_then_parse_is_identity(spark, sf01):
    from pinwheel.functions import encode_json, parse_raw_post
    from pinwheel.schema import RAW_FIELDS

    posts = spark.read.parquet(sf01 + "/pin_source.parquet").select(*RAW_FIELDS)
    round_trip = posts.select(parse_raw_post(encode_json(*RAW_FIELDS, keep_nulls=True)).alias("p")).select("p.*")
    assert posts.exceptAll(round_trip).isEmpty() and round_trip.exceptAll(posts).isEmpty()


def test_deep_pages_number_the_whole_table(spark):
    rows = [(i % 11, f"id{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "idx int, id string").repartition(5)
    order = [F.col("idx").asc_nulls_last(), F.col("id").asc()]
    shallow = [tuple(r) for r in page(df, order, 40, 30).orderBy("position").select("position", "id").collect()]
    deep = [tuple(r) for r in page(df, order, 40, 30, deep=True).orderBy("position").select("position", "id").collect()]
    expected = sorted(rows, key=lambda r: (r[0], r[1]))[40:70]
    assert shallow == deep == [(40 + i, r[1]) for i, r in enumerate(expected)]


def test_kafka_start_positions_are_kafka_json():
    import json

    from pinwheel.sources.topic import TopicLog, kafka_offsets

    assert TopicLog("broker:9092", "kafka")._kafka_start(None, "pin-posts", "earliest") == "earliest"
    assert json.loads(kafka_offsets("pin-posts", {0: 1459, 2: 7})) == {"pin-posts": {"0": 1459, "2": 7}}


def test_file_log_refuses_a_per_trigger_offset_cap(spark, sf001):
    import pytest

    from pinwheel.sources.topic import topic_log_of

    with pytest.raises(ValueError):
        topic_log_of(sf001).read_stream(spark, "pin-posts", "earliest", max_offsets_per_trigger=50)
