"""Keyed tables write and read only what a load concerns; Kafka offsets cover every partition. Rows are made up."""

import json
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from pinwheel.schema import STREAM_TABLE
from pinwheel.sources.tables import KeyedTable, new_table
from pinwheel.sources.topic import TopicLog
from pinwheel.streaming.writers import BLOCK_BITS, record_table



def _posts(spark, ids, title):
    rows = [tuple({"unique_id": i, "title": title}.get(f) for f in STREAM_TABLE.fieldNames()) for i in ids]
    return spark.createDataFrame(rows, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STREAM_TABLE.fields))


def _files(table):
    return {os.path.join(d, f) for d, _, files in os.walk(table.location) for f in files if f.endswith(".parquet")}


def _part(path):
    return os.path.basename(os.path.dirname(path))


def test_upsert_writes_only_the_parts_of_its_keys(spark):
    table = new_table(spark, "posts", STREAM_TABLE, ["unique_id"])
    table.append(_posts(spark, map(str, range(200)), "old"))
    before = _files(table)
    table.upsert(_posts(spark, ["7", "new"], "changed"))
    touched = {_part(f) for f in before ^ _files(table)}
    assert 1 <= len(touched) <= 2 and len({_part(f) for f in before}) > 10
    titles = {r.unique_id: r.title for r in table.read().collect()}
    assert len(titles) == 201 == table.read().count()
    assert {i for i, t in titles.items() if t == "changed"} == {"7", "new"}
    table.upsert(_posts(spark, [], "none"))
    assert table.read().count() == 201


def test_upsert_takes_rows_looked_up_before(spark):
    table = new_table(spark, "posts", STREAM_TABLE, ["unique_id"])
    table.append(_posts(spark, map(str, range(50)), "old"))
    stored = table.alike(table._placed(_posts(spark, ["7", "8", "new"], "")))
    table.upsert(_posts(spark, ["7"], "changed"), stored)
    assert sorted((r.unique_id, r.title) for r in table.read().collect()) == sorted(
        (str(i), "changed" if i == 7 else "old") for i in range(50)
    )


def test_lookup_reads_only_the_parts_of_its_keys(spark):
    table = new_table(spark, "posts", STREAM_TABLE, ["unique_id"])
    table.append(_posts(spark, map(str, range(200)), "old"))
    stored = table.alike(table._placed(_posts(spark, ["7"], "new")))
    assert {_part(f) for f in stored.inputFiles()} == {f"part={stored.first()['part']}"}
    assert "PartitionFilters: [isnotnull(part" in stored._jdf.queryExecution().executedPlan().toString()


def test_records_are_looked_up_in_their_block_of_offsets(spark):
    table = record_table(spark, "records")
    for n in range(3):
        place = {"source": "log", "partition": 0, "offset": (n << BLOCK_BITS) + 5}
        rows = _posts(spark, ["a"], str(n))
        for name, value in place.items():
            rows = rows.selectExpr("*", f"{value!r} AS `{name}`")
        for _ in range(2):
            table.insert(rows)
        assert len(table.alike(table._placed(rows)).inputFiles()) == 1
    assert sorted(r.title for r in table.read().collect()) == ["0", "1", "2"]


def test_an_existing_table_is_left_as_it_is(spark):
    table = new_table(spark, "posts", STREAM_TABLE, ["unique_id"])
    table.append(_posts(spark, ["a"], "kept"))
    other = StructType([StructField("extra", StringType())])
    KeyedTable(spark, table.name, table.location, other, ["extra"]).ensure()
    assert "extra" not in spark.table(table.name).columns and table.read().count() == 1
    # Another session's catalog may not know the table, but finds its rows.
    spark.sql(f"DROP TABLE {table.name}")
    assert [r.title for r in table.ensure().read().collect()] == ["kept"]


class _Reader:
    """Notes the options that a Kafka read would get."""

    def __init__(self):
        self.options = {}

    def format(self, name):
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.options


class _Session:
    def __init__(self):
        self.read, self.readStream = _Reader(), _Reader()


@pytest.fixture
def kafka(monkeypatch):
    monkeypatch.setattr(TopicLog, "_kafka_ends", lambda self, spark, topic: {0: 50, 1: 7, 2: 0})
    return TopicLog("broker:9092", "kafka")


def test_kafka_start_names_every_partition(kafka):
    options = kafka.read_stream(_Session(), "posts", {0: 12})
    assert json.loads(options["startingOffsets"]) == {"posts": {"0": 12, "1": -2, "2": -2}}
    assert options["subscribe"] == "posts"


def test_kafka_replay_has_fixed_ends(kafka):
    session = _Session()
    ends = kafka.end_offsets(session, "posts", {0: 12, 1: 7})
    assert ends == {0: 50}
    options = kafka.read(session, "posts", {0: 12, 1: 7}, ends)
    assert json.loads(options["assign"]) == {"posts": [0]} and "subscribe" not in options
    assert json.loads(options["startingOffsets"]) == {"posts": {"0": 12}}
    assert json.loads(options["endingOffsets"]) == {"posts": {"0": 50}}


def test_count_with_a_trailing_line_terminator_is_no_number(spark):
    from pinwheel.functions import follower_count_legacy, follower_count_scaled

    df = spark.createDataFrame([("7\u0085",), ("7k ",), ("7k\n",)], "t string")
    rows = df.select(follower_count_legacy("t").alias("a"), follower_count_scaled("t").alias("b")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (7000, 7000)]
