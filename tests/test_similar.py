"""Related rows against a comparison of all pairs, on label sets made up for the test and on the posts' own tags."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pinwheel.operators import similar
from pinwheel.plans import topic


def _similarities(sets, key, most):
    """The ``most`` highest similarities to other rows, found by comparing the row with every other."""
    own = sets[key]
    found = [len(own & other) / len(own | other) for k, other in sets.items() if k != key and own & other]
    return sorted(found, reverse=True)[:most]


def _check(sets, rows, most):
    listed = defaultdict(list)
    for key, rank, other, similarity in sorted(rows):
        assert other != key and rank == len(listed[key]) + 1
        assert similarity == pytest.approx(len(sets[key] & sets[other]) / len(sets[key] | sets[other]))
        listed[key].append((other, similarity))
    for key in sets:
        assert len({other for other, _ in listed[key]}) == len(listed[key])
        assert [s for _, s in listed[key]] == pytest.approx(_similarities(sets, key, most)), key


@pytest.mark.parametrize(("narrow", "crowd"), [(10, 100_000), (3, 100_000), (10, 20), (3, 5)])
def test_made_up_sets(spark, monkeypatch, narrow, crowd):
    monkeypatch.setattr(similar, "NARROW", narrow)
    monkeypatch.setattr(similar, "CROWD", crowd)
    rng = random.Random(narrow)
    # "new" is in most sets, forty rows have the same labels, and one set is wider than any subset search takes.
    sets = {f"r{n}": set(rng.sample("abcdefghijkl", rng.randint(0, 6))) | ({"new"} if n % 3 else set()) for n in range(150)}
    sets |= {f"same{n}": {"a", "new"} for n in range(40)} | {"wide": set("abcdefghijklmnop"), "alone": {"zz"}, "none": set()}
    df = spark.createDataFrame([(k, list(v)) for k, v in sets.items()] + [("null", None)], "id string, labels array<string>")
    rows = similar.most_similar(df, "id", "labels", most=4).collect()
    _check(sets, [tuple(r) for r in rows], 4)
    assert not {"alone", "none", "null"} & {r.id for r in rows}


def test_subsets_are_shuffled_once(spark):
    schema = "set long, text string, labels array<string>, size int, rows int, members array<string>"
    sets = spark.createDataFrame([(1, "a,b", ["a", "b"], 2, 1, ["x"]), (2, "a", ["a"], 1, 1, ["y"])], schema)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = similar._narrow_links(sets, 11)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # A join that isn't a broadcast would shuffle all subsets of all sets again.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_no_rows(spark):
    df = spark.createDataFrame([], "id string, labels array<string>")
    assert similar.most_similar(df, "id", "labels").collect() == []


def test_related_posts(spark, tables):
    sets = {
        r.unique_id: {t.strip(" \t\r\n").lower() for t in (r.tag_list or "").split(",")} - {""}
        for r in topic.current_posts(spark, tables).select("unique_id", "tag_list").collect()
    }
    found = topic.related_posts(spark, tables).select("unique_id", "rank", "related_id", F.col("similarity"))
    _check(sets, [tuple(r) for r in found.collect()], 10)
