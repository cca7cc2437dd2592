"""No operator loses, changes or trips over its caller's columns, whatever their names. All rows are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pinwheel.llm import decontaminate, packing, quality, rules, shards, simhash

NAMES = ["_part", "_size", "_row", "_rank", "_text", "_score", "a.b", "row", "part", "number", "found", "Length", "key0"]
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


@pytest.fixture(scope="module")
def documents(spark):
    texts = [" ".join(WORDS[i % 7 :] + WORDS) for i in range(20)] + [None, "", "x " * 3000]
    rows = [(i, t, 5, *[f"{name} {i}" for name in NAMES]) for i, t in enumerate(texts)]
    columns = ["doc_id long", "text string", "tokens int", *[f"`{name}` string" for name in NAMES]]
    return spark.createDataFrame(rows, ", ".join(columns)).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 2, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    items = [("item", " ".join(WORDS[:11]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


def _check(result, rows):
    kept = [r.asDict() for r in result.collect()]
    assert len(kept) == rows if rows is not None else len(kept) <= 23
    for r in kept:
        assert all(r[name] == f"{name} {r['doc_id']}" for name in NAMES)


def test_operators_give_columns_back(spark, documents):
    windows = decontaminate.item_windows(documents, "_part", "text")
    everything = documents.columns
    _check(shards.balanced_shards(documents, ["a.b", "_part"], F.octet_length("text"), 4), 23)
    _check(rules.rule_ledger(documents), 23)
    _check(decontaminate.find_test_passages(documents, windows), 23)
    _check(simhash.near_duplicates(documents, everything), 23)
    _check(packing.pack(documents, "tokens"), 23)
    _check(quality.good_texts(documents, spark.createDataFrame([(1, 1)], "doc_id long, quality int")), None)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_give_columns_back(spark, documents, tables, name, stage):
    result = stage(spark, documents, tables)
    assert result.columns == documents.columns
    _check(result, None)
    assert stage(spark, documents.limit(0), tables).count() == 0


def test_last_stage_packs_every_document(spark, documents, tables, tokenizers_dir):
    packed = corpus_pipeline.pack_sequences(spark, documents, tables)
    assert {r.doc_id for r in packed.collect()} == set(range(23))
    assert corpus_pipeline.pack_sequences(spark, documents.limit(0), tables).count() == 0
