"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables. All but the last give
back documents with the columns that they had, whatever other columns these are. Null texts count as empty ones, repeated rows
are judged alike, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.decontaminate import find_test_passages, item_windows
from pinwheel.llm.packing import packed_texts
from pinwheel.llm.quality import good_texts
from pinwheel.llm.rules import passes, rule_ledger
from pinwheel.llm.simhash import one_of_each
from pinwheel.llm.tables import settled, whole_row
from pinwheel.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones among them, predicts to be good."""
    return good_texts(docs, read_table(spark, sf_dir, "labels"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    whole = docs.select(whole_row(docs).alias("document"), "text")
    return rule_ledger(whole).filter(passes()).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    return one_of_each(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark's items."""
    windows = item_windows(read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    whole = docs.select(whole_row(docs).alias("document"), "text")
    return find_test_passages(whole, windows).filter("n_hit = 0").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token pieces, each with its place in the training sequences."""
    return packed_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_untested),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what a stage gives is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
