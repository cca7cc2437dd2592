"""Micro-batch writers for ``foreachBatch`` and helpers that start and finish stream queries.

``foreachBatch`` delivers each micro-batch at least once: after a failure the last batch runs again with the same
records. The writers here add nothing that is already there, so a repeated batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pinwheel.operators.cleaning import clean_stream, parse_messages
from pinwheel.operators.keys import latest_per_key
from pinwheel.schema import POSITION, STREAM_TABLE
from pinwheel.sources.tables import KeyedTable, new_table
from pinwheel.sources.topic import TopicLog
from pinwheel.streaming.progress import ProgressLedger

BatchFn = Callable[[DataFrame, int], None]

# 2^24 offsets of one topic partition share a part of a record table. A micro-batch looks up its own blocks only.
BLOCK_BITS = 24


def cleaned_records(envelopes: DataFrame, log: TopicLog | None = None) -> DataFrame:
    """Envelope rows (stream or batch) parsed and cleaned into the 13-column shape, with partition and offset.

    With the ``log`` they were read from, ``source`` names it and the topic. Nothing is removed, so a stream keeps no state.
    """
    keep = ["partition", "offset"]
    if log is not None:
        envelopes = envelopes.withColumn("source", F.concat(F.lit(log.location + "/"), "topic"))
        keep = ["source", *keep]
    return clean_stream(parse_messages(envelopes, keep=keep), keep=keep)


def record_table(spark: SparkSession, job: str) -> KeyedTable:
    """A new table of cleaned records that tells them apart by their place in the log, and is partitioned by it."""
    schema = T.StructType([*POSITION.fields, *STREAM_TABLE.fields])
    block = F.concat_ws("-", F.hex(F.xxhash64("source")), "partition", F.shiftright("offset", BLOCK_BITS))
    return new_table(spark, job, schema, POSITION.fieldNames(), block)


def with_progress(fn: BatchFn, ledger: ProgressLedger | None, query_name: str, topic: str) -> BatchFn:
    """Wrap a batch writer so that the batch's offsets are committed to ``ledger`` after its data is written."""
    if ledger is None:
        return fn

    def run(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id)
        ledger.commit(batch, query_name, topic, batch_id)

    return run


def persisted(fn: BatchFn) -> BatchFn:
    """Keep the micro-batch on executors while ``fn`` reads it several times (one scan of the source)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def append_records(table: KeyedTable) -> BatchFn:
    """Writer that appends every record to a ``record_table``, each once however often it is delivered."""

    def run(batch: DataFrame, batch_id: int) -> None:
        table.insert(batch.dropDuplicates(POSITION.fieldNames()))

    return run


def append_posts(table: KeyedTable, rejects: KeyedTable, key: str = "unique_id", order: str = "offset") -> BatchFn:
    """Writer that appends, per new key, the batch's record with the highest ``order``.

    Keys that the table holds are left alone (a stored row wins), and records without a key go to the ``record_table``
    ``rejects``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        append_records(rejects)(batch.filter(F.col(key).isNull()), batch_id)
        table.insert(latest_per_key(batch.filter(F.col(key).isNotNull()), key, order))

    return run


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query with its own checkpoint; ``available_now`` processes what is waiting, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query that stops by itself, and surface its failure if it had one."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
