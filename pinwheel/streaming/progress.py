"""A ledger of committed stream progress, in the shape of the ``stream_checkpoints`` table.

Each committed micro-batch adds one row per topic partition it read: the first offset it read and the next offset
to read. A query resumes from the largest committed end offset of its own rows; a batch committed twice (a re-run)
carries the same offsets both times and so changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pinwheel.operators.offsets import resume_positions
from pinwheel.schema import PROGRESS


class ProgressLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(PROGRESS).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], PROGRESS)

    def seed(self, rows: DataFrame) -> ProgressLedger:
        """Start the ledger from existing progress rows (for example a copy of another system's checkpoints)."""
        rows.select(*PROGRESS.fieldNames()).write.mode("append").parquet(self.path)
        return self

    def resume(self, query_name: str, topic: str) -> dict[int, int]:
        """{partition: first offset to read} for ``query_name`` on ``topic``; empty when it never committed."""
        return resume_positions(self.read(), query_name, topic)

    def commit(self, records: DataFrame, query_name: str, topic: str, batch_id: int) -> None:
        """Record that ``records`` (envelope rows of one batch) were processed: one row per partition read."""
        commit_id = F.lit(uuid.uuid4().int & ((1 << 62) - 1))
        rows = records.groupBy("partition").agg(
            F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
        )
        rows.coalesce(1).select(
            (commit_id + F.col("partition")).cast("bigint").alias("commit_id"),
            F.lit(query_name).alias("query_name"),
            F.lit(topic).alias("topic"),
            F.col("partition").cast("int").alias("partition"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "start_offset",
            "end_offset",
            F.current_timestamp().alias("committed_at"),
        ).write.mode("append").parquet(self.path)

    def next_batch_id(self, query_name: str) -> int:
        row = self.read().filter(F.col("query_name") == query_name).agg(F.max("batch_id")).first()
        return 0 if row is None or row[0] is None else int(row[0]) + 1
