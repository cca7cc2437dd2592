"""The post topic: bounded and streaming reads of a record log with Kafka's envelope, and publishing to it.

``TopicLog`` names where a topic lives. With ``format="kafka"`` it goes through Spark's Kafka source and sink,
whose options (start and end offsets, per-trigger caps, data-loss handling) do the work. Any other format reads a
folder of files holding the same envelope columns, which stands in for a broker where none is present: offsets are
then plain column filters that reach the file scan.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pinwheel.schema import TOPIC_ENVELOPE

# Topic the ingest API publishes raw posts to, and the side topic that carries cleaned posts.
POST_TOPIC = "pin-posts"
CLEAN_TOPIC = "pin-posts-clean"

Start = str | Mapping[int, int]
"""A start position: 'earliest', 'latest', or the first offset to read for each partition."""


# How Kafka's offset options spell a partition's first retained record.
EARLIEST = -2


def kafka_offsets(topic: str, offsets: Mapping[int, int]) -> str:
    """Offsets by partition in the JSON form of Kafka's source."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


@dataclass(frozen=True)
class TopicLog:
    """Where a topic lives: Kafka bootstrap servers (``format="kafka"``), or a folder of envelope files.

    ``file_glob`` restricts which files and subfolders of the folder make up the log; ``options`` go to the reader or writer.
    """

    location: str
    format: str = "parquet"
    file_glob: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    # -- Kafka -----------------------------------------------------------------------------------------------
    def _kafka(self, reader, topic: str, records: Mapping[str, str] | None = None):
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.location)
            .option("includeHeaders", "true")
        )
        for k, v in {**(records or {"subscribe": topic}), **self.options}.items():
            reader = reader.option(k, v)
        return reader

    def _kafka_start(self, spark: SparkSession, topic: str, start: Start) -> str:
        """The start as Kafka's source takes it, which wants an offset for every partition that the topic has."""
        if isinstance(start, str):
            return start
        return kafka_offsets(topic, {p: start.get(p, EARLIEST) for p in {*self._kafka_ends(spark, topic), *start}})

    def _kafka_ends(self, spark: SparkSession, topic: str) -> dict[int, int]:
        """Next offset of each partition, as the broker tells it; no record is read.

        Asks through the Kafka client that Spark's Kafka source brings along.
        """
        kafka, java = spark._jvm.org.apache.kafka, spark._jvm.java.util
        settings = java.Properties()
        settings.put("bootstrap.servers", self.location)
        for name in ("key.deserializer", "value.deserializer"):
            settings.put(name, "org.apache.kafka.common.serialization.ByteArrayDeserializer")
        for name, value in self.options.items():
            if name.startswith("kafka."):
                settings.put(name.removeprefix("kafka."), value)
        consumer = kafka.clients.consumer.KafkaConsumer(settings)
        try:
            partitions = java.ArrayList()
            for info in consumer.partitionsFor(topic):
                partitions.add(kafka.common.TopicPartition(topic, info.partition()))
            ends = consumer.endOffsets(partitions)
            return {p.partition(): int(ends.get(p)) for p in partitions}
        finally:
            consumer.close()

    # -- files -----------------------------------------------------------------------------------------------
    def _files(self, reader):
        reader = reader.format(self.format).schema(TOPIC_ENVELOPE)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        if self.file_glob:
            # Spark streams a folder or a pattern, but no single file; the braces make a pattern of a plain name too.
            return reader.load(f"{self.location.rstrip('/')}/{{{self.file_glob}}}")
        return reader.load(self.location)

    @staticmethod
    def _from(start: Mapping[int, int]) -> Column:
        """Records at or after the given offset of their partition; other partitions from their start.

        Written as plain comparisons joined by AND/OR so that the scan receives them as pushed filters and skips
        row groups below the start.
        """
        cond = F.lit(True)
        for p, o in start.items():
            cond = cond & ((F.col("partition") != p) | (F.col("offset") >= o))
        return cond

    @staticmethod
    def _before(ends: Mapping[int, int]) -> Column:
        """Records below the given offset of their partition; none of other partitions."""
        cond = F.lit(False)
        for p, o in ends.items():
            cond = cond | ((F.col("partition") == p) & (F.col("offset") < o))
        return cond

    # -- reads -----------------------------------------------------------------------------------------------
    def read(
        self, spark: SparkSession, topic: str, start: Start = "earliest", ends: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Bounded read of ``topic`` from ``start`` to the end offsets; the read then stops.

        Without ``ends`` the read goes to the end of the log, which every action on the result may find further on. With
        the ``end_offsets`` of a moment, every action gets the same records.
        """
        if self.is_kafka and ends is not None:
            # Only the partitions that have an end are read, so that one added since then needs none.
            begin = {p: EARLIEST if start == "earliest" else end if start == "latest" else start.get(p, EARLIEST)
                     for p, end in ends.items()}
            return (
                self._kafka(spark.read, topic, {"assign": json.dumps({topic: sorted(ends)})})
                .option("startingOffsets", kafka_offsets(topic, begin))
                .option("endingOffsets", kafka_offsets(topic, ends))
                .load()
            )
        if ends is not None:
            return self.read(spark, topic, start).filter(self._before(ends))
        if self.is_kafka:
            return (
                self._kafka(spark.read, topic)
                .option("startingOffsets", self._kafka_start(spark, topic, start))
                .option("endingOffsets", "latest")
                .load()
            )
        df = self._files(spark.read).filter(F.col("topic") == topic)
        if isinstance(start, str):
            if start == "latest":
                return df.limit(0)
            return df
        return df.filter(self._from(start))

    def end_offsets(self, spark: SparkSession, topic: str, start: Start = "earliest") -> dict[int, int]:
        """Next offset to be written in each partition that has records from ``start`` on.

        A broker knows these numbers. Of files, only the partition and offset columns are read.
        """
        if self.is_kafka:
            since = {} if isinstance(start, str) else start
            ends = self._kafka_ends(spark, topic)
            return {} if start == "latest" else {p: end for p, end in ends.items() if end > since.get(p, 0)}
        rows = (
            self.read(spark, topic, start)
            .groupBy("partition")
            .agg((F.max("offset") + 1).alias("end"))
            .collect()
        )
        return {int(r["partition"]): int(r["end"]) for r in rows}

    def read_stream(
        self,
        spark: SparkSession,
        topic: str,
        start: Start = "latest",
        checkpoint: str | None = None,
        max_offsets_per_trigger: int | None = None,
        fail_on_data_loss: bool = False,
    ) -> DataFrame:
        """Subscribe to ``topic`` as an unbounded table of envelopes, headers included.

        ``start`` applies to a query's first run only; afterwards the query resumes from its checkpoint. With
        ``fail_on_data_loss`` off, offsets that were deleted or never written are skipped instead of failing.
        """
        if self.is_kafka:
            reader = (
                self._kafka(spark.readStream, topic)
                .option("startingOffsets", self._kafka_start(spark, topic, start))
                .option("failOnDataLoss", str(fail_on_data_loss).lower())
            )
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
            return reader.load()
        if max_offsets_per_trigger:
            raise ValueError("only a Kafka log can cap the offsets per trigger")
        df = self._files(spark.readStream).filter(F.col("topic") == topic)
        if start == "earliest":
            return df
        if start == "latest":
            start = self._first_run_start(spark, topic, checkpoint)
        return df.filter(self._from(start))

    def _first_run_start(self, spark: SparkSession, topic: str, checkpoint: str | None) -> dict[int, int]:
        """Resolve 'latest' once, at the first run, and keep it beside the query's checkpoint for later runs."""
        if checkpoint is None:
            return self.end_offsets(spark, topic)
        path = f"{checkpoint.rstrip('/')}/start_offsets"
        try:
            rows = spark.read.schema("partition int, offset long").json(path).collect()
            if rows:
                return {int(r["partition"]): int(r["offset"]) for r in rows}
        except AnalysisException:
            pass
        ends = self.end_offsets(spark, topic)
        spark.createDataFrame(list(ends.items()), "partition int, offset long").coalesce(1).write.mode(
            "errorifexists"
        ).json(path)
        return ends

    # -- writes ----------------------------------------------------------------------------------------------
    def publish(self, messages: DataFrame, topic: str, ordered: bool = False) -> None:
        """Write messages (``key``, ``value`` and optionally ``headers``) to ``topic``.

        On Kafka the broker assigns offsets, and partitions too unless the messages are ``ordered``: then they go to the
        partition in their column ``partition``, in the order of ``offset``. A file log has no broker, so the caller
        always supplies both columns, and the messages are appended as envelope files.
        """
        cols = messages.columns
        headers = (
            F.col("headers")
            if "headers" in cols
            else F.lit(None).cast(TOPIC_ENVELOPE["headers"].dataType)
        )
        if self.is_kafka:
            sent = in_offset_order(messages) if ordered else messages
            writer = (
                sent.select("key", "value", headers.alias("headers"), *(["partition"] if ordered else []))
                .write.format("kafka")
                .option("kafka.bootstrap.servers", self.location)
                .option("topic", topic)
            )
            for k, v in self.options.items():
                writer = writer.option(k, v)
            writer.save()
            return
        envelope = messages.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(1).alias("timestampType"),
            headers.alias("headers"),
        )
        writer = envelope.write.mode("append").format(self.format)
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.save(self.location)


def in_offset_order(messages: DataFrame) -> DataFrame:
    """Messages arranged so that one task sends all those of a topic partition, in the order of their offsets."""
    return messages.repartition("partition").sortWithinPartitions("partition", "offset")


def header(name: str, value: Column) -> Column:
    """A single-entry header list: (name, value as UTF-8 bytes)."""
    return F.array(F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")))


def header_value(name: str) -> Column:
    """Text of the first header called ``name``, or NULL."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == name)
    return F.get(found, 0)["value"].cast("string")


def topic_log_of(data_dir: str, table: str = "topic_messages") -> TopicLog:
    """The file log kept as table ``table`` of a folder of Parquet tables: one file, or a folder of them."""
    return TopicLog(location=data_dir.rstrip("/"), format="parquet", file_glob=f"{table}.parquet")


def main_records(envelopes: DataFrame, topic: str = POST_TOPIC, columns: list[str] | None = None) -> DataFrame:
    """Records of ``topic``, each (topic, partition, offset) once: a redelivered identical row is the same record.

    Rows equal in (topic, partition, offset) are identical copies, so a plain ``distinct`` over the needed
    ``columns`` (default: the whole envelope) removes them; it is planned as a hash aggregation with a map-side
    pass, and carries only those columns through the shuffle.
    """
    records = envelopes.filter(F.col("topic") == topic)
    if columns is not None:
        keep = ["topic", "partition", "offset"] + [c for c in columns if c not in ("topic", "partition", "offset")]
        records = records.select(*keep)
    return records.distinct()
