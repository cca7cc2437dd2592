"""Stream jobs over the post topic. Each starts a Structured Streaming query with a checkpoint of its own under a
fresh run folder, lets it process what is available, and returns what it wrote, read back as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinwheel.functions import encode_json
from pinwheel.schema import STREAM_COLUMNS, STREAM_TABLE, TOPIC_ENVELOPE
from pinwheel.sources.tables import KeyedTable, new_table, read_table
from pinwheel.sources.topic import (
    CLEAN_TOPIC,
    POST_TOPIC,
    Start,
    TopicLog,
    header,
    header_value,
    main_records,
    topic_log_of,
)
from pinwheel.storage import run_folder
from pinwheel.streaming.progress import ProgressLedger
from pinwheel.streaming.writers import (
    BatchFn,
    append_posts,
    append_records,
    cleaned_records,
    finish,
    persisted,
    record_table,
    start,
    with_progress,
)

SERVED_COLUMNS = ["unique_id", *[c for c in STREAM_COLUMNS if c != "unique_id"]]


def start_serving_stream(
    spark: SparkSession,
    log: TopicLog,
    write: BatchFn,
    checkpoint: str,
    topic: str = POST_TOPIC,
    starting: Start = "latest",
    available_now: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the serving stream: parse and clean the topic and hand each micro-batch to ``write``.

    ``write`` gets the cleaned records with their place in the log, and the batch's number. ``append_posts`` adds one row per
    new post, ``append_records`` every record; a function that calls ``append_jdbc`` serves a database. On Kafka,
    ``max_offsets_per_trigger`` bounds each micro-batch. Returns the running query; the caller decides how long to wait.
    """
    envelopes = log.read_stream(
        spark, topic, starting, checkpoint=checkpoint, max_offsets_per_trigger=max_offsets_per_trigger
    )
    return start(cleaned_records(envelopes, log).writeStream.foreachBatch(persisted(write)), checkpoint, available_now)


def stream_clean_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving stream with a key: stored posts win, each new post gets its latest record, and records without an id are
    rejected. Starts from the table as an earlier load left it and returns its final rows."""
    table = new_table(spark, "post_rows", STREAM_TABLE, ["unique_id"])
    table.append(read_table(spark, data_dir, "pin_rows"))
    writer = append_posts(table, record_table(spark, "post_rejects"))
    checkpoint = run_folder(spark, "serve_stream")
    finish(start_serving_stream(spark, topic_log_of(data_dir), writer, checkpoint, starting="earliest"))
    return table.read().select(*SERVED_COLUMNS)


def stream_plain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving stream without a key: every cleaned record is added to the rows that an earlier load left. Returns all rows."""
    table = record_table(spark, "plain_rows")
    checkpoint = run_folder(spark, "plain_stream")
    finish(start_serving_stream(spark, topic_log_of(data_dir), append_records(table), checkpoint, starting="earliest"))
    earlier = read_table(spark, data_dir, "pin_rows")
    return earlier.select(*SERVED_COLUMNS).unionByName(table.read().select(*SERVED_COLUMNS))


def resume_stream(
    spark: SparkSession,
    log: TopicLog,
    ledger: ProgressLedger,
    out: KeyedTable,
    checkpoint: str,
    query_name: str,
    topic: str = POST_TOPIC,
) -> StreamingQuery:
    """Restart a query from the progress it committed to ``ledger``: only records at or after its committed end
    offsets are read, each once, and every batch commits its offsets back to the ledger."""
    resume = ledger.resume(query_name, topic)
    writer = with_progress(append_records(out), ledger, query_name, topic)
    return start_serving_stream(spark, log, writer, checkpoint, topic, resume or "earliest")


def stream_restart_resume(spark: SparkSession, data_dir: str, query_name: str = "serve_stream") -> DataFrame:
    """Restart the serving stream after a stop; returns the cleaned records the restarted query processed."""
    folder = run_folder(spark, "restart")
    ledger = ProgressLedger(spark, folder + "/progress").seed(read_table(spark, data_dir, "stream_checkpoints"))
    out = record_table(spark, "resumed")
    finish(resume_stream(spark, topic_log_of(data_dir), ledger, out, folder + "/checkpoint", query_name))
    return out.read().select("offset", *STREAM_COLUMNS)


def stream_republish_keyed(spark: SparkSession, data_dir: str, out_topic: str = CLEAN_TOPIC) -> DataFrame:
    """Stream cleaned records as JSON to a second topic keyed by post id; returns the messages read back with
    the source offset each carries in its ``source_offset`` header."""
    folder = run_folder(spark, "republish")
    target = TopicLog(location=folder + "/topic")
    records = cleaned_records(topic_log_of(data_dir).read_stream(spark, POST_TOPIC, "earliest"))
    messages = records.select(
        F.col("unique_id").cast("binary").alias("key"),
        encode_json(*STREAM_COLUMNS).alias("value"),
        header("source_offset", F.col("offset")).alias("headers"),
        "partition",
        "offset",
    )

    # A batch that runs again is published again, as by any Kafka producer without transactions. Every message names its
    # source offset, by which readers keep one of each.
    def publish(batch: DataFrame, batch_id: int) -> None:
        target.publish(batch.dropDuplicates(["partition", "offset"]), out_topic)

    # The second topic is there from the start, so that it can be read when there was nothing to send.
    target.publish(spark.createDataFrame([], "key binary, value binary, partition int, offset bigint"), out_topic)
    finish(start(messages.writeStream.foreachBatch(publish), folder + "/checkpoint"))
    published = target.read(spark, out_topic).dropDuplicates(["partition", "offset"])
    return published.select(
        header_value("source_offset").cast("bigint").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def stream_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first run with no checkpoint starts at the end of the topic, skipping what is already there; missing
    offsets do not stop it. Returns the records it processed."""
    out = record_table(spark, "from_latest")
    checkpoint = run_folder(spark, "start_latest")
    finish(start_serving_stream(spark, topic_log_of(data_dir), append_records(out), checkpoint, starting="latest"))
    return out.read().select("offset", "unique_id", "number_of_tags")


def drain_available(spark: SparkSession, log: TopicLog, checkpoint: str, out: str, topic: str = POST_TOPIC) -> None:
    """Process every record waiting after the checkpoint's committed point, then stop (for a daily scheduler).

    Writes ``offset`` and the parsed ``unique_id`` of each record with Spark's exactly-once file sink. A redelivered
    copy of a record is an equal row there, which readers remove.
    """
    records = cleaned_records(log.read_stream(spark, topic, "earliest", checkpoint=checkpoint))
    writer = records.select("offset", "unique_id").writeStream.format("parquet").option("path", out)
    finish(start(writer, checkpoint))


def stream_drain_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run of the draining archive stream: every available record once, then the query stops."""
    folder = run_folder(spark, "drain")
    drain_available(spark, topic_log_of(data_dir), folder + "/checkpoint", folder + "/run0")
    # A run that found nothing waiting leaves no file to take the columns from.
    return spark.read.schema("offset bigint, unique_id string").parquet(folder + "/run0").distinct()


def topic_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the post topic from its earliest offset and land the full envelopes, headers included;
    returns each (partition, offset) once."""
    folder = run_folder(spark, "subscribe")
    stream = topic_log_of(data_dir).read_stream(spark, POST_TOPIC, "earliest")
    writer = stream.writeStream.format("parquet").option("path", folder + "/landed")
    finish(start(writer, folder + "/checkpoint"))
    return main_records(spark.read.schema(TOPIC_ENVELOPE).parquet(folder + "/landed"), POST_TOPIC)


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded replay of the post topic from its first offset to the end fixed at start, values as text."""
    log = topic_log_of(data_dir)
    replayed = log.read(spark, POST_TOPIC, "earliest", log.end_offsets(spark, POST_TOPIC))
    records = main_records(replayed, POST_TOPIC, ["timestamp", "value"])
    return records.select(
        "offset", "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("value_text")
    )
