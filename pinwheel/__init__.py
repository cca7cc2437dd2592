"""pinwheel: ingest, clean, archive and serve social-media post records ("pins") with Spark.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame`` functions plus named jobs that read a
folder of tables. One cleaning path serves batch and streaming; connectors (Kafka, JDBC, keyed stores, object
stores) are arguments, with Parquet folders standing in for them where no such system is present.
"""

__version__ = "0.1.0"
