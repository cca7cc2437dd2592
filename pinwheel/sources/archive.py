"""The raw archive: an object-store folder holding one JSON object per post id.

An archive is read as a table of objects (``object_key``, ``size_bytes``, ``last_modified``, ``etag``, ``body``).
``read_object_store`` builds that table from real files with Spark's ``binaryFile`` source; ``write_archive`` and
``read_archive`` keep it as a Parquet table, which is how jobs here store archives they produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.functions.text import ARCHIVE_FOLDER

ARCHIVE_COLUMNS = ["object_key", "size_bytes", "last_modified", "etag", "body"]


def read_object_store(spark: SparkSession, root: str, folder: str = ARCHIVE_FOLDER) -> DataFrame:
    """List and load every object under ``<root>/<folder>/`` (nested keys included) as an archive table.

    Keys are paths relative to ``root``; bodies are decoded as UTF-8.
    """
    prefix = root.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix + folder)
    )
    return files.select(
        F.substring_index(F.col("path"), prefix, -1).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.md5(F.col("content")).alias("etag"),
        F.col("content").cast("string").alias("body"),
    )


def in_folder(objects: DataFrame, folder: str = ARCHIVE_FOLDER) -> DataFrame:
    """Objects listed under ``folder/``, without the folder's own placeholder object ``folder/``."""
    key = F.col("object_key")
    return objects.filter(key.startswith(folder + "/") & (key != folder + "/"))


def json_objects(objects: DataFrame, folder: str = ARCHIVE_FOLDER) -> DataFrame:
    """Objects of the folder whose key ends in '.json' (nested keys included; '.json.tmp' and others left out)."""
    return in_folder(objects, folder).filter(F.col("object_key").endswith(".json"))


def write_archive(objects: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Store ``object_key``/``body`` rows as an archive table, computing size, time and etag of each object.

    ``objects`` must hold one row per key: a later record for a key is merged before writing, not appended.
    """
    extra = extra or []
    objects.select(
        "object_key",
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        F.current_timestamp().alias("last_modified"),
        F.md5(F.col("body").cast("binary")).alias("etag"),
        "body",
        *extra,
    ).write.mode("errorifexists").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_object_files(objects: DataFrame, root: str) -> int:
    """Store each ``object_key``/``body`` row as its own object ``<root>/<object_key>``, the per-key layout of an
    object store; writing a key again replaces its object. Returns the number of objects written.

    Tasks write their rows' objects in parallel through Arrow's filesystem layer (local paths, or URIs such as
    ``s3://`` where Arrow has that filesystem). ``objects`` must hold one row per key.
    """
    base = root.rstrip("/")

    def put(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, prefix = fs.FileSystem.from_uri(base) if "://" in base else (fs.LocalFileSystem(), base)
        for batch in batches:
            for key, body in zip(batch["object_key"], batch["body"]):
                path = f"{prefix}/{key}"
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(path) as out:
                    out.write(body.encode("utf-8"))
            yield pd.DataFrame({"written": [len(batch)]})

    counts = objects.select("object_key", "body").mapInPandas(put, "written long")
    return int(counts.agg(F.sum("written")).first()[0] or 0)


def write_json_lines(objects: DataFrame, path: str) -> None:
    """Store object bodies as JSON Lines text files under ``path``, one single-line body per line.

    Many objects share a file, which suits a scan far better than one small object per key; ``objects`` must hold
    one row per key (merge a later record for a key before writing, as the per-key layout would overwrite it).
    """
    objects.select(F.regexp_replace("body", r"[\r\n]+", " ").alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The bodies in JSON Lines archive files as they are written, one ``body`` per line."""
    return spark.read.text(path).withColumnRenamed("value", "body")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan JSON Lines archive files into the raw post columns with the types schema inference gives them
    (integers as 64-bit); the schema is given, so the scan makes no inference pass."""
    from pinwheel.schema import raw_post_schema
    from pyspark.sql import types as T

    return spark.read.schema(raw_post_schema(T.LongType())).option("mode", "PERMISSIVE").json(path)
