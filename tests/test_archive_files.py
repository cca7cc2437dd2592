"""The per-key object layout: written objects read back exactly through the binary file scan."""

import tempfile

from pyspark.sql import functions as F

from pinwheel.plans.archive import topic_archive_by_key
from pinwheel.sources.archive import in_folder, read_object_store, write_object_files


def test_object_files_round_trip(spark, sf001):
    objects = topic_archive_by_key(spark, sf001).select("object_key", "body")
    root = tempfile.mkdtemp(prefix="pinwheel-objects-")
    assert write_object_files(objects, root) == objects.count()
    listed = read_object_store(spark, root)
    got = sorted((r.object_key, r.body) for r in in_folder(listed).collect())
    assert got == sorted((r.object_key, r.body) for r in objects.collect())
    sizes = listed.select((F.col("size_bytes") == F.octet_length("body")).alias("ok")).distinct().collect()
    assert [r.ok for r in sizes] == [True]
    # Writing the same keys again replaces the objects; the listing is unchanged.
    write_object_files(objects, root)
    assert read_object_store(spark, root).count() == len(got)


def test_json_lines_round_trip(spark, sf001):
    from pinwheel.operators.cleaning import parse_posts
    from pinwheel.schema import RAW_FIELDS
    from pinwheel.sources.archive import read_json_lines, write_json_lines

    objects = topic_archive_by_key(spark, sf001).select("object_key", "body")
    path = tempfile.mkdtemp(prefix="pinwheel-jsonl-") + "/archive"
    write_json_lines(objects, path)
    scanned = read_json_lines(spark, path).select(*RAW_FIELDS)
    parsed = parse_posts(objects, "body", ["object_key"], integer_type="bigint").select(*RAW_FIELDS)
    assert scanned.exceptAll(parsed).isEmpty() and parsed.exceptAll(scanned).isEmpty()
