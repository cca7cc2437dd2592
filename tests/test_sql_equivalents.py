"""Jobs that have an equivalent SQL statement, compared with that SQL run by DuckDB over the same tables."""

import datetime
import math

import duckdb
import pytest

from pinwheel.plans import archive, serving, source, topic

TABLES = ["pin_source", "api_requests", "topic_messages", "archive_objects", "pin_store", "pin_rows", "stream_checkpoints"]

CASES = [
    (source.follower_counts_legacy, source.FOLLOWER_COUNT_LEGACY_SQL),
    (source.follower_counts_scaled, source.FOLLOWER_COUNT_SCALED_SQL),
    (source.count_tag_lists, source.COUNT_TAGS_SQL),
    (source.strip_location_prefixes, source.STRIP_LOCATION_PREFIX_SQL),
    (source.object_keys, source.OBJECT_KEY_SQL),
    (source.source_table_scan, source.SOURCE_TABLE_SCAN_SQL),
    (source.offset_limit, source.OFFSET_LIMIT_SQL),
    (archive.archive_listing, archive.ARCHIVE_LISTING_SQL),
    (archive.archive_count, archive.ARCHIVE_COUNT_SQL),
    (archive.object_file_names, archive.OBJECT_FILE_NAME_SQL),
    (archive.archive_file_name_collisions, archive.ARCHIVE_FILE_NAME_COLLISIONS_SQL),
    (serving.serving_tables_agreement, serving.SERVING_TABLES_AGREEMENT_SQL),
    (source.split_tag_lists, source.SPLIT_TAGS_SQL),
    (source.follower_count_mode_diff, source.FOLLOWER_COUNT_MODE_DIFF_SQL),
    (topic.offset_gap_report, topic.OFFSET_GAP_REPORT_SQL),
    (topic.checkpoint_lag, topic.CHECKPOINT_LAG_SQL),
    (source.category_variants, source.CATEGORY_VARIANTS_SQL),
    (source.unreadable_follower_counts, source.UNREADABLE_FOLLOWER_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, tables).collect())
    assert got == expected
