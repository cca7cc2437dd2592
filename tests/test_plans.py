"""Physical plans: no Python per row, skew-safe keep-latest, pruned scans and a shuffle-free cleaning chain."""

import pytest

from pinwheel.plans import archive, ingest, serving, source, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    topic.parse_topic_values,
    topic.clean_stream_records,
    topic.current_posts,
    topic.key_violations,
    topic.repeated_key_deliveries,
    topic.append_key_conflicts,
    topic.offset_gap_report,
    topic.checkpoint_lag,
    ingest.validate_post_bodies,
    ingest.validation_error_counts,
    archive.clean_batch_records,
    archive.archive_json_scan,
    archive.topic_archive_reconcile,
    serving.keyed_store_diff,
    serving.route_agreement,
    serving.post_lineage,
    source.follower_count_mode_diff,
    source.offset_limit,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_per_row(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_latest_is_limited_before_the_shuffle(spark, sf001):
    plan = topic.current_posts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = topic.current_posts(spark, sf001)
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string,offset:bigint>" in scan
    assert "EqualTo(topic,pin-posts)" in scan


def test_cleaning_chain_has_no_shuffle(spark, sf001):
    # A large table arrives in many splits; stand that in with a table cut into many partitions up front.
    objects = archive.archive_objects(spark, sf001).repartition(4 * spark.sparkContext.defaultParallelism)
    plan = _plan(archive.clean_archive(objects))
    assert plan.count("Exchange") == 1


# Each job and the number of JSON sources it parses.
PARSING_JOBS = [
    (topic.current_posts, 1),
    (topic.key_violations, 1),
    (topic.repeated_key_deliveries, 1),
    (serving.route_agreement, 2),
    (ingest.validate_post_bodies, 1),
    (ingest.validation_error_counts, 1),
]


@pytest.mark.parametrize("job,sources", PARSING_JOBS, ids=[j.__name__ for j, _ in PARSING_JOBS])
def test_each_body_is_parsed_once(spark, sf001, job, sources):
    # Filters on parsed fields must not be pushed beneath the parse, which would parse every value twice.
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert sum(1 for node in plan.split("\n") if "parseJson" in node) == sources
