"""The command-line runner."""

import tempfile

from pinwheel.__main__ import jobs, main


def test_runner_lists_jobs_and_writes_results(spark, sf001):
    names = jobs()
    assert {"current_posts", "stream_clean_serve", "archive_count"} <= set(names)
    out = tempfile.mkdtemp(prefix="pinwheel-cli-") + "/counts"
    main(["archive_count", sf001, "--out", out])
    assert spark.read.parquet(out).first().objects > 0
