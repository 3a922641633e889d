"""Streaming jobs: files land in several deliveries, the job stops and resumes
from its checkpoint between them, and the final table must equal the batch
result over all rows."""

import os

import pyarrow.parquet as pq
import pytest

from coursepulse.plans import streams
from coursepulse.sources.tables import table_path
from oracle import assert_same_rows, data_root, duckdb_frame


def deliver(table, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def split_by(table, column: str, parts: int, descending: bool = False):
    """Cut a table into ``parts`` consecutive slices ordered by ``column``."""
    order = "descending" if descending else "ascending"
    ordered = table.sort_by([(column, order)])
    size = -(-ordered.num_rows // parts)
    return [ordered.slice(i * size, size) for i in range(parts)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_activity_counts_each_row_once(spark, tmp_path, scale):
    root = data_root(scale)
    pipeline = streams.run_activity(spark, str(tmp_path / "pipeline"))
    folders = {t: str(tmp_path / t) for t in ("submissions", "forum_posts", "quiz_attempts")}
    halves = {t: split_by(pq.read_table(table_path(root, t)), "run_id", 2) for t in folders}
    for t, folder in folders.items():
        deliver(halves[t][0], folder, "a")
    streams.stream_run_activity(spark, root, pipeline, folders)
    for t, folder in folders.items():
        deliver(halves[t][1], folder, "b")
        # The first half is delivered again: its rows are copies and count once.
        deliver(halves[t][0], folder, "a_again")
    got = streams.stream_run_activity(spark, root, pipeline, folders)
    assert_same_rows(got.select("run_id", "course_id", "user_id", "submissions", "posts",
                                "attempts"), root, streams.STREAM_RUN_ACTIVITY_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_refresh_rewrites_only_new_runs(spark, tmp_path, scale):
    root = data_root(scale)
    runs = pq.read_table(table_path(root, "extraction_runs"))
    early, late = split_by(runs, "started_at", 2)
    source = str(tmp_path / "runs")
    pipeline = streams.feature_refresh(spark, root, str(tmp_path / "pipeline"))
    deliver(late, source, "a")
    streams.incremental_feature_refresh(spark, root, pipeline, source)
    refreshed_once = pipeline.published_runs(spark).count()
    # Older runs arrive after newer ones, and the newer runs come again.
    deliver(early, source, "b")
    deliver(late, source, "c")
    got = streams.incremental_feature_refresh(spark, root, pipeline, source)
    assert_same_rows(got, root, streams.INCREMENTAL_FEATURE_REFRESH_SQL)
    log = spark.read.parquet(pipeline.log_path)
    current = duckdb_frame(root, """
        SELECT count(DISTINCT course_id) AS n FROM extraction_runs WHERE status = 'complete'""")
    assert pipeline.published_runs(spark).count() == int(current["n"][0])
    # Each logged refresh is a strictly newer complete run of its course.
    assert log.count() == log.dropDuplicates(["course_id", "run_id"]).count()
    assert refreshed_once <= log.count()
