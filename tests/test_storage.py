from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from shelfrank.operators import als
from shelfrank.plans import maintenance, scoring
from shelfrank.plans.inputs import load_ratings
from shelfrank.session import SQL_DEFAULTS, STREAM_DEFAULTS
from shelfrank.sources.buckets import BucketSpec
from shelfrank.sources.scratch import discard, materialize, scratch_scope
from shelfrank.sources.storage import append_report, shared_folder, write_table
from shelfrank.sources.tables import table_path
from shelfrank.streaming.shelves import stream_latest_interactions
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_failed_write_leaves_no_table_and_can_be_retried(spark, tmp_path):
    path = tmp_path / "table"
    with pytest.raises(PySparkException, match="stopped"):
        write_table(
            spark.range(9).where("assert_true(id < 8, 'stopped') IS NULL"), str(path)
        )
    assert not path.exists()
    assert write_table(spark.range(3), str(path)).count() == 3


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = list_input_files(materialize(spark.range(3)))
        assert all(
            file.is_relative_to(urlparse(shared_folder(spark)).path) for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_discard_ignores_non_scratch_tables(spark, tmp_path):
    df = write_table(spark.range(3), str(tmp_path / "table"))
    discard(df)
    assert df.count() == 3


def test_cluster_session_requires_configured_shared_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:/a/"}))
        == "hdfs:/a/shelfrank"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_local_session_uses_persistent_work_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/w"}, sparkContext=context
    )
    monkeypatch.setenv("SHELFRANK_WORK_DIR", "/chosen")
    assert shared_folder(local_session) == "/chosen/shelfrank"
    monkeypatch.delenv("SHELFRANK_WORK_DIR")
    assert shared_folder(local_session) == "file:/w/shelfrank"


def test_reads_and_streams_leave_session_config_unchanged(spark, odd_dir, tmp_path):
    session = spark.newSession()
    load_ratings(session, odd_dir).count()
    stream_latest_interactions(session, odd_dir, str(tmp_path))
    assert not any(
        session.conf.get(key, None) for key in SQL_DEFAULTS | STREAM_DEFAULTS
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_fit_cleans_up_all_scratch_tables_except_factors(spark, as_if_large, odd_dir):
    scratch_dir = Path(urlparse(shared_folder(spark)).path) / "scratch"
    existing_paths = set(scratch_dir.glob("*"))
    model = als.fit(load_ratings(spark, odd_dir), rank=2, iterations=6)
    assert set(scratch_dir.glob("*")) - existing_paths == {
        file.parent for file in list_input_files(model.stacked())
    }


def test_key_lookup_prunes_unrelated_buckets(spark, configure):
    configure({"spark.shelfrank.rowsPerBucket": 100})
    df = spark.range(1000).selectExpr("id % 50 AS key", "id")
    bucket_spec = BucketSpec.fitting(df, ["key"])
    bucketed = materialize(bucket_spec.arrange(df), ["bucket"])
    target_partition = f"bucket={bucketed.where('key = 7').first().bucket}"
    other_files = [
        file
        for file in list_input_files(bucketed)
        if file.parent.name != target_partition
    ]
    for file in other_files:
        file.write_bytes(b"unreadable")

    actual = bucket_spec.rows_for(bucketed, spark.range(7, 8).selectExpr("id AS key"))

    assert len(other_files) >= 8 and collect_sorted_rows(actual) == [
        (7, row_id) for row_id in range(7, 1000, 50)
    ]


def test_sessions_with_same_results_dir_share_report_history(spark, tmp_path):
    for session in (spark.newSession(), spark.newSession()):
        session.conf.set("spark.shelfrank.resultsDir", str(tmp_path))
        append_report(session.range(1), None, "report")
    assert (
        spark.read.parquet(table_path(str(tmp_path), "report")).distinct().count() == 2
    )


def test_reports_accumulate_over_runs(spark, odd_dir, tmp_path):
    for _ in range(2):
        report = scoring.heldout_ranking_report(
            spark, odd_dir, results_dir=str(tmp_path)
        )
    history = spark.read.parquet(table_path(str(tmp_path), "heldout_ranking_report"))
    assert report.count() == 2
    assert [count for _, count in history.groupBy("run_id").count().collect()] == [2, 2]


def test_merge_is_resumable_and_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "merged")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(maintenance, "apply_changes", lambda *_: 1 / 0)
        maintenance.merge_interaction_updates(spark, odd_dir, output_dir)

    merged = maintenance.merge_interaction_updates(spark, odd_dir, output_dir)

    assert_same_rows(
        merged, run_sql(maintenance.MERGE_INTERACTION_UPDATES_SQL, odd_dir)
    )
    invalid_sql = """
        SELECT DISTINCT update_id FROM interaction_updates
        WHERE user_id IS NULL OR book_id IS NULL OR changed_at IS NULL
           OR coalesce(change_type, '') NOT IN ('upsert', 'delete')"""
    quarantine = spark.read.parquet(table_path(output_dir, "quarantine"))
    assert_same_rows(quarantine.select("update_id"), run_sql(invalid_sql, odd_dir))

    updates_table = "interaction_updates"
    Path(table_path(output_dir, updates_table)).symlink_to(
        table_path(odd_dir, updates_table)
    )
    assert_same_rows(maintenance.merge_interaction_updates(spark, output_dir), merged)


def test_merge_rejects_input_dir_as_output_dir(spark, odd_dir):
    with pytest.raises(FileExistsError):
        maintenance.merge_interaction_updates(spark, odd_dir, odd_dir)
