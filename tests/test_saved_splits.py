"""Downstream jobs reuse only compatible saved splits, and a model stays tied to its splits."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfrank.plans import audits, maintenance, preparation
from shelfrank.plans.inputs import load_splits, splits_sql
from shelfrank.sources.storage import VersionedTable
from shelfrank.sources.tables import table_path
from tests.support import assert_same_rows, run_sql, write_rows

FRESH_SPLITS_SQL = splits_sql("interactions")


@pytest.fixture
def data(odd_dir, tmp_path) -> str:
    """Create a directory with interactions and their change feed, where splits can be saved."""
    for name in ("interactions", "interaction_updates"):
        table_dir = Path(table_path(str(tmp_path / "data"), name))
        table_dir.mkdir(parents=True)
        (table_dir / "first.parquet").symlink_to(table_path(odd_dir, name))
    return str(tmp_path / "data")


def test_each_split_is_saved_as_a_separate_partition(spark, odd_dir, tmp_path):
    splits = preparation.split_interactions(spark, odd_dir, str(tmp_path))
    assert dict(splits.groupBy("split").count().collect()) == {
        split: pq.read_table(
            tmp_path / f"splits.parquet/version=1/split={split}"
        ).num_rows
        for split in ("train", "validation", "test")
    }


def test_downstream_jobs_reuse_saved_splits(spark, odd_dir, tmp_path):
    preparation.split_interactions(spark, odd_dir, str(tmp_path))
    actual = preparation.downsample_and_split(spark, str(tmp_path))
    assert_same_rows(actual, run_sql(preparation.DOWNSAMPLE_AND_SPLIT_SQL, odd_dir))


def test_refreshed_splits_match_full_recompute(spark, odd_dir, tmp_path):
    assert maintenance.refresh_saved_splits(spark, odd_dir, str(tmp_path)).count() > 0

    saved_splits = VersionedTable(spark, table_path(str(tmp_path), "splits"))
    merged_splits_sql = f"WITH {maintenance.MERGED_SQL} {splits_sql('merged')}"
    assert_same_rows(saved_splits.read(1), run_sql(FRESH_SPLITS_SQL, odd_dir))
    assert_same_rows(saved_splits.latest(), run_sql(merged_splits_sql, odd_dir))
    assert maintenance.refresh_saved_splits(spark, odd_dir, str(tmp_path)).count() == 0


def test_audit_reflects_merged_table_after_split_and_refresh(spark, data, tmp_path):
    preparation.split_interactions(spark, data, data)
    changes = maintenance.refresh_saved_splits(spark, data, data)
    preparation.downsample_and_split(spark, data, data)

    merged_dir = str(tmp_path / "merged")
    maintenance.merge_interaction_updates(spark, data, merged_dir)
    assert_same_rows(changes, run_sql(maintenance.REFRESH_SAVED_SPLITS_SQL, data))
    assert_same_rows(
        audits.split_audit(spark, data), run_sql(audits.SPLIT_AUDIT_SQL, merged_dir)
    )


@pytest.mark.parametrize("fault", ["sampled", "other_seed", "stale", "unrecorded"])
def test_incompatible_saved_splits_are_ignored(spark, data, caplog, fault):
    if fault == "sampled":
        preparation.downsample_and_split(spark, data, data)
    elif fault == "unrecorded":
        VersionedTable(spark, table_path(data, "splits")).publish(
            load_splits(spark, data).limit(5)
        )
    else:
        preparation.split_interactions(
            spark, data, data, seed=3 if fault == "other_seed" else 2
        )
    if fault == "stale":
        write_rows(data, "interactions", [(2, 9999, 1, 4, 0)], part="second")

    assert_same_rows(load_splits(spark, data), run_sql(FRESH_SPLITS_SQL, data))
    assert "passing over the splits" in caplog.text


def test_full_job_fails_when_only_sampled_splits_exist(spark, odd_dir, tmp_path):
    sample = preparation.downsample_and_split(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        load_splits(spark, str(tmp_path), fraction=0.2), sample.drop("is_cold")
    )
    with pytest.raises(ValueError, match="no splits of fraction 1"):
        audits.split_audit(spark, str(tmp_path))
