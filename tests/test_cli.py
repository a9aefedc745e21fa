import pyarrow.parquet as pq

from shelfrank import cli


def test_help_lists_jobs_but_not_helpers():
    help_text = cli.build_parser().format_help()
    assert "stream_daily_rmse" in help_text and "split_interactions" in help_text
    assert "load_splits" not in help_text and "daily_error_table" not in help_text


def test_job_prints_and_saves_result(spark, odd_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "sweep")
    cli.main(
        [
            "activity_threshold_sweep",
            odd_dir,
            "--minimums",
            "3",
            "700",
            "--save",
            output_dir,
        ]
    )
    assert "min_count" in capsys.readouterr().out
    assert pq.read_table(output_dir)["min_count"].to_pylist() == [3, 700]
