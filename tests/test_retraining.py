from datetime import datetime

import numpy as np
import pytest

from shelfrank.plans.maintenance import published_model_dir, retrain_and_promote
from shelfrank.sources.tables import table_path
from tests import brute_force as plain
from tests.support import data_folder, collect_sorted_rows, write_model, write_rows

BEFORE = datetime(2025, 4, 20, 23, 59, 59)
CUTOFF = datetime(2025, 4, 21)


def upsert(
    update_id: int, user_id: int, book_id: int, rating: int, logged_at: datetime
) -> tuple:
    return update_id, user_id, book_id, "upsert", 1, rating, 0, BEFORE, logged_at


def test_post_cutoff_ratings_decide_promotion_without_leaking_into_training(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    write_model(data_dir, np.ones((2, 1)), np.ones((30, 1)))
    write_rows(
        data_dir, "interactions", [(n // 10, n % 10, 1, 5, 0) for n in range(20)]
    )
    eleventh_rating = upsert(1, 0, 10, 5, BEFORE)
    model_scores = []
    for version, (rating, is_promoted) in enumerate([(5, True), (1, False)], start=1):
        held_out = [upsert(2, 0, 10, rating, CUTOFF)] * 2 + [
            upsert(3, 1, 20, 4, CUTOFF)
        ]
        write_rows(
            data_dir,
            "interaction_updates",
            [eleventh_rating, *held_out, upsert(4, 0, 1, 0, CUTOFF)],
        )

        actual = collect_sorted_rows(
            retrain_and_promote(
                spark, str(data_dir), output_dir, "2025-04-21T02:00+02:00"
            )
        )

        model_scores.append(
            plain.score_all_pairs(f"{output_dir}/retrained/version={version}")
        )
        assert actual == [
            (
                2,
                0,
                10,
                rating,
                1.0,
                pytest.approx(model_scores[-1][0][10]),
                is_promoted,
            ),
            (3, 1, 20, 4, 1.0, None, is_promoted),
        ]
        published_scores = plain.score_all_pairs(published_model_dir(spark, output_dir))
        assert published_scores == (
            model_scores[-1] if is_promoted else plain.score_all_pairs(data_dir)
        )
    assert model_scores[0] == model_scores[1] and model_scores[0][0][
        10
    ] == pytest.approx(5, abs=0.3)
    history = spark.read.parquet(table_path(output_dir, "retrain_and_promote"))
    assert collect_sorted_rows(history.select("stored_rmse", "is_promoted")) == [
        (0, False),
        (4, True),
    ]


def test_retrained_model_outperforms_stored_model_on_sample_data(spark):
    predictions = retrain_and_promote(spark, data_folder("sf0.01")).toPandas().dropna()
    stored_rmse, new_rmse = (
        plain.root_mean_square(predictions.rating - predictions[col])
        for col in predictions.columns[4:6]
    )
    assert new_rmse < 0.85 * stored_rmse and predictions.is_promoted.all()
