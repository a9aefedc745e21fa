import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from shelfrank.functions.metrics import rmse
from shelfrank.operators.outside_lists import score_lists
from shelfrank.operators.ranking import collect_top_k_lists, top_k_with_positions
from shelfrank.sources.tables import create_literal_table
from tests.support import collect_sorted_rows

# Each case: predicted list, relevant books, expected (average precision, precision@5, NDCG@5).
CASES = [
    ([9, 1, 8, 2, 7], [1, 2, 3], (0.333333, 0.4, 0.498189)),
    ([3, 1, 2], [3, 2, 1], (1, 0.6, 1)),
    ([1, 2], [1, 2, 3, 4], (0.5, 0.4, 0.636682)),
    ([1, 1], [1, 2], (1, 0.4, 1)),
    ([9, 9, 9, 9, 9, 1], [1], (1 / 6, 0, 0)),
    ([7, 8], [1], (0, 0, 0)),
    ([1], [], (0, 0, 0)),
    ([], [1], (0, 0, 0)),
]


def test_ranking_metrics_match_known_values_and_mllib(spark):
    lists = create_literal_table(
        spark,
        [
            (n, n, predicted, relevant)
            for n, (predicted, relevant, _) in enumerate(CASES)
        ],
        "list_id bigint, user_id bigint, recommendations array<bigint>, relevant array<bigint>",
    )
    ratings = lists.selectExpr("user_id", "explode(relevant) AS book_id")
    metric_names = {
        "average_precision": "meanAveragePrecision",
        "precision_at_5": "precisionAtK",
        "ndcg_at_5": "ndcgAtK",
    }

    scored = score_lists(lists.drop("relevant"), ratings, cutoffs=[5], k=5)

    assert [
        row[1:] for row in collect_sorted_rows(scored.select("list_id", *metric_names))
    ] == [pytest.approx(expected, abs=1e-6) for *_, expected in CASES]
    mllib_input = lists.selectExpr(
        "cast(recommendations AS array<double>) AS prediction",
        "cast(relevant AS array<double>) AS label",
    )
    mllib_metrics = [
        RankingEvaluator(metricName=name, k=5).evaluate(mllib_input)
        for name in metric_names.values()
    ]
    assert list(scored.agg(*map(F.avg, metric_names)).first()) == pytest.approx(
        mllib_metrics
    )


def test_rmse_matches_mllib_and_skips_null_scores(spark):
    df = create_literal_table(
        spark, [(5, 4.0), (3, 3.0), (1, 3.0), (2, None)], "rating int, score double"
    )
    mllib_rmse = RegressionEvaluator(labelCol="rating", predictionCol="score").evaluate(
        df.dropna()
    )
    assert df.agg(rmse()).first()[0] == pytest.approx(mllib_rmse) == 1.290994


def test_ties_at_the_cutoff_are_kept_or_broken(spark):
    scores = [(1, 0.9), (2, 0.8), (4, 0.7), (3, 0.7), (3, 0.7), (5, 0.2)]
    df = create_literal_table(
        spark,
        [(1, *row) for row in scores],
        "user_id bigint, book_id bigint, score double",
    )

    def collect_top_k(keep_ties: bool) -> list[tuple]:
        top_k_df = top_k_with_positions(df, "score", 3, keep_ties)
        return collect_sorted_rows(top_k_df.select("list_position", "book_id", "rank"))

    assert collect_top_k(keep_ties=True) == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 3, 3),
        (4, 3, 3),
        (5, 4, 3),
    ]
    assert collect_top_k(keep_ties=False) == [(1, 1, 1), (2, 2, 2), (3, 3, 3)]
    assert collect_sorted_rows(collect_top_k_lists(df, "score", 3)) == [
        (1, [1, 2, 3, 3, 4], 5, 0.7)
    ]
