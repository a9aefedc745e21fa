"""Check audits, baselines and reports against hand-computed results on small tables.

User 1 is in the test cohort and rates books 1 to 11, book 11 twice, so that 2, 4, 6, 8, 10 and one
rating of book 11 are held out. All of user 5's ratings are in the train split: books 1 to 3, 20 to
26 and a second rating of book 2. User 7 is inactive.
"""

import math

import numpy as np
import pytest

from shelfrank.cli import get_all_jobs
from shelfrank.sources.csv_exports import HEADER
from tests.support import collect_sorted_rows, write_rows

NAN = float("nan")
TABLES = {
    "interactions": [
        *[(1, book, 1, 4, 0) for book in [*range(1, 12), 11]],
        *[(5, book, 1, 2, 0) for book in [1, 2, 3, *range(20, 27)]],
        *[
            (5, 2, 0, 6, 1),
            (7, 1, 2, 0, 0),
            (None, 30, 1, 5, 0),
            (7, None, 1, None, None),
        ],
    ],
    "user_id_map": [(1, "one"), (5, "five"), (9, "nine")],
    "book_id_map": [
        (book, str(book)) for book in [1, *range(3, 12), *range(20, 27), 30]
    ],
    "user_factors": [(1, [2.0], 0.5)],
    "book_factors": [(2, [1.0], 0.5), (4, [3.0], 0.5), (11, [2.0], 1.5)],
    "ranked_lists": [
        (1, "a", 1, [1, 99, 2]),
        (2, "a", 1, None),
        (3, "a", 5, [2, 2]),
        (4, "b", None, [20]),
        (5, "b", 7, [None]),
    ],
    "tuning_trials": [
        (1, 1, "als", 5, 0.1, None, None, 1.0),
        (2, 1, "als", 10, 0.1, None, None, 0.75),
        (3, 1, "als", 10, 1.0, None, None, 0.75),
        (4, 2, "als", 5, 0.1, None, None, 0.5),
        (5, 2, "bpr", None, None, 0.1, "adagrad", 0.5),
        (6, 2, "bpr", None, None, 0.05, "adadelta", 0.875),
        (7, 3, "bpr", None, None, 0.1, "adagrad", NAN),
    ],
    # Deliberately corrupted lines.
    "interaction_csv_lines": [
        (line_id, "a.csv", line)
        for line_id, line in enumerate(
            [
                HEADER,
                "",
                "1,2",
                "1,2,yes,4.5,",
                ',"3000000000",1,4,',
                "1,2,1,6,",
                "1,2,1,,",
            ]
        )
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        write_rows(data_dir, name, rows)
    return lambda name, **options: collect_sorted_rows(
        get_all_jobs()[name](spark, str(data_dir), **options)
    )


def test_downsample_coverage_at_0_and_100_percent(run):
    assert run("downsample_coverage", percents=[0, 100]) == [
        (0, "test", 0, 0, 0, 0, 0),
        (0, "validation", 0, 0, 0, 0, 0),
        (100, "test", 14, 6, 1, 4, 1),
        (100, "validation", 14, 0, 0, 0, 0),
    ]


def test_leaderboard_averages_per_user_then_across_users(run):
    ideal_dcg = np.cumsum(1 / np.log2(np.arange(2, 13)))
    list_1_metrics = np.array([(1 + 2 / 3) / 11, 0.02, 1.5 / ideal_dcg[10]])
    list_3_metrics = np.array([2 / 10, 0.02, ideal_dcg[1] / ideal_dcg[9]])
    assert run("recommender_leaderboard") == [
        pytest.approx(("a", 3, 2, *((list_1_metrics / 2 + list_3_metrics) / 2))),
        ("b", 1, 1, 0, 0, 0),
    ]
