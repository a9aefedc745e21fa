"""Joins against large user and book lookup tables use a single balanced shuffle."""

import numpy as np
import pytest

from shelfrank.operators import joins
from shelfrank.operators.model import FactorModel
from shelfrank.plans import preparation, scoring
from shelfrank.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, write_model, write_rows

N_ROWS = 48_000


@pytest.fixture
def folder(tmp_path, configure, monkeypatch) -> str:
    """Write interactions with null and unknown IDs, and one hot pair in a third of the rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": "512k",
            "spark.shelfrank.vectorBytesPerTask": 16_000,
        }
    )
    ids = np.random.default_rng(0).integers(-1, (210, 310), (N_ROWS, 2))
    ids[::3] = 1, 4
    for part, pairs in enumerate(np.split(np.where(ids < 0, None, ids), 12)):
        rows = [
            (user, book, 1, n % 6 or None, 0) for n, (user, book) in enumerate(pairs)
        ]
        write_rows(tmp_path, "interactions", rows, str(part))
    return str(tmp_path)


def count_rating_shuffles(df, capsys) -> int:
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return sum(") Exchange" in node and "rating#" in node for node in nodes)


def test_both_external_ids_are_attached_in_one_balanced_shuffle(spark, folder, capsys):
    write_rows(folder, "user_id_map", [(n, f"user {n}") for n in [*range(200), 7]])
    write_rows(folder, "book_id_map", [(n, f"book {n}") for n in [*range(300), None]])

    enriched = preparation.attach_external_ids(spark, folder)

    assert count_rating_shuffles(enriched, capsys) == 1
    assert_same_rows(enriched, run_sql(preparation.ATTACH_EXTERNAL_IDS_SQL, folder))
    partition_ids = enriched.selectExpr("*", "spark_partition_id() AS task").toArrow()[
        "task"
    ]
    assert np.bincount(partition_ids).max() < N_ROWS / 8


def test_pairs_are_scored_in_one_shuffle(spark, folder, capsys, monkeypatch):
    rng = np.random.default_rng(1)
    write_model(
        folder, rng.normal(size=(200, 10)), rng.normal(size=(300, 10)), user_bias=0.5
    )

    scored = scoring.score_pairs(spark, folder)

    assert count_rating_shuffles(scored, capsys) == 1
    assert_same_rows(scored, run_sql(scoring.SCORE_PAIRS_SQL, folder))

    model = FactorModel.load(spark, folder)
    pairs = read_table(spark, folder, "interactions")
    inputs = (pairs, pairs.where("user_id = 5"), pairs.limit(0))
    shuffle_results = [model.score(df, keep_unknown=True).toArrow() for df in inputs]
    monkeypatch.undo()
    for df, shuffle_result in zip(inputs, shuffle_results, strict=True):
        assert_same_rows(shuffle_result, model.score(df, keep_unknown=True))
