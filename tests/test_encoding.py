from pyspark.ml.feature import StringIndexer

from shelfrank.operators.encoding import BY_FREQUENCY, Dictionary, assign_codes
from shelfrank.plans import encoding
from shelfrank.sources.tables import create_literal_table, table_path
from tests import brute_force
from tests.support import collect_sorted_rows, write_rows


def test_codes_by_value_are_in_numeric_order(spark):
    df = create_literal_table(spark, [(9,), (10,), (2,), (2,), (None,)], "x bigint")
    assert collect_sorted_rows(assign_codes(df, ["x"])) == [
        ("x", 2, 0),
        ("x", 9, 1),
        ("x", 10, 2),
    ]


def test_codes_by_frequency_match_string_indexer(spark):
    df = create_literal_table(
        spark, [(x,) for x in (9, 10, 2, 2, -1, 100, 7, 7, 2**40)], "x bigint"
    )
    labels = StringIndexer(inputCol="x", outputCol="code").fit(df).labels
    dictionary = assign_codes(df, ["x"], BY_FREQUENCY)
    assert collect_sorted_rows(dictionary.selectExpr("code", "string(value)")) == list(
        enumerate(labels)
    )


def test_decoding_matrix_restores_train_rows(spark, odd_dir, tmp_path):
    entries = encoding.interaction_matrix(spark, odd_dir, str(tmp_path))
    dictionary = Dictionary(
        spark.read.parquet(table_path(str(tmp_path), "dictionaries"))
    )
    decoded = dictionary.decode(
        entries.where("split = 'train'"), encoding.MATRIX_COLUMNS
    )
    expected = sorted(brute_force.split(odd_dir, "train"))
    assert (
        collect_sorted_rows(decoded.select("user_id", "book_id", "rating")) == expected
    )


def test_reports_rating_unseen_in_train(spark, tmp_path, caplog):
    write_rows(tmp_path, "interactions", [(1, 0, 1, 3, 0)] * 11 + [(1, 0, 1, 9, 0)])
    output_dir = str(tmp_path / "out")
    assert encoding.interaction_matrix(spark, str(tmp_path), output_dir).count() == 11
    report = spark.read.parquet(table_path(output_dir, "unknown_ratings"))
    assert collect_sorted_rows(report.select("row_no", "rating", "split")) == [
        (12, 9, "test")
    ]
    assert "unknown to train" in caplog.text


def test_extend_id_index_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_sorted_rows(
        encoding.extend_id_index(spark, odd_dir, str(tmp_path))
    )
    assert any(is_new for *_, is_new in first_run)
    assert (
        collect_sorted_rows(encoding.extend_id_index(spark, odd_dir, str(tmp_path)))
        == first_run
    )
