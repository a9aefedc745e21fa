import pytest

from shelfrank.llm import queries
from shelfrank.llm.line_dedup import drop_repeated_lines
from shelfrank.llm.tables import read_documents
from tests.llm.support import BOILERPLATE_LINE, documents, run_sql
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

parametrize_dedup_strategies = pytest.mark.parametrize(
    "limit", [0, 10**6], ids=["at_shards", "in_place"]
)


def test_dedup_lines_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.dedup_lines(spark, corpus), run_sql(queries.DEDUP_LINES_SQL, corpus)
    )


@parametrize_dedup_strategies
def test_matches_reference_sql_with_many_shards(spark, limit):
    folder = data_folder("sf0.01")
    docs = read_documents(spark, folder)
    cleaned = drop_repeated_lines(docs, lines_per_shard=40, max_broadcast_lines=limit)
    actual = cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) kept_sha256"
    )
    assert_same_rows(actual, run_sql(queries.DEDUP_LINES_SQL, folder))


@parametrize_dedup_strategies
def test_applies_dedup_rules_to_edge_cases(spark, limit):
    short_line = "😀" * 19
    infrequent_line = "only two different ids hold this line"
    rows = [
        (None, f"{BOILERPLATE_LINE}\nrest"),
        (-2, f"{short_line}\n{BOILERPLATE_LINE}\n\t{BOILERPLATE_LINE.upper()}\r"),
        (-1, f"{short_line}\n{infrequent_line}"),
        (-1, f"{short_line}\n{infrequent_line}"),
        (0, f"{BOILERPLATE_LINE}\n{short_line}\n{infrequent_line}\n{BOILERPLATE_LINE}"),
        (4, None),
    ]
    cleaned = drop_repeated_lines(documents(spark, rows), max_broadcast_lines=limit)
    assert collect_sorted_rows(
        cleaned.select("doc_id", "kept_text", "n_lines", "n_dropped")
    ) == [
        (None, "rest", 2, 1),
        (-2, short_line, 3, 2),
        *[(*rows[2], 2, 0)] * 2,
        (*rows[4], 4, 0),
        (4, "", 1, 0),
    ]
