from shelfrank.llm import exact_dedup, queries
from shelfrank.llm.tables import read_documents
from tests.llm.support import documents, run_sql
from tests.support import assert_same_rows, collect_sorted_rows


def test_dedup_exact_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.dedup_exact(spark, corpus), run_sql(queries.DEDUP_EXACT_SQL, corpus)
    )


def test_fingerprint_collisions_are_resolved_by_content(spark, odd_corpus):
    docs = read_documents(spark, odd_corpus)
    expected = run_sql(queries.DEDUP_EXACT_SQL, odd_corpus)
    marked = exact_dedup.mark_copies(docs, fingerprint_bits=3, documents_per_shard=50)
    assert_same_rows(marked.select(expected.column_names), expected)


def test_fingerprint_counts_aggregate_across_partitions_and_shards(spark):
    ids = spark.range(6000, numPartitions=5)
    fingerprints = ids.selectExpr("if(id % 3 = 0, 7, id % 5998) AS fingerprint")
    assert collect_sorted_rows(exact_dedup.repeated_fingerprints(fingerprints, 10)) == [
        (1, 2),
        (7, 2001),
    ]


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "a\tb"),
        (None, "c"),
        (None, "c"),
        (9, None),
        (8, ""),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(
        exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "kept")
    ) == [
        *[(None, None, False), (None, None, True), (None, 5, False)],
        *[(5, 5, False), (5, 5, True), (8, 8, True), (9, 8, False)],
    ]
    deduplicated = exact_dedup.drop_exact_duplicates(docs).select("doc_id", "text")
    assert collect_sorted_rows(deduplicated) == [(None, "c"), (5, "a b"), (8, "")]
