from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.operators import numbering
from shelfrank.operators.numbering import with_row_number, with_running_totals
from shelfrank.sources.tables import create_literal_table
from tests.support import collect_sorted_rows

KEYS = st.sampled_from(["hot"] * 4 + ["", 'quo"te', "é"])
VALUES = st.sampled_from([0] * 6 + [-(2**63), 2**63 - 1]) | st.integers(-30, 30)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(st.tuples(KEYS, VALUES), min_size=60, max_size=300))
def test_running_totals_match_python_reference(spark, as_if_large, rows):
    expected = []
    for _, members in groupby(sorted(rows), key=lambda row: row[0]):
        group, even_count = list(members), 0
        for row_number, (key, value) in enumerate(group, start=1):
            even_count += value % 2 == 0
            expected.append((key, value, row_number, even_count, len(group)))

    df = create_literal_table(spark, rows, "key string, value bigint")
    total_exprs = {"number": "1", "evens": "int(value % 2 = 0)"}
    assert (
        collect_sorted_rows(
            with_running_totals(df, ["key"], ["value"], total_exprs, "size")
        )
        == expected
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3, 1000])
def test_global_row_numbers_have_no_gaps(spark, n_rows):
    numbered = with_row_number(spark.range(n_rows), [], ["-id"], "position")
    assert collect_sorted_rows(numbered) == [(i, n_rows - i) for i in range(n_rows)]


@pytest.mark.parametrize(
    ("keys", "value"),
    [(["key"], "id"), (["key"], "if(id % 2 = 0, 7, id)"), ([], "id")],
    ids=["hot key", "hot copies", "no key"],
)
def test_skewed_group_is_split_across_partitions(
    spark, configure, monkeypatch, keys, value
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.shuffle.partitions": 32})
    monkeypatch.setattr(numbering, "COPIES_PER_CHUNK", 1000)
    df = spark.range(120_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"{value} AS value"
    )

    numbered = with_row_number(df, keys, ["value"], "number")
    partition_stats = (
        numbered.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("number").alias("n"), F.sum("number").alias("total"))
        .collect()
    )

    group_size = 60_000 if keys else 120_000
    assert (
        sum(row.total for row in partition_stats)
        == group_size * (group_size + 1) // 2 + 120_000 - group_size
    )
    assert max(row.n for row in partition_stats) < 120_000 / 8
