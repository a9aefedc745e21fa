import math
from collections import Counter

import pytest

from shelfrank.llm import queries
from shelfrank.llm.mixing import Mixture, mix, plan_copies, source_rates
from tests.llm.support import documents, read_rows, split_words
from tests.support import collect_sorted_rows


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_sizes_and_targets_match_reference(spark, corpus):
    actual = queries.mix_sources(spark, corpus).collect()

    doc_stats = {
        row["doc_id"]: (row["source"], len(split_words(row["text"])))
        for row in read_rows(corpus)
    }
    sizes = Counter()
    for source, size in doc_stats.values():
        sizes[source] += size
    targets = reference_targets(sizes)
    assert sorted(row.doc_id for row in actual) == sorted(doc_stats)
    for row in actual:
        source, size = doc_stats[row.doc_id]
        rate = targets[source] / sizes[source]
        assert row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        assert row.taken in (size * math.floor(rate), size * math.ceil(rate))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 1, "b": 9, "c": 0, None: 90}
    docs = documents(
        spark, [(0, "w " * size, None, source) for source, size in sizes.items()]
    )
    actual = source_rates(docs, Mixture([1])).select("source", "target")
    assert collect_sorted_rows(actual) == [(None, 70), ("a", 3), ("b", 27), ("c", 0)]


def test_sampling_approximates_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 7) AS text",
        "string(least(id % 10, 2)) AS source",
    )
    mixture = Mixture({"0": 1, "2": 3}, budget=0.9)

    mixed = mix(docs, mixture)

    source_counts = mixed.groupBy("source").agg({"text": "count"})
    assert dict(source_counts.collect()) == pytest.approx(
        {"0": 6750, "2": 20_250}, rel=0.015
    )
    assert collect_sorted_rows(
        mix(docs.repartition(5), mixture)
    ) == collect_sorted_rows(mixed)
    planned = plan_copies(docs, mixture).where("copies > 0").select("doc_id", "copies")
    assert collect_sorted_rows(mixed.groupBy("doc_id").count()) == collect_sorted_rows(
        planned
    )


def test_corpus_without_words_yields_zero_copies(spark):
    docs = documents(spark, [(1, None), (None, " ")])
    assert (
        collect_sorted_rows(plan_copies(docs, Mixture([1])).select("target", "copies"))
        == [(0, 0)] * 2
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture([1, -1])
