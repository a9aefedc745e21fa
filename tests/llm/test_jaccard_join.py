import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfrank.llm import minhash, queries
from shelfrank.llm.bands import BandIndex
from shelfrank.llm.components import connected_components
from shelfrank.llm.jaccard_join import JaccardJoin
from shelfrank.sources.tables import create_literal_table
from tests.llm.support import documents, read_rows, split_words
from tests.support import collect_sorted_rows


def reference_similar_pairs(texts: dict[int, str]) -> dict[tuple[int, int], float]:
    shingles = {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        }
    overlaps = {
        pair: len(shingles[pair[0]] & shingles[pair[1]])
        for pair in combinations(shingles, 2)
    }
    similarities = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: value for pair, value in similarities.items() if value >= 0.8}


def reference_classes(texts: dict[int, str]) -> list[tuple]:
    edges = reference_similar_pairs(texts)
    classes = {doc_id: {doc_id} for doc_id in texts}
    for a, b in edges:
        if classes[a] is not classes[b]:
            classes.update(
                dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
            )
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return sorted(
        (n, min(members), degrees[n], len(members), n == min(members))
        for n, members in classes.items()
    )


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_classes_and_edge_counts_match_brute_force(spark, corpus):
    actual = queries.near_duplicates(spark, corpus).drop("representative_id")
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus)}
    assert collect_sorted_rows(actual) == reference_classes(texts)


def test_tiled_buckets_emit_each_pair_exactly_once(spark, nothing_is_small):
    dense_cluster = [
        f"{numbered_words('w', 0, 60)} {numbered_words(f'own{n}x', 0, n % 13)}"
        for n in range(90)
    ]
    chain = [numbered_words("c", 9 * n, 9 * n + 100) for n in range(25)]
    at_threshold = [
        numbered_words("t", 0, 104),
        numbered_words("t", 0, 84),
        numbered_words("t", 21, 104),
    ]
    texts = dense_cluster + chain + at_threshold
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))

    join = JaccardJoin(documents(spark, texts.items()), nodes_per_slice=30)

    classes = collect_sorted_rows(join.classes())
    assert [row[:-1] for row in classes] == reference_classes(texts)
    expected_pairs = reference_similar_pairs(
        {row[-1]: texts[row[-1]] for row in classes}
    )
    assert collect_sorted_rows(join.pairs()) == sorted(
        (*pair, value) for pair, value in expected_pairs.items()
    )
    assert 0.8 in expected_pairs.values()


def test_template_near_duplicates_are_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    near_duplicates = [f"{numbered_words('w', 0, 150)} own{i}" for i in range(3000)]
    texts = [
        *near_duplicates,
        near_duplicates[0],
        numbered_words("w", 0, 128),
        numbered_words("w", 40, 150),
    ]
    row_counts, original_tiles = [], BandIndex.tiles

    def spy_on_tiles(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(BandIndex, "tiles", spy_on_tiles)
    classes = JaccardJoin(
        documents(spark, enumerate(texts)), nodes_per_slice=30
    ).classes()

    actual = classes.groupBy("class_id", "n_links", "class_size").count()
    assert collect_sorted_rows(actual) == [(0, 3001, 3002, 3002), (3002, 0, 1, 1)]
    assert row_counts[0] < 32 * len(texts)


def test_keeps_one_row_per_class_with_null_and_duplicate_ids(spark):
    text = numbered_words("w", 0, 50)
    near_duplicate = numbered_words("W", 0, 51)
    rows = [
        (3, text),
        (3, text),
        (None, near_duplicate),
        (3, "other"),
        (None, "alone"),
        (5, None),
        (4, " "),
    ]
    deduplicated = (
        JaccardJoin(documents(spark, rows)).representatives().select("doc_id", "text")
    )
    assert collect_sorted_rows(deduplicated) == [
        (None, "alone"),
        (3, "other"),
        (3, text),
        (4, " "),
    ]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(n_shared: int) -> int:
        texts = [
            numbered_words(f"p{n}x", 0, stop + 4)
            for n in range(2000)
            for stop in (100, n_shared)
        ]
        shingles = [minhash.shingle_set(text.encode(), 5) for text in texts]
        signatures = np.array([*map(minhash.signature, shingles)])
        left = np.arange(0, len(texts), 2)
        return len(
            minhash.prune_candidate_pairs(
                signatures, left, left + 1, minhash.fewest_matches(0.8, 1e-6)
            )[0]
        )

    assert count_retained_pairs(80) == 2000
    assert count_retained_pairs(50) < 20


def test_pruning_bound_is_where_posterior_crosses_tolerance():
    similarity = np.linspace(0, 1, 200_001)

    def posterior(matches: int, n_hashes: int) -> float:
        density = similarity**matches * (1 - similarity) ** (n_hashes - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    for step, min_matches in enumerate(minhash.fewest_matches(0.8, 1e-6), start=1):
        assert (
            posterior(min_matches - 1, 32 * step)
            < 1e-6
            <= posterior(min_matches, 32 * step)
        )


def test_band_width_rejects_unsupported_threshold():
    with pytest.raises(ValueError, match="cannot find"):
        minhash.band_width(0.01)


def test_long_chain_and_star_each_form_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1500, n) for n in range(1000, 1100)]
    labels = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    )
    sizes = labels.groupBy("component").agg({"node": "max", "*": "count"})
    assert collect_sorted_rows(sizes.select("max(node)", "count(1)")) == [
        (200, 201),
        (1500, 101),
    ]
