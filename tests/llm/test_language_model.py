import math
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.hmm import HiddenMarkovModel
from shelfrank.llm.language_model import LanguageModel
from shelfrank.llm.tables import read_documents
from tests.llm.support import documents, in_fold, read_rows, run_sql
from tests.support import assert_same_rows, collect_sorted_rows

SEQUENCES = [[0, 3, 3, 1], [2], [1, 0, 2, 2, 3, 0], [3, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([*map(len, SEQUENCES)])


def test_likelihoods_and_expected_counts_match_brute_force():
    model = HiddenMarkovModel.from_counts(np.random.default_rng(0).random((3, 8)) * 9)
    likelihoods, counts = [], np.zeros((3, 8))
    for sequence in SEQUENCES:
        path_probabilities = {
            path: model.initial[path[0]]
            * model.transitions[path[:-1], path[1:]].prod()
            * model.emissions[path, sequence].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(path)
            ]
            emissions = [(state, 4 + symbol) for state, symbol in zip(path, sequence)]
            for outcome in [(path[0], 0), *transitions, *emissions]:
                counts[outcome] += probability / likelihoods[-1]

    np.testing.assert_allclose(
        model.log10_likelihoods(SYMBOLS, LENGTHS), np.log10(likelihoods)
    )
    np.testing.assert_allclose(
        model.expected_counts(SYMBOLS, LENGTHS), counts, rtol=1e-5
    )


def test_long_sequence_does_not_underflow():
    model = HiddenMarkovModel.from_counts(np.ones((2, 13)))
    (log_likelihood,) = model.log10_likelihoods(
        np.arange(20_000) % 10, np.array([20_000])
    )
    assert log_likelihood == pytest.approx(-20_000)


def test_baseline_matches_reference_sql_and_model_outperforms_it_on_held_out_texts(
    spark, corpus, odd_corpus
):
    actual = queries.score_documents(spark, corpus).toArrow()

    ids = [row["doc_id"] for row in read_rows(corpus)]
    folds = pa.table(
        {"doc_id": ids, "held_out": [in_fold(doc_id, 2, 7) for doc_id in ids]}
    )
    expected = run_sql(queries.WORD_FREQUENCY_SCORES_SQL, corpus, folds=folds)
    assert_same_rows(actual.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())
    held_out = actual.filter(actual["held_out"]).to_pandas()
    # Words in the edge-case corpus are sampled independently, so the HMM has little to learn.
    min_gain = 0 if corpus == odd_corpus else 0.1
    assert held_out.score.sum() > (1 - min_gain) * held_out.base_score.sum()


def test_hmm_captures_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)

    def generate_topic_words() -> list[str]:
        topics = rng.choices("abc", k=6)
        return [f"{topic}{rng.randrange(9)}" for topic in topics for _ in range(20)]

    train_docs = documents(
        spark, [(doc_id, " ".join(generate_topic_words())) for doc_id in range(60)]
    )
    model = LanguageModel.fit(train_docs, n_states=4, window=50)
    words = generate_topic_words()

    test_docs = documents(
        spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    )
    ordered, shuffled = model.score(test_docs).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score + 30 > shuffled.score + 30


def test_word_count_lookup_falls_back_to_join_beyond_broadcast_limit(spark, odd_corpus):
    docs = read_documents(spark, odd_corpus)
    join_model, broadcast_model = (
        LanguageModel.fit(docs, iterations=1, broadcast_words=n) for n in (30, 10**5)
    )
    assert (
        len(join_model.lexicon.words)
        <= 30
        < join_model.n_words
        == broadcast_model.n_words
    )
    assert_same_rows(
        join_model.score(docs).drop("score"), broadcast_model.score(docs).drop("score")
    )


def test_single_state_model_matches_unigram_scores(spark):
    docs = documents(spark, [(None, "a a B"), (None, "a a B")] * 10_000)
    model = LanguageModel.fit(docs, n_states=1, iterations=1)
    total = 80_000 + 0.5 * model.hmm.emissions.shape[1]
    expected = math.log10(40_000.5 * 20_000.5**2 / total**3)
    actual = model.score(documents(spark, [(1, "b A")])).first()
    assert actual.score == pytest.approx(expected, rel=1e-4)


def test_model_fit_on_empty_corpus_can_score_documents(spark):
    model = LanguageModel.fit(documents(spark, []), iterations=1)
    scored = model.score(documents(spark, [(1, "new"), (1, "new"), (None, None)]))
    token_log_prob = math.log10(1 / model.hmm.emissions.shape[1])
    assert collect_sorted_rows(scored) == [
        (None, 1, 0, 0, pytest.approx(token_log_prob)),
        *[(1, 2, 0, 0, pytest.approx(2 * token_log_prob))] * 2,
    ]
