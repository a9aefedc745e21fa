from itertools import pairwise, product

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.language_id import LanguageIdentifier, viterbi
from tests.llm.support import SYLLABLES, documents, in_fold, generate_text, read_rows
from tests.support import data_folder, collect_sorted_rows


@pytest.fixture(scope="module")
def label(spark):
    rows = [(0, generate_text(0, 3000, lang), lang) for lang in SYLLABLES]
    identifier = LanguageIdentifier.fit(
        documents(spark, [*rows, (1, None, "dd"), (2, "x", None)])
    )

    def label_texts(*texts: str | None, **options):
        labelled = identifier.label(documents(spark, enumerate(texts)), **options)
        return labelled.orderBy("doc_id").collect()

    return label_texts


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 7, 1, 6, 7, 2])
    scores = rng.normal(size=(3, lengths.sum()))
    scores[0, ::4] = -np.inf

    path = viterbi(scores, lengths, 0.8)

    for start, stop in pairwise([0, *lengths.cumsum()]):
        path_scores = {
            labels: scores[labels, range(start, stop)].sum()
            - 0.8 * (np.diff(labels) != 0).sum()
            for labels in product(range(3), repeat=stop - start)
        }
        assert tuple(path[start:stop]) == max(path_scores, key=path_scores.get)


def test_identifies_language_of_held_out_documents(spark):
    folder = data_folder("sf0.01")
    predictions = queries.identify_languages(spark, folder).collect()

    true_langs = {row["doc_id"]: row["lang"] for row in read_rows(folder)}
    assert sorted(row[:2] for row in predictions) == [
        (n, in_fold(n, 1, 3)) for n in sorted(true_langs)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, 50), "hidden" if in_fold(n, 1, 3) else "aa")
        for n in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.identify_languages(spark, str(tmp_path))
    assert collect_sorted_rows(predictions.select("lang_pred").distinct()) == [("aa",)]


def test_segments_mixed_text_into_language_spans(label):
    parts = [
        ("aa", generate_text(1, 20)),
        ("bb", generate_text(2, 40_000, "bb")),
        ("cc", generate_text(3, 5, "cc")),
    ]
    text = "😀 " + ", ".join(part for _, part in parts).upper() + " 中文!"

    (row,) = label(text)

    expected = [(lang, part.upper()) for lang, part in parts] + [("und", "中文")]
    assert [(span.lang, text[span.start : span.stop]) for span in row.spans] == expected
    assert row.lang_pred == "bb"
    letter_fraction = sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))
    assert row.score == pytest.approx(letter_fraction)


def test_switch_penalty_keeps_loanword_in_surrounding_span(label):
    text = f"{generate_text(1, 9)} brodre {generate_text(2, 9)}"
    assert [span.lang for span in label(text)[0].spans] == ["aa"]
    assert [span.lang for span in label(text, switch_penalty=0.5)[0].spans] == [
        "aa",
        "bb",
        "aa",
    ]


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_zero(label):
    *non_alphabetic, unseen_script = label(None, "", "12 + 3 ² \u0301", "Ελληνικά")
    assert [(row.lang_pred, row.score, row.spans) for row in non_alphabetic] == [
        ("und", 0, [])
    ] * 3
    assert unseen_script.lang_pred in SYLLABLES and unseen_script.score == 0


def test_all_predictions_are_undetermined_without_usable_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, "12", "aa")])
    labelled = LanguageIdentifier.fit(docs).label(docs)
    assert (
        collect_sorted_rows(labelled.select("lang_pred", "score")) == [("und", 0)] * 2
    )
