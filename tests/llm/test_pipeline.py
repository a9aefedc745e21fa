from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm import exact_dedup, line_dedup, mixing, packing, queries
from shelfrank.llm.jaccard_join import JaccardJoin
from shelfrank.llm.language_id import LanguageIdentifier
from shelfrank.llm.language_model import LanguageModel
from shelfrank.llm.token_store import TokenStore
from shelfrank.llm.tokenizer import Encoder, tokenizer_file
from shelfrank.session import map_concurrently
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import resolve_output_folder
from tests.llm.support import documents, encode_text, generate_text
from tests.support import collect_sorted_rows

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row computed document digest node fingerprint n_rows row_key kept keep_id score lang_pred "
    "size rate copies draw target n_lines kept_text dropped piece length offset ids part n _salt"
).split()


def encoder() -> Encoder:
    return Encoder(tokenizer_file(queries.TOKENIZER), end_id=0)


def stored_tokens(docs):
    folder = resolve_output_folder(docs.sparkSession, None, "tokens")
    return TokenStore.write(docs, folder, encoder()).documents()


# Maps each operator name to its function and an output column to check.
OPERATORS = {
    "language_model": (
        lambda docs: LanguageModel.fit(docs, iterations=1).score(docs),
        "n_known",
    ),
    "token_store": (stored_tokens, "start"),
    "mixing": (lambda docs: mixing.plan_copies(docs, queries.MIXTURE), "copies"),
    "packing": (
        lambda docs: packing.pack(packing.split_into_pieces(docs, encoder())),
        "length",
    ),
    "language_id": (lambda docs: LanguageIdentifier.fit(docs).label(docs), "lang_pred"),
    "line_dedup": (line_dedup.drop_repeated_lines, "kept_text"),
    "exact_dedup": (exact_dedup.mark_copies, "kept"),
    "jaccard_join": (lambda docs: JaccardJoin(docs).classes(), "kept"),
}


@pytest.fixture(scope="module")
def inputs(spark) -> list:
    """Return documents with nulls and duplicates, a copy with conflicting columns, and an empty DataFrame."""
    duplicate_row = (1, generate_text(1, 40), "aa", "s", 1)
    rows = [
        duplicate_row,
        duplicate_row,
        (None,),
        (2, ""),
        (None, generate_text(2, 9)),
        (3, generate_text(3, 9), None, "t"),
    ]
    base = materialize(documents(spark, rows))
    conflicting = base.select(
        "*", *[F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    )
    return [base, conflicting, materialize(documents(spark, []))]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, inputs, name
):
    operator, column = OPERATORS[name]
    base, conflicting, empty = map_concurrently(
        spark,
        lambda docs: collect_sorted_rows(operator(docs).select("doc_id", column)),
        inputs,
    )
    assert [row[0] for row in base] == [None, None, 1, 1, 2, 3]
    assert conflicting == base and empty == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, inputs, name, stage
):
    base, conflicting, empty = map_concurrently(
        spark, lambda docs: materialize(stage(spark, docs, "")), inputs
    )
    assert (
        collect_sorted_rows(conflicting.select(base.columns))
        == collect_sorted_rows(base)
        != collect_sorted_rows(empty)
        == []
    )
    if name != "pack_sequences":
        assert conflicting.dtypes == inputs[1].dtypes
        assert {row[5:] for row in conflicting.collect()} == {
            ("mine",) * (len(CONFLICTING_COLUMNS) + 1)
        }


def test_language_filter_drops_only_non_alphabetic_texts_when_unlabelled(spark):
    docs = documents(spark, [(1, "words"), (2, "12"), (3, None)])
    filtered = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert collect_sorted_rows(filtered.select("doc_id")) == [(1,)]


def test_each_stage_removes_only_its_injected_rows(spark, tmp_path):
    langs = ["aa", "bb"] * 15
    clean_rows = [
        (n, generate_text(n, 200, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(langs)
    ]
    injected_by_stage = [
        [
            (100, "1234 ..."),
            (101, f"{generate_text(50, 130)} {generate_text(51, 90, 'bb')}"),
        ],
        [(102, clean_rows[0][1].replace(" ", "\n"))],
        [(103, clean_rows[1][1] + " bro"), (104, clean_rows[2][1].upper())],
    ]
    docs = documents(
        spark, [*clean_rows, *(row for rows in injected_by_stage for row in rows)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3], start=1):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected = [
            *clean_rows,
            *(row for rows in injected_by_stage[stage_number:] for row in rows),
        ]
        assert collect_sorted_rows(docs) == collect_sorted_rows(
            documents(spark, expected)
        )
    copies = Counter(
        row.doc_id for row in corpus_pipeline.mix_sources(spark, docs, "").collect()
    )
    assert set(copies.values()) == {1, 2} and len(copies) < len(clean_rows)

    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts.collect()) == {
        n: copies[n] * len(encode_text(clean_rows[n][1], 0)) for n in copies
    }


def test_very_long_texts_are_processed_without_truncation(spark, tmp_path):
    prefix = generate_text(1, 30_000)
    first, second = (f"{prefix} {generate_text(seed, 30_000)}" for seed in (2, 3))
    clean_rows = [
        (2, generate_text(4, 3000, "bb"), "bb"),
        (3, first, "aa"),
        (4, second, "aa"),
    ]
    mixed_language_text = f"{prefix} {generate_text(5, 20_000, 'bb')}"
    injected_rows = [
        (1, mixed_language_text),
        (5, first.replace(" ", "\n")),
        (6, f"{second} ka"),
    ]
    documents(spark, [*injected_rows, *clean_rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )

    assert dict(token_counts.collect()) == {
        n: len(encode_text(text, 0)) for n, text, _ in clean_rows
    }
