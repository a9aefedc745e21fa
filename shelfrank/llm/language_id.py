"""Language identification with span-level labels for mixed-language text.

A word's script narrows its candidates to the languages written in that script, and each candidate
is scored using character n-grams. Viterbi decoding then selects the labels with the best total
score, penalizing every language switch so that a loanword does not start its own span.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import TimeMajorLayout, lengths_to_offsets, run_offsets
from shelfrank.llm.batches import (
    CHUNK_BYTES,
    Columns,
    annotate,
    as_bytes,
    map_batches,
    broadcast_with_class,
    text_chunks,
)
from shelfrank.llm.columns import text_or_empty
from shelfrank.llm.scripts import GRAM_BITS, N_SCRIPTS, CharacterTable, Words

UNDETERMINED = "und"

# In nats; a typical word adds 3 to 5 in favour of its language.
SWITCH_PENALTY = 12.0

# Cap on the evidence a single word of any length can contribute against a candidate.
MAX_WORD_EVIDENCE = 12.0

# The model takes 0.5 MB per language and is broadcast.
MAX_LANGUAGES = 256

# A language is a candidate for the scripts that make up at least this share of its letters.
MIN_SCRIPT_SHARE = 0.02

# Smoothing weight for interpolating each language's n-gram distribution with the mean of all.
_BORROWING_RATE = 0.02
_N_GRAMS = 1 << GRAM_BITS
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, stop: int, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier over `languages` (most frequent first), using n-gram `weights`.

    `writes` is a boolean mask of the scripts each language is written in.
    """

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray
    characters: CharacterTable

    @classmethod
    def fit(cls, training_docs: DataFrame) -> Self:
        """Fit on script and n-gram counts from the full `text` of rows with a non-null `lang`."""
        rows = training_docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
            "text", "lang"
        )
        if training_docs.agg(F.count_distinct("lang")).first()[0] > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        characters = CharacterTable.of_unicode()
        feature_table = _count_features(rows, characters)
        counts = np.zeros(
            (feature_table.num_rows, _N_GRAMS + N_SCRIPTS), dtype=np.float32
        )
        for lang_counts, features in zip(counts, feature_table["features"]):
            feature_ids, values = (
                column.to_numpy() for column in features.values.flatten()
            )
            lang_counts[feature_ids] = values
        ngrams, scripts = (
            x / x.sum(axis=1, keepdims=True) for x in np.hsplit(counts, [_N_GRAMS])
        )
        mean = ngrams.sum(axis=0) / max(1, len(ngrams)) + np.float32(1e-20)
        weights = np.log(_BORROWING_RATE + (1 - _BORROWING_RATE) * ngrams / mean)
        return cls(
            feature_table["lang"].to_pylist(),
            weights,
            scripts >= MIN_SCRIPT_SHARE,
            characters,
        )

    def label(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add or overwrite the `lang_pred`, `score` and `spans` columns, using only `text`.

        A span covers code points [`start`, `stop`); its `lang` is `und` if no trained language uses
        its script. `lang_pred` is the trained language whose spans contain the most letters, with
        ties going to the more frequent one in training. `score` is its share of the letters times
        its probability given those spans. Text that is null or has no letters is `und` with score
        0, as is all text if the model is empty. Rows are labelled independently, so duplicate rows
        get the same result, and empty input produces empty output.
        """
        model_bc = broadcast_with_class(docs.sparkSession, self)
        # Each chunk holds a score per word and language, so more languages need smaller chunks.
        chunk_bytes = min(CHUNK_BYTES, 16 * CHUNK_BYTES // (1 + len(self.languages)))
        return annotate(
            docs,
            [text_or_empty()],
            lambda texts: model_bc.value._label(texts, switch_penalty),
            _RESULT_SCHEMA,
            chunk_bytes,
        )

    def _label(self, texts: pa.Array, switch_penalty: float) -> Columns:
        n_texts = len(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        words = Words.of(as_bytes(texts), self.characters)
        scores = self._score(words)
        labels = viterbi(
            scores, np.bincount(words.rows, minlength=n_texts), switch_penalty
        )

        bins = words.rows * len(names) + labels
        letter_counts = np.bincount(bins, words.lengths, n_texts * len(names)).reshape(
            n_texts, -1
        )
        n_letters = letter_counts.sum(axis=1)
        letter_counts[:, -1] = 0
        predictions = np.where(
            n_letters > 0, letter_counts.argmax(axis=1), len(names) - 1
        )
        shares = letter_counts.max(axis=1) / np.maximum(n_letters, 1)

        is_predicted = labels == predictions[words.rows]
        evidence = np.array(
            [
                np.bincount(words.rows[is_predicted], row[is_predicted], n_texts)
                for row in scores
            ]
        )
        odds = np.exp(evidence - evidence.max(axis=0))
        confidence = odds[predictions, np.arange(n_texts)] / odds.sum(axis=0)
        return (
            names.take(predictions),
            shares * confidence,
            _build_spans(words, labels, names, n_texts),
        )

    def _score(self, words: Words) -> np.ndarray:
        """Return the n-gram log odds per language and word. The last row represents `und`."""
        scores = np.full(
            (len(self.languages) + 1, len(words.rows)), -np.inf, dtype=np.float32
        )
        for script in np.flatnonzero(np.bincount(words.scripts)):
            in_script = words.scripts == script
            candidates = np.flatnonzero(self.writes[:, script])
            if len(candidates) < 2:
                scores[candidates[0] if len(candidates) else -1, in_script] = 0
                continue
            script_words = words.where(in_script)
            ngrams, starts = (
                script_words.grams(),
                lengths_to_offsets(script_words.lengths)[:-1],
            )
            log_odds = np.empty((len(candidates), len(starts)), dtype=np.float32)
            for row, language in zip(log_odds, candidates):
                # A character's n-grams overlap, so average them into a single observation.
                char_scores = sum(
                    self.weights[language].take(hashes) for hashes in ngrams
                )
                row[:] = np.add.reduceat(char_scores, starts) / len(ngrams)
            log_odds = np.maximum(log_odds, log_odds.max(axis=0) - MAX_WORD_EVIDENCE)
            scores[np.ix_(candidates, in_script)] = log_odds
        return scores


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the highest-scoring label path of each sequence, where a label switch costs `penalty`.

    `scores` has one row per label and one column per item, with the sequences concatenated.
    """
    layout = TimeMajorLayout(lengths)
    path_scores = layout.arrange(scores)
    transitions = [
        (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
        for prev_step, step in pairwise(layout.steps)
    ]
    for prev_step, step in transitions:
        prev_scores = path_scores[:, prev_step]
        path_scores[:, step] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    keep_label = path_scores - path_scores.max(axis=0) >= -penalty
    path = path_scores.argmax(axis=0)
    indices = np.arange(path_scores.shape[1])
    for prev_step, step in reversed(transitions):
        np.copyto(
            path[prev_step],
            path[step],
            where=keep_label[path[step], indices[prev_step]],
        )
    return layout.restore(path)


def _count_features(rows: DataFrame, characters: CharacterTable) -> pa.Table:
    """Count n-gram hashes and scripts per `lang`. Script feature IDs follow the n-gram IDs."""
    characters_bc = broadcast_with_class(rows.sparkSession, characters)

    def extract_features(texts: pa.Array) -> np.ndarray:
        counts = np.zeros(_N_GRAMS + N_SCRIPTS)
        for chunk in text_chunks(texts):
            words = Words.of(as_bytes(texts[chunk]), characters_bc.value)
            counts[:_N_GRAMS] += sum(
                np.bincount(x, minlength=_N_GRAMS) for x in words.grams()
            )
            counts[_N_GRAMS:] += np.bincount(words.scripts, words.lengths, N_SCRIPTS)
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for lang in batch["lang"].unique():
                counts = extract_features(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                feature_ids = np.flatnonzero(counts)
                yield pa.repeat(lang, len(feature_ids)), feature_ids, counts[
                    feature_ids
                ]

    feature_counts = (
        map_batches(rows, count_partition, "lang string, feature int, n double")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            F.expr("collect_list(struct(feature, float(n))) AS features"),
            F.sum("n").alias("n"),
        )
    )
    return feature_counts.toArrow().sort_by(
        [("n", "descending"), ("lang", "ascending")]
    )


def _build_spans(
    words: Words, labels: np.ndarray, names: pa.Array, n_texts: int
) -> pa.ListArray:
    offsets = run_offsets(words.rows, labels)
    first, last = offsets[:-1], offsets[1:] - 1
    fields = (
        words.starts[first],
        (words.starts + words.lengths)[last],
        names.take(labels[first]),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
    return pa.ListArray.from_arrays(
        words.rows[first].searchsorted(np.arange(n_texts + 1)), spans
    )
