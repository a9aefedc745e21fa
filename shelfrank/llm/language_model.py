"""Text scoring with a hidden Markov language model (HMM) trained on the corpus itself.

A hidden state emits a symbol, and the symbol emits a word. Each frequent word has its own symbol.
Other words are hashed by suffix into shared symbols, within which they use add-one smoothed
frequencies with one extra slot for out-of-vocabulary words. The HMM therefore has a bounded size
and can be broadcast, while the full word counts stay in a table that grows with the corpus.

In each Baum-Welch iteration, tasks run the forward-backward algorithm over their partitions, Spark
sums the expected counts, and the model is re-estimated from the totals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_offsets, concat_ranges, mix_bits
from shelfrank.llm.batches import (
    Columns,
    annotate,
    map_batches,
    broadcast_with_class,
    text_chunks,
)
from shelfrank.llm.columns import text_or_empty
from shelfrank.llm.hmm import HiddenMarkovModel
from shelfrank.sources.scratch import discard, materialize

N_STATES = 16
ITERATIONS = 8

# Training restarts the chain after this many tokens, dropping none. Scoring never restarts it.
TRAINING_WINDOW = 1024

# Broadcast counts for at most this many words (up to 64 bytes each); look up the rest with a join.
BROADCAST_WORDS = 1 << 18

_N_SUFFIX_BUCKETS = 4096
_MAX_WORD_SYMBOLS = 16_384
_MIN_COUNT_FOR_SYMBOL = 5
_END_TOKEN = ""


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts; `codes` index into the distinct `words`."""

    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        # The appended space yields an empty string as the end token, which no word can equal.
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), _END_TOKEN, " "
        )
        tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.value_lengths().to_numpy(),
        )

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            word_values[self.codes], lengths_to_offsets(self.lengths)[:-1]
        )


class _Lexicon(NamedTuple):
    """The most frequent words and their counts. The first `n_symbols` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_symbols: int

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's symbol and count. Words missing from the lexicon have count 0."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = np.where(
            indices < self.n_symbols, _N_SUFFIX_BUCKETS + indices, _hash_suffixes(words)
        )
        return symbols, np.append(self.counts, 0)[indices]

    def symbols_only(self) -> Self:
        indices = np.arange(self.n_symbols)
        return self._replace(
            words=self.words.take(indices), counts=self.counts[indices]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language model over sequences of ASCII-lowercased words followed by an end token.

    Text is split on ASCII whitespace. `vocabulary` holds every `word` seen in training with its
    count `n`; the end token is the empty string.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    hmm: HiddenMarkovModel
    lexicon: _Lexicon
    symbol_masses: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_states: int = N_STATES,
        iterations: int = ITERATIONS,
        window: int = TRAINING_WINDOW,
        broadcast_words: int = BROADCAST_WORDS,
        seed: int = 0,
    ) -> Self:
        """Train on every token in `text`, treating nulls as empty and keeping duplicate rows.

        Empty input produces an empty vocabulary and a uniform distribution over suffix buckets.
        """
        texts = docs.select(text_or_empty().alias("text"))
        vocabulary = materialize(_count_words(texts))
        lexicon = _build_lexicon(vocabulary, broadcast_words)
        token_counts, word_counts = _count_per_symbol(vocabulary, lexicon)
        hmm = HiddenMarkovModel.seeded(token_counts, n_states, seed)
        windows = materialize(_symbol_windows(texts, lexicon.symbols_only(), window))
        for _ in range(iterations):
            hmm = HiddenMarkovModel.from_counts(_expected_counts(windows, hmm))
        discard(windows)
        masses = token_counts + word_counts + 1
        return cls(
            vocabulary,
            int(token_counts.sum()),
            int(word_counts.sum()),
            hmm,
            lexicon,
            masses,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

        `score` is the exact log10 probability of the full `text`, and `base_score` is the same
        under a unigram model with add-one smoothing. `n_known` counts the tokens seen in training.
        Null or empty text consists of just the end token. IDs may be null or duplicated, and other
        columns are ignored.
        """
        partial_scores = materialize(self._score_in_place(docs))
        lookup_totals = (
            partial_scores.select("row_key", F.explode("other_words").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row_key")
            .agg(
                F.count("*").alias("n_found"), F.expr("sum(log10(n + 1)) AS log_found")
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("log_found")
        log_total = float(np.log10(self.n_tokens + self.n_words + 1))
        return partial_scores.join(lookup_totals, "row_key", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_symbols")).alias("score"),
        )

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        """Compute the score terms that need no join: the forward pass and frequent-word counts."""
        model_bc = broadcast_with_class(
            docs.sparkSession, (self.hmm, self.lexicon, np.log10(self.symbol_masses))
        )

        def score_batch(texts: pa.Array) -> Columns:
            hmm, lexicon, log_masses = model_bc.value
            tokens = _Tokens.of(texts)
            symbols, counts = lexicon.find(tokens.words)
            log_likelihoods = hmm.log10_likelihoods(
                symbols[tokens.codes], tokens.lengths
            )
            n_known = tokens.sum_per_text(np.sign(counts))
            unmatched = tokens.words.take(tokens.codes[(counts == 0)[tokens.codes]])
            return (
                tokens.lengths,
                n_known,
                tokens.sum_per_text(np.log10(counts + 1)),
                log_likelihoods - tokens.sum_per_text(log_masses[symbols]),
                pa.ListArray.from_arrays(
                    lengths_to_offsets(tokens.lengths - n_known), unmatched
                ),
            )

        schema = (
            "n_tokens bigint, n_known bigint, log_counts double, log_symbols double, "
            "other_words array<string>"
        )
        scored = annotate(
            docs.select("doc_id", "text"),
            [text_or_empty()],
            score_batch,
            schema,
            8 << 20,
        )
        return scored.drop("text").withColumn(
            "row_key", F.monotonically_increasing_id()
        )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Map each word to a suffix bucket by hashing its last three bytes."""
    suffixes = pc.binary_slice(
        words.cast(pa.binary()), -3, 2**31 - 1
    ).dictionary_encode()
    keys = np.array(
        [*map(int.from_bytes, suffixes.dictionary.to_pylist())], dtype=np.uint64
    )
    return (mix_bits(keys) % _N_SUFFIX_BUCKETS).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _tokenize(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[_Tokens]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], chunk_bytes):
            yield _Tokens.of(batch["text"][chunk])


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _tokenize(batches, 12 << 20):
            yield tokens.words, _hash_suffixes(tokens.words), np.bincount(tokens.codes)

    partial_counts = map_batches(
        texts, count_partition, "word string, ending int, n bigint"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _build_lexicon(vocabulary: DataFrame, max_words: int) -> _Lexicon:
    """Select up to `max_words` most frequent words, using a histogram to avoid a global sort."""
    short_words = vocabulary.where("octet_length(word) <= 64").withColumn(
        "bin", F.expr("int(8 * ln(n))")
    )
    histogram = (
        short_words.groupBy("bin").count().toArrow().sort_by([("bin", "descending")])
    )
    top_bins = histogram["bin"].to_numpy()[
        histogram["count"].to_numpy().cumsum() <= max_words
    ]
    top_words = (
        short_words.where(F.col("bin").isin(top_bins.tolist()))
        .select("word", "n")
        .toArrow()
    )
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    counts = top_words["n"].to_numpy()
    n_symbols = min(
        _MAX_WORD_SYMBOLS, np.count_nonzero(counts >= _MIN_COUNT_FOR_SYMBOL)
    )
    return _Lexicon(
        top_words["word"].combine_chunks().cast(pa.string()), counts, n_symbols
    )


def _count_per_symbol(vocabulary: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Return a two-row array of token counts and distinct word counts per symbol."""
    suffix_totals = np.zeros((_N_SUFFIX_BUCKETS, 2), dtype=np.int64)
    for bucket, *counts in (
        vocabulary.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    ):
        suffix_totals[bucket] = counts
    word_symbols = lexicon.symbols_only()
    word_totals = np.column_stack(
        [word_symbols.counts, np.ones_like(word_symbols.counts)]
    )
    np.subtract.at(suffix_totals, _hash_suffixes(word_symbols.words), word_totals)
    return np.concatenate([suffix_totals, word_totals]).T


def _symbol_windows(texts: DataFrame, lexicon: _Lexicon, window: int) -> DataFrame:
    """Encode texts as windows of 16-bit `symbols` to avoid tokenizing them on every iteration."""
    lexicon_bc = broadcast_with_class(texts.sparkSession, lexicon)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _tokenize(batches, 4 << 20):
            symbols = lexicon_bc.value.find(tokens.words)[0].astype("<u2")[tokens.codes]
            n_windows = -(-tokens.lengths // window)
            starts = np.repeat(lengths_to_offsets(tokens.lengths)[:-1], n_windows)
            starts += window * concat_ranges(0, n_windows)
            yield [[part.tobytes() for part in np.split(symbols, starts[1:])]]

    return map_batches(texts, encode_partition, "symbols binary")


def _expected_counts(windows: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Run the E-step over all windows, pre-aggregating counts per partition before the shuffle."""
    hmm_bc = broadcast_with_class(windows.sparkSession, hmm)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(hmm_bc.value.counts_shape)
        for batch in batches:
            for chunk in text_chunks(batch["symbols"], 1 << 20):
                chunk_windows = batch["symbols"][chunk]
                symbols = np.frombuffer(b"".join(chunk_windows.to_pylist()), "<u2")
                lengths = pc.binary_length(chunk_windows).to_numpy() // symbols.itemsize
                counts += hmm_bc.value.expected_counts(symbols, lengths)
        outcomes = np.flatnonzero(counts.any(axis=0))
        yield outcomes, *counts[:, outcomes].astype(np.float32)

    state_cols = [f"state_{i}" for i in range(len(hmm.initial))]
    schema = ", ".join(["outcome int", *(f"{name} float" for name in state_cols)])
    totals = (
        map_batches(windows, count_partition, schema)
        .groupBy("outcome")
        .sum(*state_cols)
        .toArrow()
    )
    hmm_bc.destroy()
    counts = np.zeros(hmm.counts_shape)
    counts[:, totals["outcome"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return counts
