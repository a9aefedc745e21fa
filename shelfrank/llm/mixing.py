"""Mix sources to target weights by upsampling and downsampling their documents.

Sampling rates are aggregated into a lookup table with one row per source. Each document's copy
count is derived from its source's rate and a hash of its own content, so a source never has to fit
in a single partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import text_or_empty, unwrap_row, wrap_row
from shelfrank.llm.skew import skew_lookup_join
from shelfrank.operators.numbering import with_row_number
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import create_literal_table


@dataclass(frozen=True)
class Mixture:
    """Configuration for allocating `budget` times the corpus word count across sources.

    `weights` is either a mapping from source to weight, where missing sources default to 0, or a
    list assigned round-robin to the sources in code point order, nulls last. Each source's target
    is capped at `max_repeats` times its size; the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "weights are needed, and no weight, budget or limit may be negative"
            )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row, unchanged, the number of times computed by `plan_copies`."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return unwrap_row(_with_copy_counts(docs, mixture).select("row", repeats))


def plan_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add per-document `size` (words) and `copies`, and per-source `source_size`, `target`, `rate`.

    Each document gets `floor(rate)` copies, plus one with probability equal to the fractional part
    of the rate. Sampling uses a hash of the seed, `doc_id` and `text`, so it is deterministic and
    duplicate rows get the same count. Null text has size 0, a null source is treated as its own
    source, and empty input produces empty output. Existing columns with these names are replaced.
    """
    plan_columns = {
        name: F.col(name) for name in ("source_size", "target", "rate", "copies")
    }
    return unwrap_row(
        _with_copy_counts(docs, mixture), size=_word_count("row.text"), **plan_columns
    )


def source_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return `n_docs`, `source_size`, `target` and the sampling `rate` for each `source`.

    Sizes and targets are in words. `rate` is `target / source_size`, or 0 if there are no words.
    """
    aggregates = F.count("*").alias("n_docs"), F.sum(_word_count("text")).alias(
        "source_size"
    )
    sizes = materialize(docs.groupBy("source").agg(*aggregates))
    sources = materialize(_with_weight(sizes, mixture.weights))
    uncapped_target = _words_per_weight(sources, mixture) * F.col("weight")
    max_rate = F.lit(float(mixture.max_repeats))
    return sources.select(
        *sizes.columns,
        F.least(uncapped_target, max_rate * F.col("source_size")).alias("target"),
        F.least(
            F.zeroifnull(F.try_divide(uncapped_target, "source_size")), max_rate
        ).alias("rate"),
    )


def _word_count(text_column: str) -> Column:
    return F.regexp_count(text_or_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def _with_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text"), 11
    )
    rates = source_rates(docs, mixture).withColumn("source", join_key)
    wrapped_docs = wrap_row(docs, source=join_key, draw=hash_bits / float(2**53))
    docs_with_rates = skew_lookup_join(
        wrapped_docs, rates, "source", uses="n_docs", salt="draw"
    )
    return docs_with_rates.withColumn(
        "copies", F.expr("int(rate) + int(draw < rate % 1)")
    )


def _with_weight(sizes: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = create_literal_table(
            sizes.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sizes.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.select(*sizes.columns, F.zeroifnull("weight").alias("weight"))
    ranked = with_row_number(
        sizes, [], ["source IS NULL", "coalesce(source, '')"], "place"
    )
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sizes.columns, F.lit([*map(float, weights)])[weight_idx].alias("weight")
    )


def _words_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Compute the words per unit of weight by water-filling the budget up to each source's cap."""
    cap = float(mixture.max_repeats) * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * F.col("weight") >= cap
        remaining_budget, uncapped_weight, next_cap_level = sources.agg(
            mixture.budget * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.min(F.when(~is_capped, F.try_divide(cap, "weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return level
        level = remaining_budget / uncapped_weight
        if level <= next_cap_level:
            return level
