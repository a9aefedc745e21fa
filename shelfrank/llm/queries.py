"""Corpus jobs. Each applies one operator to a full input table and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import exact_dedup, html_text, line_dedup, mixing, packing
from shelfrank.llm.jaccard_join import JaccardJoin
from shelfrank.llm.language_id import LanguageIdentifier
from shelfrank.llm.language_model import LanguageModel
from shelfrank.llm.neighbours import VectorIndex
from shelfrank.llm.tables import read_documents, read_embeddings, read_pages
from shelfrank.llm.token_store import TokenStore
from shelfrank.llm.tokenizer import Encoder, tokenizer_file
from shelfrank.sources.storage import resolve_output_folder

TOKENIZER = "word_bpe_49k.json"
MIXTURE = mixing.Mixture(weights=(1, 2, 3), budget=1.0, max_repeats=3.0)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, read them back and return a checksum for each."""
    encoder = Encoder(tokenizer_file(TOKENIZER, tokenizer_dir), end_id=1)
    folder = resolve_output_folder(spark, output_dir, "store_tokens")
    store = TokenStore.write(read_documents(spark, data_dir), folder, encoder)
    return _with_checksum(store.documents())


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    sampling_plan = mixing.plan_copies(read_documents(spark, data_dir), MIXTURE)
    return sampling_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    neighbours = VectorIndex(vectors).nearest(vectors.where("vec_id % 20 = 0"), k)
    return neighbours.orderBy("query_id", "rank")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the location of each piece."""
    encoder = Encoder(tokenizer_file(TOKENIZER, tokenizer_dir), end_id=0)
    pieces = packing.split_into_pieces(read_documents(spark, data_dir), encoder)
    return packing.pack(_with_checksum(pieces))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document and span languages with a model trained on two of three folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labelled = LanguageIdentifier.fit(docs.where(~held_out)).label(docs)
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and hash the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(read_documents(spark, data_dir))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that match after whitespace normalization and flag one per group to keep."""
    marked = exact_dedup.mark_copies(read_documents(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from every page."""
    return html_text.extract_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold` modulo `of`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Computes every `score_documents` column except `score`. DuckDB has no CRC-32, so a `folds` table
# must provide the `held_out` flag for each `doc_id`.
WORD_FREQUENCY_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+') || ['']) AS word
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, train_tokens
"""

DEDUP_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id,
        unnest(string_split(coalesce(text, ''), chr(10))) AS line,
        generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS number,
        regexp_replace(
            unnest(string_split({_ASCII_LOWER_SQL}, chr(10))),
            '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'
        ) AS key
    FROM documents
), frequent AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS stays FROM lines LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

DEDUP_EXACT_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(normal) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY normal)
"""
