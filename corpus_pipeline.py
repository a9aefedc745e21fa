"""A five-stage pipeline from raw documents to packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but
the last preserve the document schema; upsampled documents keep their ids. Stages that send text
to Python workers limit the session's Arrow batch size, unless a limit is already configured.

No stage truncates text, and empty input produces empty output. Extra columns, regardless of name,
pass through unchanged until the last stage, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import cli
from shelfrank.llm import exact_dedup, mixing, packing
from shelfrank.llm.batches import limit_arrow_batch_size
from shelfrank.llm.columns import unwrap_row, wrap_row
from shelfrank.llm.jaccard_join import JaccardJoin
from shelfrank.llm.language_id import LanguageIdentifier
from shelfrank.llm.queries import MIXTURE, TOKENIZER
from shelfrank.llm.tables import read_documents
from shelfrank.llm.tokenizer import Encoder, tokenizer_file
from shelfrank.sources.scratch import discard, materialize, scratch_scope

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language score below `MIN_LANGUAGE_SCORE`.

    The identifier is trained on the rows of `docs` with a non-null `lang`. If there are none, only
    documents without letters are dropped, including null and empty texts. The filter depends only
    on the text, so duplicate rows are kept or dropped together. Ties between languages are dropped.
    """
    limit_arrow_batch_size(spark)
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = identifier.label(wrap_row(docs, text=F.col("text")))
    return unwrap_row(labelled.where(F.col("score") >= MIN_LANGUAGE_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id.

    Null and empty texts are treated as equal. Null ids sort last; duplicate rows are kept once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Null ids sort last; duplicate rows are kept once.
    """
    limit_arrow_batch_size(spark)
    return JaccardJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    The null source sorts last. Null and empty texts count as zero words but are sampled normally;
    a source with no words at all is dropped. Duplicate rows each get the same number of copies.
    """
    return mixing.mix(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into 2048-token sequences.

    Returns the pieces with their `ids`; `packing.assemble_sequences` combines them into one row per
    sequence. A null or empty text yields one piece containing only the end token. Null ids are
    preserved, and pieces of equal length are packed in input order.
    """
    limit_arrow_batch_size(spark)
    pieces = packing.split_into_pieces(
        docs, Encoder(tokenizer_file(TOKENIZER), end_id=0)
    )
    return packing.pack(pieces).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's documents, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as keep:
            previous_docs, docs = docs, keep(materialize(stage(spark, docs, sf_dir)))
        discard(previous_docs)
    return docs


if __name__ == "__main__":
    cli.main(available={"run": run})
