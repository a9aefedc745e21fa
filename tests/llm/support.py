"""Small test corpora and shared helpers. All text here is synthetic."""

import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shelfrank.llm.queries import TOKENIZER
from shelfrank.llm.tables import DOCUMENTS_SCHEMA
from shelfrank.llm.tokenizer import tokenizer_file
from shelfrank.sources.tables import create_literal_table, table_path

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu".split(),
    "bb": "bro ble dre glo ost erm olf esp".split(),
    "cc": "да ми ло ру не во ст".split(),
}
BOILERPLATE_LINE = "This notice stands under many documents."


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return edge-case document rows with unique IDs.

    Covers nulls, empty and very long texts, duplicates, repeated lines and unusual whitespace.
    """
    long_text = "\n".join(generate_text(line, 100) for line in range(700))
    texts = [
        *(
            None,
            "",
            " \t\n",
            "\n\n",
            "123 !!",
            "x" * 20_000,
            long_text,
            long_text + " tail",
        ),
        *(
            "Ka  ti\x0bnu",
            "Ka ti\r\nnu",
            " Ka ti nu",
            "ka ti nu",
            "Ka\xa0ti nu",
            "Ka\x1cti\x85nu",
        ),
        *("É é İ ΣΑΣ e\u0301 \u0301", "it's <|endoftext|> 1,5 \0 😀", "中文 かな"),
        *[generate_text(1000, 90)] * 70,
        *(
            f"{generate_text(seed, 60)}\n {BOILERPLATE_LINE.upper()}\t\n{BOILERPLATE_LINE}"
            for seed in range(5)
        ),
    ]
    rows = [(text, "aa") for text in texts]
    rows += [
        (generate_text(seed, 30 * seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(10, 22)
    ]
    ids = [-(2**63), 2**63 - 1, *range(-3, len(rows) - 5)]
    sources = ["big", "big", "Zeta", "big", None, "é", "big", "😀", "\uffff"]
    return [
        (
            doc_id,
            text,
            None if i % 11 == 0 else lang,
            sources[i % len(sources)],
            len(text or ""),
        )
        for i, (doc_id, (text, lang)) in enumerate(zip(ids, rows, strict=True))
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame, padding missing trailing columns with nulls."""
    return create_literal_table(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )


def read_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(table_path(folder, name)).to_pylist()


def in_fold(doc_id: int, fold: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def run_sql(query: str, folder: Path | str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(table_path(str(folder), "documents"))
        )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_text(text: str | None, end_id: int, name: str = TOKENIZER) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
