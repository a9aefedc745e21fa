import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.token_store import TokenStore
from shelfrank.llm.tokenizer import Encoder, tokenizer_file
from tests.llm.support import (
    documents,
    encode_text,
    pack_token_ids,
    generate_text,
    read_rows,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*"aZéJİΣß7'.,!? \t\n\x0b\x1c\xa0\u030c中", "'s", "word"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def named_encoder(request) -> tuple[str, Encoder]:
    return request.param, Encoder(tokenizer_file(request.param), end_id=1)


@settings(deadline=None, database=None, max_examples=500)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_encoder_matches_full_text_tokenization(named_encoder, text):
    name, encoder = named_encoder
    assert next(encoder.encode(pa.array([text]))).tolist() == encode_text(text, 1, name)


def test_encoder_handles_unicode_next_to_spaces_and_punctuation(named_encoder):
    name, encoder = named_encoder
    text = " ".join(
        f"{char}. {char}" for char in map(chr, [*range(0x3000), *range(0xF900, 0xFFFE)])
    )
    assert next(encoder.encode(pa.array([text]))).tolist() == encode_text(text, 1, name)


def test_store_tokens_orders_documents_by_id(spark, corpus):
    expected, start = [], 0
    for row in sorted(read_rows(corpus), key=lambda row: row["doc_id"]):
        ids = encode_text(row["text"], 1)
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        start += len(ids)
    assert collect_sorted_rows(queries.store_tokens(spark, corpus)) == expected


def test_lookups_across_shards_with_null_and_duplicate_ids(spark, tmp_path):
    rows = [(None, "nobody"), (1, None), (2, "same"), (2, "same"), (2, "then this")]
    rows += [(doc_id, generate_text(doc_id, 9 * doc_id)) for doc_id in range(3, 40)]
    encoder = Encoder(tokenizer_file(queries.TOKENIZER), end_id=1)
    store_dir = str(tmp_path)
    TokenStore.write(documents(spark, rows[::-1]), store_dir, encoder, shard_tokens=500)

    store = TokenStore(spark, store_dir)

    tokens = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(encode_text(text, 1))
    ]
    ids = np.array([token for *_, token in tokens])
    most_frequent_id = int(np.bincount(ids).argmax())
    assert b"".join(
        row.ids for row in store.documents().orderBy("start").collect()
    ) == pack_token_ids(ids)
    assert len(list(Path(store_dir).glob("shards.parquet/*.zstd.parquet"))) > 20
    positions = [0, 499, 500, 7001, len(ids) - 1]
    assert collect_sorted_rows(store.tokens_at([-1, *positions, len(ids)])) == [
        (n, ids[n]) for n in positions
    ]
    assert collect_sorted_rows(
        store.counts([1, most_frequent_id, 60_000], 100, 9000)
    ) == [
        (token, np.count_nonzero(ids[100:9000] == token))
        for token in (1, most_frequent_id, 60_000)
    ]
    assert collect_sorted_rows(store.occurrences(most_frequent_id)) == [
        (position, *tokens[position][:2])
        for position in np.flatnonzero(ids == most_frequent_id)
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, rows), store_dir, encoder)
