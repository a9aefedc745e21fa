"""Encode text as token ids using a `tokenizers` definition file."""

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import product
from pathlib import Path
from string import whitespace
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfrank.llm.batches import as_bytes, text_chunks

# Token ids are stored in Spark binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Maximum number of words cached per Python worker (about 90 MB). Capitalized or punctuated
# variants are cheap to recompute, so they are only added while the cache is below the lower limit.
WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WITH_VARIANTS = 200_000

_CHUNK_BYTES = 3 << 20
_PUNCTUATION = ".,;:!?"

# Latin and Cyrillic letters that lowercase to a single character regardless of context.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x0250), *range(0x0400, 0x0500)])
    if letter.isalpha() and len(letter.lower()) == 1
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Encodes whole texts and appends `end_id` to each, adding no other special tokens.

    The file is read at construction and serialized with the encoder. If the tokenizer ignores case
    and whitespace, a text's ids are the concatenated ids of its words. Words are then cached on
    first use, which produces the same ids several times faster.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = _pack_ids([end_id])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's ids as `ID_TYPE`. Texts must be non-null; invalid UTF-8 becomes U+FFFD."""
        for chunk in text_chunks(texts, _CHUNK_BYTES):
            for ids in self._encode_chunk(texts[chunk]):
                yield np.frombuffer(ids + self._end, ID_TYPE)

    def _encode_chunk(self, texts: pa.Array) -> list[bytes]:
        if self._word_ids is None:
            return [_encode(self._tokenizer, text) for text in as_bytes(texts)]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        ids = pa.array([*map(self._word_ids.__getitem__, unique_words)], pa.binary())
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> dict[bytes, bytes] | None:
        return (
            _WordIdCache(self._tokenizer)
            if _supports_word_cache(self._tokenizer)
            else None
        )


class _WordIdCache(dict):
    """Caches token ids per word until full. There is no eviction, as frequent words appear early."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({b"": b""})
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._match_plain = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)").fullmatch
        self._spelling = {
            ord(letter): _pre_tokenize(tokenizer, letter) for letter in _LETTERS
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        cache_limit = WORD_CACHE_SIZE
        if not (match := self._match_plain(text)):
            ids = _encode(self._tokenizer, word)
        elif (stem := match[1].lower()) != text:
            ids = self[stem.encode()] + self[match[2].encode()]
            cache_limit = _MAX_CACHED_WITH_VARIANTS
        else:
            # Plain letters can skip word-level normalization and splitting, which dominate the cost.
            ids = _pack_ids(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        if len(self) < cache_limit and len(word) <= 32:
            self[word] = ids
        return ids


def _pre_tokenize(tokenizer: Tokenizer, letter: str) -> str:
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(letter)
    )
    return "".join(piece for piece, _ in pieces)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    batch = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return _pack_ids(batch[0].ids)


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Check whether `_WordIdCache` matches the tokenizer on every pairing of adjacent word types."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not all(re.fullmatch(r"[<\[]\S*", token.content) for token in added_tokens):
        return False
    punctuated = [f"é{punct} a{punct}" for punct in _PUNCTUATION]
    words = [_LETTERS, "'s", "7", *punctuated]
    text = " ".join(map("".join, product(words, whitespace, words))).encode()
    return b"".join(map(_WordIdCache(tokenizer).__getitem__, text.split())) == _encode(
        tokenizer, text
    )
