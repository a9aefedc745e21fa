"""Split texts into single-script words and hash their character n-grams."""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.arrays import lengths_to_offsets, run_offsets

# The Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1D00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Thaana": [(0x0780, 0x07BF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_SCRIPT, _OTHER_SCRIPT = 0, 1
N_SCRIPTS = 2 + len(SCRIPT_RANGES)

GRAM_BITS = 17
_GRAM_FACTOR = np.uint32(0x9E3779B1)


class CharacterTable(NamedTuple):
    """Lookup tables by code point: script (letters and marks only), letter flag and lowercase."""

    scripts: np.ndarray
    is_letter: np.ndarray
    lower: np.ndarray

    @classmethod
    def of_unicode(cls) -> Self:
        lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        categories = np.array(
            [unicodedata.category(chr(code)) for code in range(len(lower))], "U1"
        )
        scripts = np.full(len(lower), _OTHER_SCRIPT, dtype=np.uint8)
        for script, blocks in enumerate(
            SCRIPT_RANGES.values(), start=_OTHER_SCRIPT + 1
        ):
            for first, last in blocks:
                scripts[first : last + 1] = script
        scripts[(categories != "L") & (categories != "M")] = _NO_SCRIPT
        letters = np.flatnonzero(categories == "L")
        lower[letters] = [ord(chr(code).lower()[0]) for code in letters.tolist()]
        return cls(scripts, categories == "L", lower)


class Words(NamedTuple):
    """Words in a batch of texts: single-script runs of letters and marks with at least one letter.

    `rows` holds the index of each word's text, and `starts` its code point offset in that text.
    `codes` holds the concatenated lowercase code points of all words.
    """

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], char_table: CharacterTable) -> Self:
        decoded = [text.decode(errors="replace") + " " for text in texts]
        codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        scripts = char_table.scripts[codes]
        runs = run_offsets(scripts)
        is_word = np.logical_or.reduceat(char_table.is_letter[codes], runs[:-1])
        starts = runs[:-1][is_word]
        lengths = np.diff(runs)
        text_starts = lengths_to_offsets([*map(len, decoded)])
        rows = np.repeat(
            np.arange(len(texts)), np.diff(starts.searchsorted(text_starts))
        )
        letters = char_table.lower[codes.compress(np.repeat(is_word, lengths))]
        return cls(
            rows, starts - text_starts[rows], lengths[is_word], scripts[starts], letters
        )

    def where(self, mask: np.ndarray) -> Self:
        if mask.all():
            return self
        codes = self.codes[np.repeat(mask, self.lengths)]
        return type(self)(*(column[mask] for column in self[:-1]), codes)

    def grams(self) -> list[np.ndarray]:
        """Return the unigram, left bigram and centred trigram hashes for each character.

        Neighbours beyond a word boundary are padded with zero.
        """
        offsets = lengths_to_offsets(self.lengths)
        left = np.roll(self.codes, 1)
        right = np.roll(self.codes, -1)
        left[offsets[:-1]] = right[offsets[1:] - 1] = 0
        hashes, state = [], np.uint32(1)
        for codes in (self.codes, left, right):
            state = ((state ^ (state >> 15)) + codes) * _GRAM_FACTOR
            hashes.append((state >> (32 - GRAM_BITS)).astype(np.intp))
        return hashes
