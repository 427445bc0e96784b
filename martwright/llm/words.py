"""Vectorized word tokenization and hashing for a batch of texts, with no per-word Python overhead.

A task needs about 50 bytes per character of its longest text. Hashes are 64-bit and deterministic across machines.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

# An alphabet maps each code point to a letter code, or to 0 for word separators. This bit flags single-character words.
_SINGLE_CHAR_WORD_FLAG = 1 << 21
# Kana and Han characters, which are written without spaces.
_UNSPACED_SCRIPTS = ((0x3041, 0x30FB), (0x3400, 0xA000))


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits words on ASCII whitespace and lowercases A-Z."""
    letter_codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    letter_codes[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    letter_codes[list(b" \t\n\v\f\r")] = 0
    return letter_codes


@cache
def lexical_alphabet() -> np.ndarray:
    """Return an alphabet whose words are lowercased runs of letters, digits and combining marks in any script."""
    characters = all_characters()
    is_word_char = np.char.isalnum(characters)
    is_word_char[
        [
            code_point
            for code_point in range(0x3000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = True
    letter_codes = np.arange(1, len(characters) + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(np.char.isupper(characters))
    letter_codes[uppercase] = [
        ord(chr(code_point).lower()[0]) + 1 for code_point in uppercase
    ]
    for start, end in _UNSPACED_SCRIPTS:
        letter_codes[start:end] |= _SINGLE_CHAR_WORD_FLAG
    return letter_codes * is_word_char


def all_characters() -> np.ndarray:
    """Return an array of all Unicode characters, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded, bijective hash mix to 64-bit integers, using the SplitMix64 constants."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the offsets of consecutive runs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, end) ranges into parallel arrays of range ids and the indices they cover."""
    offsets = sizes_to_offsets(ends - starts)
    range_ids = offsets_to_run_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


class TokenizedTexts:
    """Word boundaries and hashes for a batch of texts, concatenated with a newline after each.

    `points` holds the code points; `text_starts`, `starts` and `ends` are offsets into it. The word indices of text `i`
    run from `firsts[i]` to `firsts[i + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        self.points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        letter_codes = alphabet.take(self.points)
        is_word_char = letter_codes != 0
        is_joinable = is_word_char & (letter_codes < _SINGLE_CHAR_WORD_FLAG)
        is_continuation = is_joinable & np.roll(is_joinable, 1)
        self.starts = np.flatnonzero(is_word_char & ~is_continuation)
        self.ends = np.flatnonzero(is_word_char & ~np.roll(is_continuation, -1)) + 1
        self.firsts = np.searchsorted(self.starts, self.text_starts)

        # A word's hash is the sum of its (position, letter) hashes, so cumulative sums give the hash of any prefix.
        self._offsets = sizes_to_offsets(self.ends - self.starts)
        positions = np.arange(self._offsets[-1]) - np.repeat(
            self._offsets[:-1], self.ends - self.starts
        )
        self._sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            mix64((positions << 22 | letter_codes[is_word_char]).view(np.uint64)),
            out=self._sums[1:],
        )

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first `prefix_len` characters."""
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        return (
            self._sums[
                ends if prefix_len is None else np.minimum(ends, starts + prefix_len)
            ]
            - self._sums[starts]
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and sorted hashes of each text's distinct `width`-word shingles.

        A text with at least one but fewer than `width` words yields a single shingle.
        """
        word_counts = np.diff(self.firsts)
        padded = np.insert(self.hashes(), np.repeat(self.firsts[1:], width), 0)
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset, factor in enumerate(
            mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
        ):
            window_hashes += padded[offset : offset + len(window_hashes)] * factor
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = self.firsts[:-1] + width * np.arange(len(word_counts))
        text_ids, positions = expand_ranges(starts, starts + shingle_counts)
        shingles = mix64(window_hashes[positions])
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
            text_shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
        return (
            sizes_to_offsets(
                np.bincount(text_ids[is_first], minlength=len(word_counts))
            ),
            shingles[is_first],
        )


class Lexicon:
    """Sorted hashes that support batch lookups. A bitmap prefilter rejects most misses before the binary search."""

    _SLOTS = 1 << 20

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes.view(np.int64)
        self._occupied = np.zeros(self._SLOTS, bool)
        self._occupied[self.hashes & (self._SLOTS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of matching hashes and their indices in the lexicon."""
        hashes = hashes.view(np.int64)
        positions = np.flatnonzero(self._occupied[hashes & (self._SLOTS - 1)])
        lexicon_indices = np.searchsorted(self.hashes[:-1], hashes[positions])
        is_match = self.hashes[lexicon_indices] == hashes[positions]
        return positions[is_match], lexicon_indices[is_match]
