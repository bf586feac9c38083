"""Tokenize a batch of texts and compute 64-bit hashes of their words and n-grams.

The collision probability for two distinct words or n-grams is about one in 10^19.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from furrow.llm.batches import (
    counts_to_offsets,
    unpack_binary_array,
    concat_ranges,
    run_start_mask,
)

# ASCII word separators. Any other character is treated as part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 constants: the odd increment and the two multipliers of the output function.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit integers. Each seed gives a different permutation."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the minimum or maximum over a forward sliding window, truncated at the end of the array."""
    result, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        result[:-step] = reducer(result[:-step], result[step:])
        covered += step
    return result


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays with ASCII letters lowercased.

    `content` holds the concatenated, space-padded texts, and `text_starts` the byte offset of each text. `starts` and
    `ends` are the byte offsets of the words, and `bounds` delimits each text's range of word indices.
    """

    content: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Tokenize texts by splitting on runs of `separators`. A null text yields no words."""
        raw_bytes, text_offsets = unpack_binary_array(texts)
        byte_map = bytes(
            _SPACE if code in separators else code for code in range(256)
        ).lower()
        content = np.frombuffer(
            np.insert(raw_bytes, text_offsets, _SPACE).tobytes().translate(byte_map)
            + b" " * 8,
            np.uint8,
        )
        is_separator = content == _SPACE
        starts, ends = (
            (np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_starts = text_offsets + np.arange(1, len(text_offsets) + 1)
        bounds = starts.searchsorted(text_starts)
        return cls(
            content,
            text_starts,
            starts,
            ends,
            bounds,
            hash_bytes(content, starts, ends),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def hash_runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a rolling hash of `lengths` words from each start index. The cost is independent of the length."""
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes.view(np.uint64) * _powers(_GOLDEN_GAMMA, n_words),
            out=prefix_sums[1:],
        )
        inverse_powers = _powers(pow(_GOLDEN_GAMMA, -1, 2**64), n_words)[start_indices]
        return mix64(
            (
                prefix_sums[np.minimum(start_indices + lengths, n_words)]
                - prefix_sums[start_indices]
            )
            * inverse_powers
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. The hash is invalid where fewer than `n` words remain in the text."""
        return self.hash_runs(np.arange(len(self.hashes)), n)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and per-text offsets. A non-empty text shorter than `n` words yields one shingle."""
        lengths = np.minimum(self.counts, n)
        counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return self.hash_runs(
            concat_ranges(self.bounds[:-1], counts), np.repeat(lengths, counts)
        ), counts_to_offsets(counts)

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `shingles`, deduplicated and sorted in ascending order within each text, and per-text offsets."""
        shingles, offsets = self.shingles(n)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = run_start_mask(shingles)
        is_first_occurrence[offsets[offsets < len(shingles)]] = True
        return (
            shingles[is_first_occurrence],
            counts_to_offsets(is_first_occurrence)[offsets],
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `content` to code point offsets from the start of the containing text."""
        continuations = np.flatnonzero(self.content & 0xC0 == 0x80)
        text_starts = self.text_starts[
            self.text_starts.searchsorted(byte_offsets, "right") - 1
        ]
        return (
            byte_offsets
            - text_starts
            - (
                continuations.searchsorted(byte_offsets)
                - continuations.searchsorted(text_starts)
            )
        )

    def marked_runs(self, is_marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run of marked words. Runs never cross text boundaries."""
        run_continues = is_marked & np.roll(is_marked, -1) & (self.words_left() > 1)
        return np.flatnonzero(is_marked & ~np.roll(run_continues, 1)), np.flatnonzero(
            is_marked & ~run_continues
        )

    def spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert inclusive word index ranges to `start` and exclusive `end` offsets in code points."""
        return {
            "start": self.code_points_before(self.starts[first_indices]),
            "end": self.code_points_before(self.ends[last_indices]),
        }


def hash_bytes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of `content`. The buffer is read in 8-byte chunks, so it must have trailing padding."""
    chunks = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths
    long_range_ids = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_range_ids] - 1) // 8
    range_ids = np.repeat(long_range_ids, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_chunks = (
        chunks[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(hashes, range_ids, mix64(extra_chunks.view(np.int64) ^ mix64(offsets)))
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
