"""Lightweight text quality signals for detecting lists, spam and extraction errors."""

import numpy as np

from kilowatch.llm.arrays import (
    GOLDEN_GAMMA,
    interval_mask,
    mix64,
    find_runs,
    segment_sums,
    stable_argsort,
)
from kilowatch.llm.words import WHITESPACE, Words, ngram_hashes

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def byte_histograms(words: Words) -> np.ndarray:
    """Return a matrix of byte counts with one row per text and 256 columns."""
    data = np.frombuffer(words.data, np.uint8)
    offsets = words.text_offsets.tolist()
    return np.array(
        [
            np.bincount(data[start : end - 1], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def count_bytes(histograms: np.ndarray, byte_values: bytes) -> np.ndarray:
    return histograms[:, list(byte_values)].sum(axis=1)


def count_duplicate_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    offsets, counts = words.text_offsets.tolist(), []
    for start, end in zip(offsets, offsets[1:]):
        lines = [
            line
            for line in words.data[start:end].split(b"\n")
            if line.strip(WHITESPACE)
        ]
        counts.append(len(lines) - len(set(lines)))
    return np.array(counts, np.int64)


def count_window_occurrences(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each window of ``size`` words and its occurrence count within the same text."""
    window_starts = words.windows(size)
    keys = mix64(
        ngram_hashes(words.hashes, size)[window_starts]
        + words.owners[window_starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = stable_argsort(keys)
    starts, ends = find_runs(keys[order])
    counts = np.empty(len(window_starts), np.int64)
    counts[order] = np.repeat(ends - starts, ends - starts)
    return window_starts, counts


def count_repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    window_starts, counts = count_window_occurrences(words, size)
    duplicate_starts = window_starts[counts > 1]
    return segment_sums(
        interval_mask(len(words.starts), duplicate_starts, duplicate_starts + size),
        words.offsets,
    )


def segment_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum value in each segment, or 0 for an empty segment."""
    maxima = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    maxima[non_empty] = np.maximum.reduceat(values, offsets[:-1][non_empty])
    return maxima
