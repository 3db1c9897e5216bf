"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kilowatch.llm.arrays import GOLDEN_GAMMA, mix64

WHITESPACE = b" \t\n\x0b\x0c\r"
# Possible final bytes of a UTF-8 encoded Unicode whitespace character.
SPACE_ENDINGS = WHITESPACE + bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_VECTOR_BYTES = 32
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. ``data`` holds the concatenated, newline-terminated texts."""

    data: bytes
    text_offsets: np.ndarray
    edges: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @cached_property
    def offsets(self) -> np.ndarray:
        """Word offsets per text: text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``, end exclusive."""
        return np.searchsorted(self.edges, self.text_offsets) // 2

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(
            (len(self.data) + 1,), "<u8", self.data + bytes(8), strides=(1,)
        )
        starts = self.starts
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_GAMMA
            ^ blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTOR_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[starts[i] : self.ends[i]])
        return hashes

    def exact_ids(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free IDs, which are valid only within this batch."""
        if not len(self.edges):
            return np.zeros(0, np.int32)
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        return (
            words_and_separators.take(np.arange(0, len(self.edges), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words that lies within one text."""
        num_windows = max(len(self.owners) - size + 1, 0)
        return np.flatnonzero(self.owners[:num_windows] == self.owners[size - 1 :])


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split texts into words on runs of ``separators``, which must include the newline byte.

    ``lower`` lowercases ASCII letters only. A null text has no words.
    """
    data, text_offsets = concat_texts(texts)
    data = data.lower() if lower else data
    is_separator = byte_mask(b"\n" + data, separators)
    return Words(
        data, text_offsets, np.flatnonzero(is_separator[1:] != is_separator[:-1])
    )


def concat_texts(texts: pa.Array, ending: bytes = b"\n") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each terminated by ``ending``, and return the bytes and boundary offsets."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    empty, suffix = (pa.scalar(value, pa.large_binary()) for value in (b"", ending))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, suffix
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(value in byte_set for value in range(256))), bool
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each window of ``size`` consecutive hashes, indexed by start position."""
    return mix64(_rolling_hash(hashes, size)) if len(hashes) >= size else hashes[:0]


def _rolling_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return hashes
    half = size // 2
    half_hashes = _rolling_hash(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(int(GOLDEN_GAMMA), half, 2**64))
        + half_hashes[half:]
    )
    return combined[:-1] * GOLDEN_GAMMA + hashes[size - 1 :] if size % 2 else combined
