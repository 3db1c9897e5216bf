"""Token alignment between a byte-level tokenizer (A) and a SentencePiece tokenizer (B) for a slice of texts.

An aligned text is a flat sequence of codes. Each alignment group lists A's tokens followed by B's. A code
is a token id followed by two flag bits, which mark the last token from each tokenizer in the group.
"""

import os
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from kilowatch.llm import workers
from kilowatch.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from kilowatch.llm.vocabularies import read_vocabulary
from kilowatch.llm.words import SPACE_ENDINGS, byte_mask, concat_texts

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
MARKS, LAST_OF_A, LAST_OF_B = 4, 1, 2
# Each tokenizer call has an overhead of several words and uses about 100x its input size in memory.
_WORDS_PER_LOT, _LOTS_PER_CALL = 16, 512
_NOTHING = pa.scalar(b"", pa.large_binary())
_SPACE = pa.scalar(b" ", pa.large_binary())


@dataclass
class TokenizerPair:
    """Serialized models for tokenizer A (byte-level BPE as JSON) and B (SentencePiece, which adds a leading space)."""

    byte_level_file: bytes
    piece_file: bytes

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        byte_level_path: str | None = None,
        sentencepiece_path: str | None = None,
    ) -> "TokenizerPair":
        """Load both tokenizers from any Spark-readable path, defaulting to ``$TOKENIZER_DIR``."""
        return cls(
            read_vocabulary(spark, byte_level_path, BYTE_LEVEL_FILE),
            read_vocabulary(spark, sentencepiece_path, PIECE_FILE),
        )

    def align(self, texts: pa.Array) -> pa.ListArray:
        """Return the codes for each text with a space prepended, or null if it is empty or fails either round trip.

        Each distinct word is encoded only once, unless a vocabulary has tokens that cross word boundaries.
        """
        data, text_starts = concat_texts(
            pc.binary_join_element_wise(
                _NOTHING, texts.cast(pa.large_binary()), _SPACE
            ),
            ending=b"",
        )
        is_boundary = _word_boundary_mask(data) & self._stop_at_words
        # B cannot encode a single space on its own, so keep a trailing space with the preceding word.
        is_boundary[text_starts[1:] - 1] = False
        is_boundary[text_starts] = True
        byte_offsets = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, byte_offsets).dictionary_encode()
        word_offsets = np.searchsorted(byte_offsets, text_starts)

        codes = self._align_words(
            words.dictionary, _WORDS_PER_LOT if self._stop_at_words else 1
        ).take(words.indices)
        failed = (
            segment_sums(pc.list_value_length(codes).to_numpy() == 0, word_offsets) > 0
        )
        return pa.ListArray.from_arrays(
            codes.offsets.take(word_offsets),
            codes.values,
            mask=pa.array(failed | (np.diff(text_starts) == 1)),
        )

    @cached_property
    def token_bytes(self) -> tuple[pa.Array, pa.Array]:
        """Lookup tables from token id to bytes for A and B."""
        # Byte-level vocabularies map these printable bytes to themselves, and the rest to U+0100 onwards.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = {
            0x100 + i: value
            for i, value in enumerate(sorted(set(range(256)) - set(printable_bytes)))
        }
        tokens = (
            self._byte_level.id_to_token(token_id) or ""
            for token_id in range(self._byte_level.get_vocab_size())
        )
        pieces = enumerate(map(self._pieces.id_to_piece, range(len(self._pieces))))
        bytes_a = [
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        bytes_b = [
            (
                bytes.fromhex(piece[3:5])
                if self._pieces.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in pieces
        ]
        return pa.array(bytes_a, pa.large_binary()), pa.array(
            bytes_b, pa.large_binary()
        )

    def __reduce__(self):
        return TokenizerPair, (self.byte_level_file, self.piece_file)

    def _align_words(self, words: pa.Array, words_per_chunk: int) -> pa.ListArray:
        """Return the codes for each space-prefixed word, or an empty list if it does not round-trip."""
        data, byte_offsets = concat_texts(words, ending=b"")
        chunk_offsets = np.flatnonzero(
            (np.arange(len(byte_offsets)) % words_per_chunk == 0)
            | ~_word_boundary_mask(data)[byte_offsets]
        )
        is_lossless, codes, group_code_offsets, group_byte_offsets = self._align_lots(
            _split_at_offsets(data, byte_offsets[chunk_offsets])
        )
        is_aligned = np.repeat(is_lossless, np.diff(chunk_offsets))
        word_codes = workers.lists(
            codes,
            group_code_offsets[
                np.searchsorted(
                    group_byte_offsets,
                    lengths_to_offsets(np.diff(byte_offsets) * is_aligned),
                )
            ],
        )
        if words_per_chunk == 1 or is_aligned.all():
            return word_codes
        retry_codes = self._align_words(words.filter(~is_aligned), 1)
        return pa.concat_arrays([word_codes, retry_codes]).take(
            np.where(
                is_aligned,
                np.arange(len(words)),
                len(words) + np.cumsum(~is_aligned) - 1,
            )
        )

    def _align_lots(self, chunks: pa.Array) -> tuple[np.ndarray, ...]:
        """Return a mask of chunks that round-trip in both tokenizers, their codes, and the groups' code and byte offsets."""
        texts, is_lossless, encodings = (
            [chunk[1:].decode(errors="replace") for chunk in chunks.to_pylist()],
            np.ones(len(chunks), bool),
            [],
        )
        for encode, vocabulary in zip(
            (self._encode_a, partial(self._pieces.encode, num_threads=1)),
            self.token_bytes,
        ):
            batch_starts = range(0, len(texts), _LOTS_PER_CALL)
            encodings.append(
                ids := pa.concat_arrays(
                    [
                        pa.array(
                            encode(texts[i : i + _LOTS_PER_CALL]), pa.list_(pa.int32())
                        )
                        for i in batch_starts
                    ]
                )
            )
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, vocabulary.take(ids.values)),
                _NOTHING,
            )
            is_lossless &= pc.equal(decoded, chunks).to_numpy(zero_copy_only=False)

        ids = [
            encoding.filter(is_lossless).flatten().to_numpy() for encoding in encodings
        ]
        token_offsets = [
            lengths_to_offsets(pc.binary_length(vocabulary).to_numpy()[token_ids])
            for token_ids, vocabulary in zip(ids, self.token_bytes)
        ]
        is_shared_boundary = np.bincount(np.concatenate(token_offsets)) == 2
        offsets_a, offsets_b = (
            np.flatnonzero(is_shared_boundary[offsets]) for offsets in token_offsets
        )
        group_offsets = offsets_a + offsets_b
        codes = np.empty(sum(map(len, ids)), np.int32)
        starts_b = offsets_a[1:] + offsets_b[:-1]
        (
            codes[concat_ranges(group_offsets[:-1], np.diff(offsets_a))],
            codes[concat_ranges(starts_b, np.diff(offsets_b))],
        ) = (ids[0] * MARKS, ids[1] * MARKS)
        codes[starts_b - 1] += LAST_OF_A
        codes[group_offsets[1:] - 1] += LAST_OF_B
        return is_lossless, codes, group_offsets, np.flatnonzero(is_shared_boundary)

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._byte_level.encode_batch_fast(
                [" " + text for text in texts], add_special_tokens=False
            )
        ]

    @cached_property
    def _stop_at_words(self) -> bool:
        return not any(
            _word_boundary_mask(concat_texts(vocabulary)[0]).any()
            for vocabulary in self.token_bytes
        )

    @cached_property
    def _byte_level(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.byte_level_file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_file)


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Mark offsets where a space follows a byte that cannot end a whitespace character. The mask includes the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ~byte_mask(data, SPACE_ENDINGS)[:-1] & byte_mask(data, b" ")[1:]
    return mask


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
