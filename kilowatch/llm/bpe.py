"""Byte-level BPE encoding and decoding for DataFrames, using the ranks in a ``.tiktoken`` file.

Rows are encoded within their partitions, without a shuffle. The vocabulary is broadcast, and each
Python worker caches the transitions it builds for reuse by later tasks.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import workers
from kilowatch.llm.arrays import lengths_to_offsets
from kilowatch.llm.documents import text_bytes
from kilowatch.llm.transducers import (
    BoundedCache,
    MergeTransducer,
    StreamingDecoder,
    parse_ranks,
)
from kilowatch.llm.vocabularies import read_vocabulary
from kilowatch.llm.words import SPACE_ENDINGS, WHITESPACE, byte_mask, concat_texts

# Pre-tokenisation pattern published with the GPT-2 vocabulary. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added in Unicode 17 and 18. tiktoken uses Unicode 16 and classifies them as neither.
_NEWER_UNICODE_RANGES = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = regex.compile(
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)
_NONCHARACTER = "\uffff"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
_CACHED_SEGMENTS = 300_000
_CACHED_BYTES = 4_000_000
# Pairs of byte sets between which the split pattern always produces a boundary.
_BOUNDARIES = (
    (bytes(range(256)).translate(None, SPACE_ENDINGS), WHITESPACE),
    (string.ascii_letters.encode(), (string.punctuation + string.digits).encode()),
)


@dataclass
class Tokenizer:
    """A byte-level BPE tokenizer defined by the contents of a rank file and its split pattern."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a rank file from any Spark-readable path, by default from ``$TOKENIZER_DIR``."""
        parse_ranks(content := read_vocabulary(spark, path, MULTILINGUAL_RANKS))
        return cls(content, pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct segment only once."""
        segments, text_offsets = _split_segments(
            texts, at_boundaries=self.pattern == SPLIT_PATTERN
        )
        dict_encoded = segments.dictionary_encode()
        packed = self._encoder(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_by_segment = workers.lists(
            np.frombuffer(b"".join(packed), np.int32),
            lengths_to_offsets(np.fromiter(map(len, packed), np.int64) // 4),
        )
        encoded = ids_by_segment.take(dict_encoded.indices)
        return workers.lists(encoded.values, encoded.offsets.to_numpy()[text_offsets])

    def decode(self, ids: Sequence[int | None]) -> str:
        return self._decoder.decode(ids)

    def __reduce__(self):
        return Tokenizer, (self.rank_file, self.pattern)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return parse_ranks(self.rank_file)

    @cached_property
    def _encoder(self) -> "_SegmentEncoder":
        return _SegmentEncoder(MergeTransducer(self._ranks), self.pattern)

    @cached_property
    def _decoder(self) -> StreamingDecoder:
        return StreamingDecoder(self._ranks)


def _split_segments(
    texts: pa.Array, at_boundaries: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can span. Return the segments and each text's first segment index.

    With `SPLIT_PATTERN`, a piece always ends where whitespace begins and where a run of letters ends.
    """
    data, offsets = concat_texts(texts, ending=b"")
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_boundaries:
        for before, after in _BOUNDARIES:
            is_boundary[1:-1] |= (
                byte_mask(data, before)[:-1] & byte_mask(data, after)[1:]
            )
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(segment_offsets) - 1,
        [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)],
    )
    return segments, np.searchsorted(segment_offsets, offsets)


class _SegmentEncoder:
    """Runs the transducer over each piece of a segment and caches recently encoded segments."""

    def __init__(self, transducer: MergeTransducer, pattern: str) -> None:
        self._transducer = transducer
        self._pattern = regex.compile(pattern)
        self._known = BoundedCache(self._encode, _CACHED_SEGMENTS)
        self._bytes = 0

    def __call__(self, segments: list[bytes]) -> list[bytes]:
        if self._bytes > _CACHED_BYTES:
            self._known.clear()
            self._bytes = 0
        return list(map(self._known.__getitem__, segments))

    def _encode(self, segment: bytes) -> bytes:
        self._bytes += len(segment)
        return b"".join(
            [
                self._transducer.encode(piece.encode())
                for piece in self._split(segment.decode(errors="replace"))
            ]
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(
                _NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text)
            )
        ]


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column, without special tokens. Null or empty text yields an empty array.

    Invalid UTF-8 is replaced with U+FFFD. With ``round_trip``, the same task also decodes the ids
    into a ``decoded`` column, which is cheaper than calling `decode_tokens` on the result.
    """
    schema = "token_ids array<int>" + ", decoded string" * round_trip
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return workers.with_computed_columns(
        docs,
        {"text": text_bytes(text_col)},
        partial(_encode, shared, round_trip),
        schema,
    )


def decode_tokens(
    rows: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, empty for a null array. Null or unknown ids and invalid UTF-8 decode to U+FFFD."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)
    return workers.with_computed_columns(
        rows, {"ids": quoted_col(ids_col)}, partial(_decode, shared), "decoded string"
    )


def _encode(
    shared: Broadcast, round_trip: bool, rows: pa.RecordBatch
) -> workers.Columns:
    ids = shared.value.encode(rows["text"])
    values = memoryview(ids.values.to_numpy())
    offsets = ids.offsets.to_pylist()
    return {
        "token_ids": ids,
        "decoded": round_trip
        and [
            shared.value.decode(values[start:end])
            for start, end in zip(offsets, offsets[1:])
        ],
    }


def _decode(shared: Broadcast, rows: pa.RecordBatch) -> workers.Columns:
    return {"decoded": [shared.value.decode(ids.as_py() or []) for ids in rows["ids"]]}
