"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains enough of the template's tokens (word bigrams). The block
size depends on the template's length. Blocks overlap by more than that length, so a notice is fully
contained in one block regardless of line wrapping. Tokens are ordered by corpus frequency, rarest
first, and the prefix, length and positional filters of Xiao et al. (WWW 2008) prune only pairs that
cannot match. The templates are shipped to every task, so the documents are never shuffled.

A few bigrams can co-occur by chance, so short templates require an exact phrase match.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm import workers
from kilowatch.llm.arrays import (
    change_mask,
    distinct,
    find,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
)
from kilowatch.llm.documents import text_bytes
from kilowatch.llm.license_notices import PHRASES, PROPRIETARY_LABEL, TEMPLATES
from kilowatch.llm.words import Words, ngram_hashes, split_words

MAX_TEMPLATE_WORDS = 1_000_000
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
SHORT_TEMPLATE_WORDS = 10
_WORDS_PER_TOKEN = 2
_SCHEMA = (
    "n_words long, phrases array<struct<label string, word long>>,"
    " notices array<struct<label string, template int, word long, containment double>>, labels array<string>"
)


@dataclass(frozen=True)
class _TemplateIndex:
    """Token index of the licence templates.

    Template ``t`` has the sorted token ranks ``tokens[offsets[t]:offsets[t + 1]]`` and a minimum overlap of
    ``needed[t]``. Its blocks start every ``strides[t]`` words. Short templates have a stride of 0, and their
    word hashes are stored in ``short``.
    """

    labels: list[str]
    vocabulary: np.ndarray
    ranks: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray
    strides: np.ndarray
    short: dict[int, np.ndarray]

    def resemble(self, left_id: int, right_id: int) -> bool:
        """Return whether the shared tokens make up more than half of each template."""
        left_tokens, right_tokens = (
            self.tokens[self.offsets[i] : self.offsets[i + 1]]
            for i in (left_id, right_id)
        )
        return 2 * len(np.intersect1d(left_tokens, right_tokens)) > max(
            len(left_tokens), len(right_tokens)
        )


def scan_licenses(
    docs: DataFrame,
    threshold: float = 0.8,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and the arrays ``phrases``, ``notices`` and ``labels``, which are empty for empty or null text.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased, and
    are indexed from 0. ``phrases`` holds the ``label`` and starting ``word`` of each exact phrase
    match. ``notices`` holds every block that contains at least ``threshold`` of a template: the
    ``label``, the ``template`` index, the block's starting ``word`` and the ``containment``. A notice
    may be reported for two overlapping blocks. For a template of at most `SHORT_TEMPLATE_WORDS` words,
    the block is just the matched words. Templates are matched independently of each other.

    ``labels`` holds the sorted, distinct labels from both arrays. It omits a notice if a similar template
    matches the same location better, and omits the proprietary label if any other licence is found.
    Each row is evaluated independently.
    """
    words = _split(pa.array([text for _, text in templates], pa.string()))
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if (words.counts < _WORDS_PER_TOKEN).any() or len(
        words.starts
    ) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Each template needs two words, and all together may have {MAX_TEMPLATE_WORDS}"
        )
    token_starts = words.windows(_WORDS_PER_TOKEN)
    vocabulary, token_ids = distinct(
        ngram_hashes(words.hashes, _WORDS_PER_TOKEN)[token_starts]
    )
    ranks = _rank_by_frequency(
        docs.select(text_bytes(text_col).alias("text")), vocabulary
    )
    template_ids, tokens = _build_token_sets(
        words.owners[token_starts], ranks[token_ids]
    )
    sizes = np.bincount(template_ids, minlength=len(templates))
    min_overlap = np.ceil(threshold * sizes - 1e-9).astype(np.int64).clip(1)
    strides = np.array(
        [block_stride(count) for count in words.counts.tolist()], np.int64
    )
    short_templates = {
        i: words.hashes[words.offsets[i] : words.offsets[i + 1]]
        for i in np.flatnonzero(strides == 0).tolist()
    }
    index = _TemplateIndex(
        [label for label, _ in templates],
        vocabulary,
        ranks,
        tokens,
        lengths_to_offsets(sizes),
        min_overlap,
        strides,
        short_templates,
    )
    hashed_phrases = [
        (_split(pa.array([phrase])).hashes, label) for phrase, label in phrases.items()
    ]
    return workers.with_computed_columns(
        docs,
        {"text": text_bytes(text_col)},
        partial(_scan, index, hashed_phrases),
        _SCHEMA,
    )


def block_stride(template_words: int) -> int:
    """Return the smallest power of two that fits the template's word count plus 25%, or 0 for a short template."""
    return (
        0
        if template_words <= SHORT_TEMPLATE_WORDS
        else 1 << (template_words + template_words // 4 - 1).bit_length()
    )


def _split(texts: pa.Array) -> Words:
    return split_words(texts, _SEPARATORS, lower=True)


def _find_template_tokens(
    vocabulary: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and vocabulary indices of template tokens in the texts. Other tokens cannot add to an overlap."""
    token_starts = words.windows(_WORDS_PER_TOKEN)
    found, token_ids = find(
        vocabulary, ngram_hashes(words.hashes, _WORDS_PER_TOKEN)[token_starts]
    )
    return token_starts[found], token_ids


def _rank_by_frequency(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    counts = workers.map_slices(
        texts, partial(_count_tokens, vocabulary), "token long, times long"
    )
    totals = counts.groupBy("token").agg(F.sum("times").alias("times")).toArrow()
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[workers.column(totals, "token")] = workers.column(totals, "times")
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _count_tokens(vocabulary: np.ndarray, rows: pa.RecordBatch) -> workers.Columns:
    return dict(
        zip(
            ("token", "times"),
            np.unique(
                _find_template_tokens(vocabulary, _split(rows["text"]))[1],
                return_counts=True,
            ),
        )
    )


def _build_token_sets(
    set_ids: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (set ID, token) pairs and return them sorted by set ID, then token."""
    pairs = np.sort(set_ids.astype(np.int64) << 32 | tokens)
    pairs = pairs[change_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _scan(
    index: _TemplateIndex, phrases: list[tuple[np.ndarray, str]], rows: pa.RecordBatch
) -> workers.Columns:
    words = _split(rows["text"])
    phrase_matches = [[] for _ in range(len(rows))]
    notices = [[] for _ in range(len(rows))]
    for start, label in sorted(
        (start, label)
        for phrase, label in phrases
        for start in _find_phrase_starts(words, phrase)
    ):
        phrase_matches[words.owners[start]].append(
            (label, int(start - words.offsets[words.owners[start]]))
        )

    matches = [
        (start, template_id, 1.0)
        for template_id, hashes in index.short.items()
        for start in _find_phrase_starts(words, hashes)
    ]
    token_starts, token_ids = _find_template_tokens(index.vocabulary, words)
    text_starts = words.offsets[words.owners[token_starts]]
    text_ends = words.offsets[words.owners[token_starts] + 1]
    for stride in set(index.strides.tolist()) - {0}:
        # A block is identified by its first word's offset and spans two strides, so a token falls in up to two blocks.
        block_starts = token_starts - (token_starts - text_starts) % stride
        in_current = (block_starts == text_starts) | (block_starts + stride < text_ends)
        in_previous = block_starts > text_starts
        blocks = np.concatenate(
            [block_starts[in_current], block_starts[in_previous] - stride]
        )
        tokens = index.ranks[
            np.concatenate([token_ids[in_current], token_ids[in_previous]])
        ]
        matches += zip(
            *(
                column.tolist()
                for column in _containment_join(
                    index, stride, *_build_token_sets(blocks, tokens)
                )
            )
        )
    for block, template_id, containment in sorted(matches):
        text_id = words.owners[block]
        notices[text_id].append(
            (
                index.labels[template_id],
                template_id,
                int(block - words.offsets[text_id]),
                containment,
            )
        )
    return {
        "n_words": words.counts,
        "phrases": phrase_matches,
        "notices": notices,
        "labels": list(map(partial(_resolve_labels, index), phrase_matches, notices)),
    }


def _resolve_labels(
    index: _TemplateIndex, phrases: list[tuple], notices: list[tuple]
) -> list[str]:
    labels = {label for label, _ in phrases}
    starts = [start for _, _, start, _ in notices]
    for label, template_id, start, containment in notices:
        block_size = 2 * index.strides[template_id]
        nearby_notices = notices[
            bisect_left(starts, start - block_size) : bisect_left(
                starts, start + block_size
            )
        ]
        better_matches = (
            other_id
            for other_label, other_id, _, score in nearby_notices
            if score > containment and other_label != label
        )
        if label not in labels and not any(
            index.resemble(template_id, other_id) for other_id in better_matches
        ):
            labels.add(label)
    return sorted(labels - {PROPRIETARY_LABEL} or labels)


def _find_phrase_starts(words: Words, phrase_hashes: np.ndarray) -> list[int]:
    starts = (
        np.flatnonzero(words.hashes == phrase_hashes[0])
        if len(phrase_hashes)
        else np.zeros(0, np.int64)
    )
    starts = starts[
        starts + len(phrase_hashes) <= words.offsets[words.owners[starts] + 1]
    ]
    for offset, word_hash in enumerate(phrase_hashes[1:], 1):
        starts = starts[words.hashes[starts + offset] == word_hash]
    return starts.tolist()


def _containment_join(
    index: _TemplateIndex, stride: int, blocks: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block, template and containment of every match, given the sorted token sets of one stride's blocks."""
    starts, ends = find_runs(blocks)
    block_size = np.repeat(ends - starts, ends - starts)
    block_end = np.repeat(ends, ends - starts)
    sizes = np.diff(index.offsets)

    # Prefix filter: a block with none of a template's rarest tokens cannot reach the minimum overlap.
    prefix_sizes = (sizes - index.needed + 1) * (index.strides == stride)
    postings = concat_ranges(index.offsets[:-1], prefix_sizes)
    sort_order = np.argsort(index.tokens[postings], kind="stable")
    postings, posting_templates = (
        postings[sort_order],
        np.repeat(np.arange(len(sizes)), prefix_sizes)[sort_order],
    )
    low, high = (
        np.searchsorted(index.tokens[postings], tokens, side)
        for side in ("left", "right")
    )
    probes = np.repeat(np.arange(len(tokens)), high - low)
    hits = concat_ranges(low, high - low)

    # Length filter: prune blocks with fewer tokens than the minimum overlap.
    length_mask = block_size[probes] >= index.needed[posting_templates[hits]]
    probes = probes[length_mask]
    hits = hits[length_mask]

    # Positional filter: both sides must have enough tokens remaining, starting at the first shared token.
    _, first_shared = np.unique(
        blocks[probes] << 32 | posting_templates[hits], return_index=True
    )
    probes, postings, templates = (
        probes[first_shared],
        postings[hits[first_shared]],
        posting_templates[hits[first_shared]],
    )
    position_mask = (
        np.minimum(block_end[probes] - probes, index.offsets[templates + 1] - postings)
        >= index.needed[templates]
    )
    candidates = blocks[probes[position_mask]]
    templates = templates[position_mask]

    lookup_keys = (
        np.repeat(candidates, sizes[templates]) << 32
        | index.tokens[concat_ranges(index.offsets[templates], sizes[templates])]
    )
    overlap = segment_sums(
        find(blocks << 32 | tokens, lookup_keys)[0],
        lengths_to_offsets(sizes[templates]),
    )
    matched = overlap >= index.needed[templates]
    return (
        candidates[matched],
        templates[matched],
        (overlap / sizes[templates])[matched],
    )
