"""Compare the vectorised word tokenizer and its array helpers with plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from kilowatch.llm import arrays, workers
from kilowatch.llm.words import ngram_hashes, split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none()
    | st.text("ab \n\té\x00", max_size=50)
    | st.text("a", min_size=7, max_size=40),
    max_size=6,
)
HASHES = st.lists(
    st.integers(0, 7) | st.integers(2**64 - 4, 2**64 - 1), max_size=40
).map(lambda values: np.array(values, np.uint64))


def factorize(values) -> list[int]:
    codes = {}
    return [codes.setdefault(value, len(codes)) for value in values]


@given(TEXTS, st.integers(1, 7))
def test_word_and_ngram_hashes_match_iff_values_match(texts, ngram_size):
    words = split_words(pa.array(["ignored", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    flat_words = [word for tokens in expected for word in tokens]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == flat_words
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert (
        factorize(words.hashes) == factorize(words.exact_ids()) == factorize(flat_words)
    )
    ngrams = [
        tuple(tokens[i : i + ngram_size])
        for tokens in expected
        for i in range(len(tokens) - ngram_size + 1)
    ]
    assert factorize(
        ngram_hashes(words.hashes, ngram_size)[words.windows(ngram_size)]
    ) == factorize(ngrams)


@given(HASHES)
def test_argsort_and_distinct_handle_hashes_differing_only_in_low_bits(hashes):
    assert (
        arrays.stable_argsort(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )
    keys, inverse_indices = arrays.distinct(hashes)
    assert (
        keys.tolist() == sorted(set(hashes.tolist()))
        and keys[inverse_indices].tolist() == hashes.tolist()
    )


@given(HASHES)
def test_integer_packing_round_trips(values):
    assert (
        workers.unpack_integers(workers.pack_integers(values)).tolist()
        == values.tolist()
    )


def test_slice_batches_bounds_size_without_splitting_rows():
    sizes = [10, 5000, 0, 300, 300, 300, 300, 10]
    batch = pa.record_batch({"text": [b"x" * size for size in sizes]})
    sizes_by_slice = [
        [len(text) for text in batch_slice["text"].to_pylist()]
        for batch_slice in workers.slice_batches([batch, batch[:0]], 700)
    ]
    assert sum(sizes_by_slice, []) == sizes and all(
        sum(row_sizes[:-1]) < 700 for row_sizes in sizes_by_slice
    )
