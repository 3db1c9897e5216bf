"""Word counts and topic labels for data mixing on corpora that lack this metadata.

Topics are spherical k-means clusters (Dhillon and Modha, 2001) of TF-IDF vectors of hashed words. The
texts are scanned once to build compact term lists, and all later passes read only those lists. Vectors
are mean-centred per language first, since documents would otherwise cluster by language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import workers
from kilowatch.llm.arrays import lengths_to_offsets, find_runs, segment_sums
from kilowatch.llm.documents import text_bytes, unwrap, wrap
from kilowatch.llm.words import WHITESPACE, concat_texts, split_words
from kilowatch.workspace import stage

_SEPARATORS = WHITESPACE + b""".,;:!?"'()"""
# Hash bucket counts for words (terms) and languages (groups). These bound the model size.
_TERMS, _GROUPS = 2**13, 2**8
_TERM_DTYPE = np.dtype([("term", "<u2"), ("weight", "<f2")])
_SEEDINGS, _SEEDING_STEPS = 4, 8


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means settings. Centroids are initialized from ``seed_documents`` samples, then refined in ``steps`` full passes."""

    topics: int = 8
    steps: int = 2
    seed_documents: int = 1000
    seed: int = 0


@dataclass(frozen=True)
class _TopicModel:
    """Topic model parameters. ``means[places[g]]`` is the mean vector of language group ``g``."""

    idf: np.ndarray
    places: np.ndarray | None = None
    means: np.ndarray | None = None
    centres: np.ndarray | None = None


class _SparseVectors:
    """Sparse, L2-normalized TF-IDF vectors for a slice of documents."""

    def __init__(self, rows: pa.RecordBatch, idf: np.ndarray) -> None:
        data, offsets = concat_texts(rows["text"], ending=b"")
        entries = np.frombuffer(data, _TERM_DTYPE)
        self.offsets = offsets // _TERM_DTYPE.itemsize
        self.groups, self.sizes, self.terms = (
            workers.column(rows, "group"),
            np.diff(self.offsets),
            entries["term"].astype(np.intp),
        )
        weights = entries["weight"] * idf[self.terms]
        self.weights = weights / np.repeat(
            np.sqrt(segment_sums(weights**2, self.offsets)), self.sizes
        )

    def topics(self, model: _TopicModel) -> np.ndarray:
        similarities = np.array(
            [
                segment_sums(centroid[self.terms] * self.weights, self.offsets)
                for centroid in model.centres
            ]
        )
        return (
            (
                similarities
                - (model.centres @ model.means.T)[:, model.places[self.groups]]
            )
            .round(9)
            .argmax(axis=0)
        )


def with_tokens_and_topic(
    docs: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
    text_col: str = "text",
    lang_col: str | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the word count after splitting on whitespace and punctuation, and a zero-based ``topic``.

    Texts with no words get a null topic, and ties resolve to the lowest topic id. Null is treated as a separate
    language, and duplicate rows are each counted. The rows are staged once. If the text is not needed in the
    output, call `with_term_features` and drop the text column before calling `with_topic`.
    """
    return with_topic(with_term_features(docs, text_col), config, lang_col)


def with_term_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the ``terms`` column required by `with_topic`."""
    return workers.with_computed_columns(
        docs,
        {"text": text_bytes(text_col)},
        _compute_term_features,
        "n_tokens long, terms binary",
    )


def with_topic(
    features_df: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
    lang_col: str | None = None,
) -> DataFrame:
    """Fit the topic model and replace each row's ``terms`` with its assigned ``topic``."""
    lang_group = (
        F.pmod(F.xxhash64(quoted_col(lang_col)), F.lit(_GROUPS))
        if lang_col
        else F.lit(0)
    )
    staged_df = stage(
        wrap(
            features_df, F.col("terms").alias("text"), lang_group.alias("group")
        ).withColumn("row", F.col("row").dropFields("terms"))
    )
    model = _fit_model(
        staged_df.select("text", "group").filter(F.length("text") > 0), config
    )
    inputs = {name: F.col(name) for name in ("text", "group")}
    return unwrap(
        workers.with_computed_columns(
            staged_df, inputs, partial(_assign_topics, model), "topic int"
        ),
        {"topic": F.col("topic")},
    )


def _compute_term_features(rows: pa.RecordBatch) -> workers.Columns:
    words = split_words(rows["text"], _SEPARATORS, lower=True)
    doc_term_keys = np.sort(
        words.owners.astype(np.int64) * _TERMS
        + (words.hashes % np.uint64(_TERMS)).view(np.int64)
    )
    starts, ends = find_runs(doc_term_keys)
    entries = np.empty(len(starts), _TERM_DTYPE)
    entries["term"], entries["weight"] = doc_term_keys[starts] % _TERMS, 1 + np.log(
        ends - starts
    )
    offsets = (
        lengths_to_offsets(
            np.bincount(doc_term_keys[starts] // _TERMS, minlength=len(rows))
        )
        * _TERM_DTYPE.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
    return {
        "n_tokens": words.counts,
        "terms": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers),
    }


def _fit_model(terms_df: DataFrame, config: ClusteringConfig) -> _TopicModel:
    doc_frequencies, doc_counts = _sum_vectors_by_class(
        terms_df, _TopicModel(np.ones(_TERMS)), 1
    )
    group_sizes = doc_counts.sum(axis=0)
    model = _TopicModel(
        np.log((1 + group_sizes.sum()) / (1 + doc_frequencies[0])) + 1,
        np.maximum(np.cumsum(group_sizes > 0) - 1, 0),
    )
    model = replace(
        model,
        means=_sum_vectors_by_class(terms_df, model, model.places[-1] + 1)[0]
        / np.maximum(np.bincount(model.places, group_sizes), 1)[:, None],
    )

    sample = (
        terms_df.orderBy(F.xxhash64(F.lit(config.seed), "text"), "group")
        .limit(config.seed_documents)
        .toArrow()
    )
    sample = _SparseVectors(
        pa.record_batch(
            [column.combine_chunks() for column in sample], schema=sample.schema
        ),
        model.idf,
    )
    model = replace(model, centres=_init_centroids(sample, model, config))
    for _ in range(config.steps):
        sums, doc_counts = _sum_vectors_by_class(terms_df, model, config.topics)
        model = replace(
            model, centres=_l2_normalize(sums - doc_counts @ model.means[model.places])
        )
    return model


def _sum_vectors_by_class(
    terms_df: DataFrame, model: _TopicModel, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each class's vector sum and its document count per language group.

    Classes are topics, or language groups if the model has no centroids yet. If it has no group mapping
    either, there is a single class whose sum is the document frequency of each term.
    """
    partial_sums_df = workers.map_batches(
        terms_df, partial(_partial_sums, model, classes), "cell int, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros((classes, _TERMS + _GROUPS))
    sums.flat[workers.column(totals, "cell")] = workers.column(totals, "value")
    return sums[:, :_TERMS], sums[:, _TERMS:]


def _partial_sums(
    model: _TopicModel, classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[workers.Columns]:
    sums = np.zeros(classes * (_TERMS + _GROUPS))
    for batch in workers.slice_batches(batches):
        vectors = _SparseVectors(batch, model.idf)
        if model.places is None:
            class_ids = np.zeros(len(batch), np.intp)
            weights = None
        else:
            class_ids = (
                model.places[vectors.groups]
                if model.centres is None
                else vectors.topics(model)
            )
            weights = vectors.weights
        class_offsets = class_ids * (_TERMS + _GROUPS)
        sums += np.bincount(
            np.repeat(class_offsets, vectors.sizes) + vectors.terms, weights, len(sums)
        )
        np.add.at(sums, class_offsets + _TERMS + vectors.groups, 1)
    yield {"cell": np.flatnonzero(sums), "value": sums[sums != 0]}


def _init_centroids(
    vectors: _SparseVectors, model: _TopicModel, config: ClusteringConfig
) -> np.ndarray:
    """Return the centroids of the best of several k-means++ and k-means runs on the sample's pairwise similarity matrix."""
    num_docs = len(vectors.sizes)
    rng = np.random.default_rng(config.seed)
    if not num_docs:
        return np.zeros((config.topics, _TERMS))
    points = -model.means.astype(np.float32)[model.places[vectors.groups]]
    points[
        np.repeat(np.arange(num_docs), vectors.sizes), vectors.terms
    ] += vectors.weights
    similarities = (points @ points.T).astype(np.float64)
    squared_distances = np.maximum(
        np.diag(similarities) + np.diag(similarities)[:, None] - 2 * similarities, 1e-12
    )

    def run_kmeans() -> tuple[float, np.ndarray]:
        centroid_indices = [rng.integers(num_docs)]
        while len(centroid_indices) < config.topics:
            min_distances = squared_distances[centroid_indices].min(axis=0)
            candidates = rng.choice(
                num_docs, config.topics, p=min_distances / min_distances.sum()
            )
            centroid_indices.append(
                candidates[
                    np.minimum(squared_distances[candidates], min_distances)
                    .sum(axis=1)
                    .argmin()
                ]
            )
        scores = similarities[centroid_indices]
        for _ in range(_SEEDING_STEPS):
            membership = scores.argmax(axis=0) == np.arange(config.topics)[:, None]
            scores = membership @ similarities
            scores /= np.sqrt(
                np.maximum((scores * membership).sum(axis=1, keepdims=True), 1e-12)
            )
        return scores.max(axis=0).sum(), membership

    return _l2_normalize(
        max((run_kmeans() for _ in range(_SEEDINGS)), key=lambda result: result[0])[1]
        @ points
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _assign_topics(model: _TopicModel, rows: pa.RecordBatch) -> workers.Columns:
    vectors = _SparseVectors(rows, model.idf)
    return {"topic": pa.array(vectors.topics(model), mask=vectors.sizes == 0)}
