"""Near-duplicate vector detection using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. After
rotating them and splitting the coordinates into blocks, such a pair is within at least one block's
proportional share of that bound. A range join per block therefore finds every pair, and candidates are
then verified by cosine similarity. The rotation spreads the variance evenly across the blocks.

The range join builds a grid over a block's leading coordinates. Each vector is assigned a home cell and
replicated to neighbouring cells within the radius, and dense cells are split into tiles. A pair is verified
only in the first block that matches it, so links are counted without materialising every pair.

Vectors are quantized to two bytes per coordinate for the shuffle. That resolves every candidate whose distance
differs from the threshold by more than the quantization error. The few others are verified at full precision.
"""

import math
from dataclasses import dataclass
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import workers
from kilowatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from kilowatch.llm.clusters import (
    SpanningForest,
    assign_tiles,
    with_component,
    with_min_rank,
)
from kilowatch.llm.documents import unwrap, wrap
from kilowatch.llm.scratch import Scratch
from kilowatch.llm.words import concat_texts
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize

# Rotated coordinates are integer multiples of 1 / _QUANTIZATION_SCALE, so every tile computes the same block distances.
_QUANTIZATION_SCALE = 2**15 - 1
_VALUES_PER_BATCH = 2**19


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Only ``threshold`` affects the result; the rest control how work is partitioned."""

    threshold: float = 0.93
    block_dims: int = 8
    grid_dims: int = 1
    tile_rows: int = 4096
    seed: int = 0

    def blocks(self, dims: int) -> list[tuple[slice, float]]:
        """Return each block's coordinate slice and search radius, padded for quantization error."""
        spans = [
            (start, min(self.block_dims, dims - start))
            for start in range(0, dims, self.block_dims)
        ]
        max_squared_distance = max(2 - 2 * self.threshold, 0)
        return [
            (
                slice(start, start + size),
                _QUANTIZATION_SCALE * math.sqrt(max_squared_distance * size / dims)
                + size
                + 1,
            )
            for start, size in spans
        ]


def cluster_embeddings(
    vectors: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Cluster vectors by linking same-label pairs whose double-precision cosine similarity meets the threshold.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum id in the
    connected component; and ``kept``, whether that is the row's own id. Without ``label_col`` all rows are compared.
    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Repeated rows link to each
    other like any other duplicates. ``component_id`` is null only if every id in the component is null.
    """
    label = quoted_col(label_col).cast("string") if label_col else F.lit("")
    vector = quoted_col(vector_col).cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), label, vector)) for salt in (1, 2))
    )
    wrapped_df = wrap(
        vectors,
        quoted_col(id_col).alias("id"),
        label.alias("label"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("node"),
    )

    with Scratch(vectors.sparkSession, "embeddings") as scratch:
        first_values = [F.first(name).alias(name) for name in ("label", "vector")]
        deduplicated_df = (
            wrapped_df.filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *first_values)
        )
        rotate = partial(_rotate, settings.seed)
        nodes = scratch.stage(
            workers.with_computed_columns(
                deduplicated_df, {"vector": F.col("vector")}, rotate, "rotated binary"
            )
        )
        matches = _verify_borderline_pairs(
            scratch.stage(_range_join(nodes, settings, scratch)),
            nodes,
            settings.threshold,
            scratch,
        )
        degrees = matches.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        members = with_component(
            nodes.select("node", "id", "copies").join(degrees, "node", "left"),
            matches.dropna().select("a", "b"),
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        node_clusters = materialize(
            with_min_rank(members, F.col("id")).select(
                "node", n_links.alias("n_links"), "least"
            )
        )

    joined_df = lookup(
        wrapped_df.select("row", "id", F.coalesce("node", F.lit("")).alias("node")),
        node_clusters,
        "node",
        "left",
    )
    component_id = F.coalesce("least", "id")
    is_representative = component_id.eqNullSafe(F.col("id"))
    return unwrap(
        joined_df,
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": is_representative,
        },
    )


def _range_join(
    nodes: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Return spanning forest edges (``a``, ``b``) and partial link counts per node (``a``, ``links``).

    A pair with null ``links`` is too close to the threshold to resolve from quantized vectors.
    """
    schema = "node string, label string, dims int, block int, cell long, home boolean"
    cell_assignments = workers.map_slices(
        nodes.select("node", "label", "rotated"),
        partial(_assign_grid_cells, settings),
        schema,
    )
    group_key = F.concat_ws("/", "dims", "block", "cell", "label").alias("group")
    members = scratch.stage(cell_assignments.select(group_key, "node", "block", "home"))
    join_sides = members.withColumns(
        {"left": F.col("home"), "right": F.lit(True), "cost": F.lit(1)}
    )
    tiled_df = assign_tiles(
        join_sides, nodes.select("node", "copies", "rotated"), settings.tile_rows
    )
    return workers.map_groups(
        tiled_df,
        ["group", "tile"],
        partial(_join_tile, settings),
        "a string, b string, links long",
    )


def _verify_borderline_pairs(
    matches: DataFrame, nodes: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return the range join results with borderline pairs resolved using full-precision vectors."""
    pairs = matches.filter(F.col("links").isNull()).select("a", "b")
    if pairs.isEmpty():
        return matches
    for side in "ab":
        pairs = lookup(
            pairs,
            nodes.select("node", "vector", "copies").toDF(
                side, f"vector_{side}", f"copies_{side}"
            ),
            side,
        )
    cosines = workers.with_computed_columns(
        pairs,
        {side: F.col(f"vector_{side}") for side in "ab"},
        _compute_cosines,
        "cosine double",
    )
    verified_links = cosines.filter(F.col("cosine") >= threshold).selectExpr(
        "stack(2, a, b, copies_b, b, NULL, copies_a) AS (a, b, links)"
    )
    return matches.filter(F.col("links").isNotNull()).union(
        scratch.stage(verified_links)
    )


def _compute_cosines(pairs: pa.RecordBatch) -> workers.Columns:
    cosines = np.empty(len(pairs))
    for (row_indices, left), (_, right) in zip(
        *(
            _matrices_by_dimension(*workers.flatten_list_column(pairs, side))
            for side in "ab"
        )
    ):
        cosines[row_indices] = np.einsum(
            "ij,ij->i", _l2_normalize(left), _l2_normalize(right)
        )
    return {"cosine": cosines}


def _matrices_by_dimension(values: np.ndarray, lengths: np.ndarray):
    """Group vectors by dimension and yield each group's row indices and matrix."""
    offsets = lengths_to_offsets(lengths)
    for dims in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == dims)
        yield row_indices, values[
            concat_ranges(offsets[row_indices], lengths[row_indices])
        ].reshape(-1, dims)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@cache
def _random_rotation_matrix(dims: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def _rotate(seed: int, rows: pa.RecordBatch) -> workers.Columns:
    values, lengths = workers.flatten_list_column(rows, "vector")
    offsets = lengths_to_offsets(lengths)
    rotated = np.empty(len(values), "<i2")
    for row_indices, matrix in _matrices_by_dimension(values, lengths):
        dims = matrix.shape[1]
        rotated[offsets[row_indices, None] + np.arange(dims)] = np.rint(
            _l2_normalize(matrix)
            @ _random_rotation_matrix(dims, seed)
            * _QUANTIZATION_SCALE
        )
    return {
        "rotated": [
            rotated[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
    }


def _assign_grid_cells(settings: JoinSettings, rows: pa.RecordBatch) -> workers.Columns:
    """Assign each vector, per block, to its home cell and to cells within the radius that have a higher hash.

    Cells are four radii wide, so along each axis only the nearer neighbour can be within the radius.
    """
    assignments, (data, offsets) = [], concat_texts(rows["rotated"], ending=b"")
    for row_indices, matrix in _matrices_by_dimension(
        np.frombuffer(data, "<i2").astype(np.float64), np.diff(offsets) // 2
    ):
        for block, (coordinates, radius) in enumerate(settings.blocks(matrix.shape[1])):
            width = 4 * radius
            cells, cell_offsets = np.divmod(
                matrix[:, coordinates][:, : settings.grid_dims], width
            )
            directions = np.where(cell_offsets < width / 2, -1, 1)
            boundary_distances = np.minimum(cell_offsets, width - cell_offsets)
            home = _hash_cells(cells)
            for axis_mask in map(np.array, product((0, 1), repeat=cells.shape[1])):
                target = _hash_cells(cells + directions * axis_mask)
                is_home = not axis_mask.any()
                is_assigned = is_home | (
                    boundary_distances**2 @ axis_mask <= radius**2
                ) & (target > home)
                assignments.append(
                    np.broadcast_arrays(
                        row_indices[is_assigned],
                        matrix.shape[1],
                        block,
                        target[is_assigned],
                        is_home,
                    )
                )
    row_indices, dims, block, cell, home = map(np.concatenate, zip(*assignments))
    return {name: rows[name].take(row_indices) for name in ("node", "label")} | {
        "dims": dims,
        "block": block,
        "cell": cell,
        "home": home,
    }


def _hash_cells(cells: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(cells), np.uint64)
    for axis in cells.astype(np.int64).view(np.uint64).T:
        hashes = mix64(hashes * GOLDEN_GAMMA + axis)
    return hashes.view(np.int64)


def _join_tile(settings: JoinSettings, tile: pa.Table) -> workers.Columns:
    rotated = (
        np.frombuffer(b"".join(tile["rotated"].to_pylist()), "<i2")
        .reshape(len(tile), -1)
        .astype(np.float64)
    )
    left, right = (
        np.flatnonzero(workers.column(tile, side)) for side in ("left", "right")
    )
    is_home = workers.column(tile, "home")
    copies = workers.column(tile, "copies")
    ranks = pc.rank(tile["node"]).to_numpy()
    blocks = settings.blocks(rotated.shape[1])[: tile["block"][0].as_py() + 1]
    *previous_blocks, (block_points, radius) = (
        (_QuantizedPoints(rotated[:, coordinates]), radius)
        for coordinates, radius in blocks
    )
    # Quantization changes each coordinate of a difference vector by at most 1.
    full_vectors = _QuantizedPoints(rotated)
    max_distance = _QUANTIZATION_SCALE * math.sqrt(max(2 - 2 * settings.threshold, 0))
    tolerance = math.sqrt(rotated.shape[1]) + 1

    forest = SpanningForest(ranks)
    link_counts = np.zeros(len(tile), np.int64)
    borderline_pairs = [np.zeros((2, 0), np.int64)]
    for left_batch in np.array_split(
        left, len(left) * len(right) // _VALUES_PER_BATCH + 1
    ):
        a, b = block_points.within(left_batch, right, radius)
        is_canonical_pair = ~is_home[b] | (ranks[a] < ranks[b])
        a, b = a[is_canonical_pair], b[is_canonical_pair]
        for previous_points, previous_radius in previous_blocks:
            is_new = previous_points.squared_distances(a, b) > previous_radius**2
            a, b = a[is_new], b[is_new]
        excess = np.sqrt(full_vectors.squared_distances(a, b)) - max_distance
        borderline_pairs.append(np.array([a, b])[:, np.abs(excess) <= tolerance])
        a = a[excess < -tolerance]
        b = b[excess < -tolerance]
        for start, end in zip(*find_runs(a)):
            forest.link(a[start], b[start:end])
        np.add.at(link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])])

    linked_indices, (sources, targets), borderline_pairs = (
        np.flatnonzero(link_counts),
        forest.ends(),
        np.hstack(borderline_pairs),
    )
    return {
        "a": tile["node"].take(
            np.concatenate([borderline_pairs[0], sources, linked_indices])
        ),
        "b": tile["node"]
        .take(np.concatenate([borderline_pairs[1], targets]))
        .to_pylist()
        + [None] * len(linked_indices),
        "links": [None] * len(borderline_pairs[0])
        + [0] * len(sources)
        + link_counts[linked_indices].tolist(),
    }


class _QuantizedPoints:
    """Points with integer coordinates, so squared distances are exact regardless of how they are computed."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = np.ascontiguousarray(matrix)
        self._squares = (matrix**2).sum(axis=1)

    def within(
        self, left: np.ndarray, right: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.nonzero(
            self._squares[left, None]
            + self._squares[right]
            - 2 * self._matrix[left] @ self._matrix[right].T
            <= radius**2
        )
        return left[rows], right[columns]

    def squared_distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            self._squares[a] + self._squares[b] - 2 * _dot_products(self._matrix, a, b)
        )


def _dot_products(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dots = np.empty(len(a))
    batch_size = max(_VALUES_PER_BATCH // matrix.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum("ij,ij->i", matrix[a[batch]], matrix[b[batch]])
    return dots
