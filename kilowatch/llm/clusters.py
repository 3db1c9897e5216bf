"""Cluster similar records without materializing every pair in a group."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm import workers
from kilowatch.operators.components import connected_components
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize

_EDGE_BATCH_SIZE = 250_000


class SpanningForest:
    """Spanning forest of one tile. Keeps only edges that merge two trees, so edges never outnumber nodes."""

    def __init__(self, tree_ids: np.ndarray) -> None:
        self.trees = tree_ids.copy()
        self.links: list[tuple[int, int]] = []

    def link(self, node: int, neighbours: np.ndarray) -> None:
        unconnected = neighbours[self.trees[neighbours] != self.trees[node]]
        if len(unconnected):
            merged_trees, first_indices = np.unique(
                self.trees[unconnected], return_index=True
            )
            self.links += [
                (node, neighbour) for neighbour in unconnected[first_indices].tolist()
            ]
            self.trees[np.isin(self.trees, merged_trees)] = self.trees[node]

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array(self.links, np.int64).reshape(-1, 2).T)


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``, given edges from ``a`` to ``b``.

    Each task first contracts its edges into star graphs, which reduces the number of Spark iterations.
    """
    node_type = dict(edges.dtypes)["a"]
    # Materialize before the next shuffle, since a retried task may read its edges in a different order.
    star_edges = materialize(
        workers.map_batches(
            edges.repartition("a", "b"),
            _contract_edges,
            f"a {node_type}, b {node_type}",
        )
    )
    joined = lookup(df, connected_components(star_edges), "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[workers.Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> workers.Columns:
    """Return edges connecting each node to the smallest node of its component within this batch."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]])
    nodes = pc.unique(endpoints).sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"a": nodes.take(roots[leaves]), "b": nodes.take(leaves)}


def with_min_rank(members: DataFrame, rank: Column) -> DataFrame:
    """Add the minimum rank (``least``) and member count (``members``) of each row's ``component``."""
    members = materialize(members)
    component_stats = members.groupBy("component").agg(
        F.min(rank).alias("least"), F.sum("copies").alias("members")
    )
    return lookup(members, materialize(component_stats), "component")


def assign_tiles(members: DataFrame, payloads: DataFrame, capacity: int) -> DataFrame:
    """Assign the members of each ``group`` to tiles and join their payloads on ``node``.

    A member belongs to the ``left`` side, the ``right`` side or both. Each side is hash-partitioned into
    slices with a total ``cost`` of about ``capacity``, and each pair of left and right slices forms one
    ``tile``. This distributes the all-pairs comparison of a group of any size across many tasks.
    """
    left, right = F.col("left"), F.col("right")
    num_rows, num_columns = (
        F.ceil(F.sum(F.when(side, F.col("cost"))) / capacity).cast("int")
        for side in (left, right)
    )
    grid_shapes = (
        members.groupBy("group")
        .agg(num_rows.alias("rows"), num_columns.alias("columns"))
        .dropna()
    )
    tile_row, tile_column = (
        F.pmod(F.xxhash64("node"), F.col(dimension)).cast("int")
        for dimension in ("rows", "columns")
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1),
        lambda index: F.array(tile_row, index),
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda index: F.array(index, tile_column),
    )
    member_tiles = (
        F.when(left & right, F.array_union(row_tiles, column_tiles))
        .when(left, row_tiles)
        .otherwise(column_tiles)
    )
    tiled = (
        lookup(members, materialize(grid_shapes), "group")
        .join(payloads, "node")
        .withColumn("tile", F.explode(member_tiles))
    )
    side_flags = {
        "left": left & (F.col("tile")[0] == tile_row),
        "right": right & (F.col("tile")[1] == tile_column),
    }
    return tiled.withColumns(side_flags).drop("cost", "rows", "columns")
