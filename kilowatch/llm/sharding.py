"""Shard placement using weighted hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored as ``-ln(u) / weight``, where ``u`` is a hash of its name and the
row key, and the lowest score is selected (Weil et al., "CRUSH", SC 2006). Sibling scores are
independent, so changing a weight only moves rows into or out of the subtrees whose weights change.

A tree may reserve vacant shards for future growth. If a row is routed to one, it is retried: only the
nodes on that path draw a new score, which is added to their previous total. The order in which a row
tries a subtree's shards is therefore independent of the rest of the tree. Activating a vacant shard
or adding a region only moves rows into the new shards.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import workers
from kilowatch.llm.arrays import mix64
from kilowatch.llm.documents import unwrap, wrap
from kilowatch.operators.joins import get_shuffle_partitions
from kilowatch.workspace import materialize, stage

_RANGES_PER_PARTITION = 8
_MAX_SALT = 2**63 - 1


@dataclass(frozen=True)
class ShardTree:
    """Shard weights keyed by region, rack and shard id. Shards in ``vacant`` receive no rows."""

    regions: Mapping[str, Mapping[str, Mapping[int, float]]]
    vacant: frozenset[int] = frozenset()

    def __post_init__(self) -> None:
        weights = [
            item
            for racks in self.regions.values()
            for shards in racks.values()
            for item in shards.items()
        ]
        if len(dict(weights)) < len(weights) or any(
            shard < 0 or not 0 <= weight < math.inf for shard, weight in weights
        ):
            raise ValueError(
                "Shard numbers must be distinct, and neither they nor their weights negative"
            )
        if not any(
            weight > 0 and shard not in self.vacant for shard, weight in weights
        ):
            raise ValueError("At least one shard must take rows")

    @classmethod
    def regular(
        cls,
        num_shards: int,
        num_regions: int = 2,
        racks_per_region: int = 4,
        shards_per_rack: int = 4,
    ) -> "ShardTree":
        """Distribute equally weighted shards round-robin across racks, adding ``num_regions`` regions at a time as needed.

        Unused shards are marked vacant, so a larger tree contains every shard position of a smaller one.
        """
        stride = num_regions * racks_per_region
        capacity = num_regions * racks_per_region * shards_per_rack
        layout = {}
        for first_shard in range(0, num_shards, capacity):
            for region in range(num_regions):
                rack_shards = (
                    range(
                        first_shard + rack * num_regions + region,
                        first_shard + capacity,
                        stride,
                    )
                    for rack in range(racks_per_region)
                )
                layout[f"region{len(layout)}"] = {
                    f"rack{rack}": dict.fromkeys(shard_ids, 1.0)
                    for rack, shard_ids in enumerate(rack_shards)
                }
        return cls(
            layout, frozenset(range(num_shards, -(-num_shards // capacity) * capacity))
        )

    def locations(self) -> dict[int, tuple[str, str]]:
        return {
            shard: (region, rack)
            for region, racks in self.regions.items()
            for rack, shards in racks.items()
            for shard in shards
        }

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each unsigned 64-bit key."""
        shards = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        tried_shards = np.empty((len(keys), 0), np.int32)
        while len(pending):
            shards[pending] = candidates = _route_keys(
                self.regions, keys[pending], tried_shards, ""
            )
            needs_retry = np.isin(candidates, list(self.vacant))
            pending = pending[needs_retry]
            tried_shards = np.column_stack([tried_shards, candidates])[needs_retry]
        return shards


def _get_shard_weights(name: str | int, node: Mapping | float) -> dict[int, float]:
    """Return the weight of each shard in a subtree, keyed by shard id."""
    return (
        {
            shard: weight
            for child in node.items()
            for shard, weight in _get_shard_weights(*child).items()
        }
        if isinstance(node, Mapping)
        else {name: node}
    )


def _route_keys(
    node: Mapping, keys: np.ndarray, tried_shards: np.ndarray, path: str
) -> np.ndarray:
    """Return the next candidate shard for each key, given the vacant shards in its row of ``tried_shards``."""
    children = [
        (name, child, weights)
        for name, child in node.items()
        if sum((weights := _get_shard_weights(name, child)).values()) > 0
    ]
    min_scores = np.full(len(keys), np.inf)
    selected_children = np.zeros(len(keys), np.int32)
    for child_idx, (name, _, weights) in enumerate(children):
        failures = np.isin(tried_shards, list(weights)).sum(axis=1, keepdims=True)
        attempts = np.arange(failures.max() + 1)
        hashes = mix64(
            keys[:, None]
            ^ np.array(
                [
                    xxhash.xxh3_64_intdigest(f"{attempt}{path}/{name}".encode())
                    for attempt in attempts
                ],
                np.uint64,
            )
        )
        scores = -np.log(((hashes >> np.uint64(11)) + 0.5) / 2**53).sum(
            axis=1, where=attempts <= failures
        ) / sum(weights.values())
        selected_children[scores < min_scores] = child_idx
        min_scores = np.minimum(min_scores, scores)
    shards = np.empty(len(keys), np.int32)
    for child_idx in np.unique(selected_children):
        (name, child, _), mask = children[child_idx], selected_children == child_idx
        shards[mask] = (
            _route_keys(child, keys[mask], tried_shards[mask], f"{path}/{name}")
            if isinstance(child, Mapping)
            else name
        )
    return shards


def assign_shards(
    rows: DataFrame, tree: ShardTree, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns based only on the key and the tree, without a shuffle.

    Equal keys map to the same shard, as do all null keys.
    """
    key_hash = F.xxhash64(quoted_col(key_col).cast("string"))
    return workers.with_computed_columns(
        rows,
        {"key": key_hash},
        partial(_locate_shards, tree),
        "region string, rack string, shard int",
    )


def _locate_shards(tree: ShardTree, rows: pa.RecordBatch) -> workers.Columns:
    shards = tree.place(workers.column(rows, "key").view(np.uint64))
    unique_shards, inverse = np.unique(shards, return_inverse=True)
    regions, racks = zip(*map(tree.locations().get, unique_shards.tolist()))
    return {
        "region": pa.array(regions).take(inverse),
        "rack": pa.array(racks).take(inverse),
        "shard": shards,
    }


def assign_slots(
    rows: DataFrame,
    order_cols: Sequence[str] = ("doc_id", "text"),
    lot_rows: int = 100_000,
) -> DataFrame:
    """Add ``slot``, a consecutive zero-based index within each ``shard``, ordered by a hash of ``order_cols``.

    The order is pseudorandom but reproducible, and tied rows get adjacent slots. To avoid sorting a
    whole shard in one task, the hash space is split into ranges that are counted and then numbered
    independently. Large ties, such as all rows with a null id and text, are salted into groups of ``lot_rows``.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(*map(quoted_col, order_cols)), 1)
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    range_id = F.shiftright(F.shiftright(sort_key, 32) * num_ranges, 31)
    keyed_df = _salt_large_ties(
        wrap(rows, F.col("shard"), sort_key.alias("order"), range_id.alias("piece")),
        num_ranges,
        lot_rows,
    )
    partition_cols = ["shard", "piece", "ties_reached", "lot"]
    start_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*partition_cols[1:])
    ) - F.col("count")
    offsets_df = materialize(
        keyed_df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, start_offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("order")
    )
    return unwrap(
        keyed_df.join(offsets_df, partition_cols),
        {"slot": F.col("start") + row_number - 1},
    )


def _salt_large_ties(keyed_df: DataFrame, num_ranges: int, lot_rows: int) -> DataFrame:
    """Add a salt column, ``lot``, and ``ties_reached``, the number of hot sort keys at or below the row's ``order``.

    A key is hot if its row count exceeds both ``lot_rows`` and the mean range size, so there are fewer hot
    keys than ranges. All other rows get the maximum salt so that they sort after the preceding hot key.
    """
    sort_key = F.col("order")
    skew_threshold = F.greatest(
        keyed_df.agg(F.count("*")).scalar() / num_ranges, F.lit(lot_rows)
    )
    hot_keys = [
        row.order
        for row in keyed_df.groupBy("order")
        .count()
        .filter(F.col("count") > skew_threshold)
        .collect()
    ]
    df = keyed_df.withColumns({"ties_reached": F.lit(0), "lot": F.lit(_MAX_SALT)})
    if not hot_keys:
        return df
    # Stage the salted rows so the counting and numbering passes see the same salt for each row.
    salted_df = stage(
        df.filter(sort_key.isin(hot_keys)).withColumn(
            "lot", F.floor(F.monotonically_increasing_id() / lot_rows)
        )
    )
    hot_key_rank = F.size(
        F.filter(
            F.array(*(F.lit(key).cast("long") for key in hot_keys)),
            lambda key: key <= sort_key,
        )
    )
    return (
        df.filter(~sort_key.isin(hot_keys))
        .union(salted_df)
        .withColumn("ties_reached", hot_key_rank)
    )


def write_shards(
    rows: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write rows as Parquet partitioned by ``region=/rack=/shard=``, with a sorted, contiguous slot range per file.

    The output directory must not already exist.
    """
    file_idx = F.floor(F.col("slot") / rows_per_file)
    sorted_df = rows.repartition("shard", file_idx).sortWithinPartitions(
        "region", "rack", "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "region", "rack", "shard"
    ).parquet(output_dir)
