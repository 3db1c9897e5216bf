"""Compute trust and distrust scores on a host graph with personalised PageRank.

Good sites rarely link to bad ones, so trust propagates forward from trusted seeds (Gyöngyi et al.,
"Combating web spam with TrustRank", 2004), and distrust propagates backward from blocked seeds to the
hosts that link to them (Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).

Both scores are summed as a series: each iteration propagates only the mass received in the previous one.
The edges are partitioned once and cached, so an iteration shuffles one value per host and never the edges.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.scratch import Scratch
from kilowatch.operators.joins import lookup, get_shuffle_partitions
from kilowatch.workspace import materialize

_NODE_KEY = ["trusted", "host"]


@dataclass(frozen=True)
class PropagationSettings:
    """PageRank settings. ``damping`` is the fraction of incoming mass that a host propagates.

    Iteration stops when the remaining mass of the series is at most ``tolerance`` per seed. To limit skew,
    a host with more than ``edges_per_lot`` edges is salted into buckets (lots) handled by different tasks.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    edges_per_lot: int = 100_000

    def __post_init__(self) -> None:
        if not (
            0 <= self.damping < 1
            and 0 < self.tolerance < math.inf
            and self.edges_per_lot >= 1
        ):
            raise ValueError(
                "The damping must be from 0 to below 1, and the tolerance and the lots above 0"
            )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return the ``trust`` and ``distrust`` scores of each ``host`` that is a seed or is reached from one.

    ``edges`` has the columns ``source``, ``target`` and ``weight``; ``seeds`` has ``host`` and ``trusted`` (false
    for blocked hosts). Each seed starts with a mass of 1, so scores do not shrink as the seed lists grow. When
    normalised to sum to 1, the scores are the PageRank of a random walk that restarts at a seed, including
    from dangling nodes.

    Duplicate edges are summed and duplicate seeds count once; a host may be both a trusted and a blocked seed.
    Self-loops, non-positive or non-finite weights, rows with nulls and any extra columns are ignored.
    """
    initial_mass = materialize(
        seeds.select(*_NODE_KEY).dropna().distinct().withColumn("mass", F.lit(1.0))
    )
    weight = F.col("weight").cast("double")
    valid_edges = edges.filter(
        (F.col("source") != F.col("target")) & (weight > 0) & (weight < math.inf)
    )
    with Scratch(edges.sparkSession, "link-graph") as scratch:
        links = scratch.stage(
            valid_edges.groupBy("source", "target").agg(F.sum(weight).alias("weight"))
        )
        iterations = (
            [initial_mass]
            if links.isEmpty()
            else _run_iterations(links, initial_mass, settings, scratch)
        )
        trust, distrust = (
            F.sum(F.when(F.col("trusted") == trusted, F.col("mass")).otherwise(0.0))
            for trusted in (True, False)
        )
        return materialize(
            reduce(DataFrame.unionByName, iterations)
            .groupBy("host")
            .agg(trust.alias("trust"), distrust.alias("distrust"))
        )


def _run_iterations(
    links: DataFrame,
    initial_mass: DataFrame,
    settings: PropagationSettings,
    scratch: Scratch,
) -> list[DataFrame]:
    """Return one DataFrame per hop, starting at hop 0, with the ``mass`` that reaches each host."""

    def orient_edges(trusted: bool, src_col: str, dst_col: str) -> DataFrame:
        return links.select(
            F.lit(trusted).alias("trusted"),
            F.col(src_col).alias("host"),
            F.col(dst_col).alias("to"),
            "weight",
        )

    directed_edges = orient_edges(True, "source", "target").union(
        orient_edges(False, "target", "source")
    )
    totals = scratch.stage(
        directed_edges.groupBy(*_NODE_KEY).agg(
            F.count("*").alias("count"), F.sum("weight").alias("total")
        )
    )
    n_salts = F.ceil(F.col("count") / settings.edges_per_lot)
    transitions = lookup(directed_edges, totals, _NODE_KEY, sizes=totals).select(
        *_NODE_KEY,
        F.pmod(F.xxhash64("to"), n_salts).alias("lot"),
        "to",
        (F.col("weight") / F.col("total") * settings.damping).alias("share"),
    )
    # These caches are backed by staged tables, so partitions can be recomputed after an executor is lost.
    salt_counts = _repartition_and_cache(
        totals.select(*_NODE_KEY, n_salts.alias("lots")), _NODE_KEY
    )
    transitions = _repartition_and_cache(transitions, [*_NODE_KEY, "lot"])
    try:
        iterations = [initial_mass]
        seed_counts = _sum_mass_by_trust(initial_mass)
        masses, residual_factor = seed_counts, settings.damping / (1 - settings.damping)
        while any(
            mass * residual_factor > settings.tolerance * seed_counts[trusted]
            for trusted, mass in masses.items()
        ):
            iterations.append(
                scratch.stage(_passed_on(iterations[-1], salt_counts, transitions))
            )
            masses = _sum_mass_by_trust(iterations[-1])
        return iterations
    finally:
        salt_counts.unpersist()
        transitions.unpersist()


def _repartition_and_cache(table: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition and sort by ``keys``, then cache eagerly: Spark only knows a cache's partitioning once it is populated."""
    cached = (
        table.repartition(get_shuffle_partitions(table.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    cached.count()
    return cached


def _passed_on(
    arrived: DataFrame, lots: DataFrame, transitions: DataFrame
) -> DataFrame:
    salted = arrived.join(lots, _NODE_KEY).withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    )
    contributions = salted.join(transitions, [*_NODE_KEY, "lot"]).select(
        "trusted",
        F.col("to").alias("host"),
        (F.col("mass") * F.col("share")).alias("mass"),
    )
    return contributions.groupBy(*_NODE_KEY).agg(F.sum("mass").alias("mass"))


def _sum_mass_by_trust(host_mass: DataFrame) -> dict[bool, float]:
    return dict(host_mass.groupBy("trusted").agg(F.sum("mass")).collect())
