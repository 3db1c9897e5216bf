"""Sample a corpus to match target distributions over several columns, using iterative proportional fitting.

Token counts are aggregated per cell, a combination of the columns' values. Raking (Deming and Stephan,
1940) then rescales the cell weights to each column's targets in turn until all are met. A cell's
sampling probability is its weight, capped at 1 because documents are sampled without replacement.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import workers
from kilowatch.llm.documents import unwrap, wrap
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize

log = logging.getLogger(__name__)

_MAX_WEIGHT, _NOTABLE_ERROR = 1e9, 0.01


@dataclass(frozen=True)
class ConditionalTarget:
    """An exponent applied to token counts within each value of a parent target ``column``, preserving the parent's shares.

    Use this for strongly correlated columns, such as topic and language, whose independent targets would conflict.
    """

    column: str
    exponent: float


Target = Mapping[object, float] | float | ConditionalTarget


@dataclass(frozen=True)
class RakingSettings:
    """Raking runs on the driver for up to ``local_cells`` cells and is distributed otherwise, with the same result."""

    max_sweeps: int = 200
    tolerance: float = 1e-6
    local_cells: int = 100_000


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    sample_fraction: float,
    tokens_col: str = "n_tokens",
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    raking: RakingSettings = RakingSettings(),
) -> DataFrame:
    """Add a calibrated sampling ``probability``, a ``sampled`` flag and a ``target_error`` to each row.

    In expectation, the sample holds ``sample_fraction`` of all tokens. ``targets`` maps each column to
    either relative weights for its values (unlisted values get 0) or an exponent applied to their current
    token counts: 1 preserves the distribution and 0 makes it uniform. Null is treated as a regular value.

    A value with too few tokens for its target is kept in full, and the remaining budget is split
    proportionally among the others. If targets conflict, the last column's are matched most closely.
    ``target_error`` is the largest relative error between expected and allocated tokens across the row's
    values. A warning is logged for any column whose error exceeds 1%.

    Null and negative token counts are treated as 0; those rows are sampled like the rest of their cell.
    Sampling uses a hash of ``key_cols``, so it is deterministic and duplicate rows are kept or dropped together.
    """
    if not targets or not 0 <= sample_fraction <= 1:
        raise ValueError(
            "Mixing needs at least one target column and a share from 0 to 1"
        )
    aliases = {column: f"value{i}" for i, column in enumerate(targets)}
    conditional = {
        column: target
        for column, target in targets.items()
        if isinstance(target, ConditionalTarget)
    }
    if any(
        target.column not in targets.keys() - conditional
        for target in conditional.values()
    ):
        raise ValueError(
            "A target can only lie within a column that has a plain target"
        )
    cell_keys = {
        name: _null_safe_join_key(quoted_col(column))
        for column, name in aliases.items()
    }
    cell_keys |= {
        aliases[column]: F.to_json(
            F.array(cell_keys[aliases[target.column]], cell_keys[aliases[column]])
        )
        for column, target in conditional.items()
    }
    tokens = F.greatest(quoted_col(tokens_col).cast("double"), F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(quoted_col, key_cols)), 11)
        / 2**53
    )
    rows = wrap(
        docs,
        *(key.alias(name) for name, key in cell_keys.items()),
        tokens.alias("tokens"),
        uniform_draw.alias("draw"),
    )

    cells = materialize(rows.groupBy(*cell_keys).agg(F.sum("tokens").alias("tokens")))
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    cell_targets = cells
    for column in sorted(targets, key=conditional.__contains__):
        name, target = aliases[column], targets[column]
        if column in conditional:
            marginal = _allocate_conditional_budget(
                cell_targets, name, aliases[target.column], target.exponent
            )
        else:
            marginal = _allocate_token_budget(
                cells, name, target, sample_fraction * (total_tokens or 0)
            )
        cell_targets = lookup(cell_targets, marginal, name)
    rake = _rake_in_memory if n_cells <= raking.local_cells else _rake_on_spark
    weights = rake(
        cell_targets.withColumn("weight", F.lit(float(sample_fraction))),
        list(cell_keys),
        raking,
    )

    calibrated = _with_target_error(
        weights.withColumn("probability", F.least("weight", F.lit(1.0))),
        dict(zip(cell_keys, targets)),
    )
    outputs = {
        "probability": F.col("probability"),
        "sampled": F.col("draw") < F.col("probability"),
        "target_error": F.col("target_error"),
    }
    return unwrap(lookup(rows, calibrated, list(cell_keys)), outputs)


def _with_target_error(raked: DataFrame, columns: dict[str, str]) -> DataFrame:
    cells = raked
    for name in columns:
        expected = F.sum(F.col("tokens") * F.col("probability"))
        target_tokens = F.max(f"wanted_{name}")
        error = F.coalesce(F.abs(F.try_divide(expected, target_tokens) - 1), F.lit(0.0))
        cells = cells.join(raked.groupBy(name).agg(error.alias(f"error_{name}")), name)
    error_cols = [f"error_{name}" for name in columns]
    cells = materialize(cells.select(*columns, "probability", *error_cols))
    for column, error in zip(
        columns.values(), cells.agg(*map(F.max, error_cols)).first()
    ):
        if (error or 0) > _NOTABLE_ERROR:
            log.warning(
                "The targets for %s are missed by up to %.0f%%", column, 100 * error
            )
    return cells.select(
        *columns,
        "probability",
        F.greatest(F.lit(0.0), *error_cols).alias("target_error"),
    )


def _null_safe_join_key(value: Column) -> Column:
    """Return a non-null join key that distinguishes null from every string value."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _allocate_token_budget(
    cells: DataFrame, name: str, target: Target, budget: float
) -> DataFrame:
    """Allocate the budget in proportion to each value's target share, capped at its available tokens."""
    available = F.col("available")
    share = F.col("share")
    if isinstance(target, Mapping):
        map_args = [
            arg
            for value, weight in target.items()
            for arg in (
                _null_safe_join_key(F.lit(value)),
                F.lit(max(float(weight), 0.0)),
            )
        ]
        target_share = F.coalesce(
            F.try_element_at(F.create_map(*map_args), F.col(name)), F.lit(0.0)
        )
    else:
        target_share = F.pow(available, float(target))
    marginal = cells.groupBy(name).agg(F.sum("tokens").alias("available"))
    marginal = materialize(
        marginal.withColumn("share", F.when(available > 0, target_share).otherwise(0.0))
    )

    scale = 0.0
    while True:
        is_capped = available <= scale * share
        capped_tokens, uncapped_share = marginal.agg(
            F.sum(F.when(is_capped, available).otherwise(0)),
            F.sum(F.when(~is_capped, share)),
        ).first()
        if not uncapped_share or (
            next_scale := (budget - capped_tokens) / uncapped_share
        ) <= scale * (1 + 1e-12):
            return marginal.select(
                name, F.least(available, scale * share).alias(f"wanted_{name}")
            )
        scale = next_scale


def _allocate_conditional_budget(
    cells: DataFrame, name: str, parent_col: str, exponent: float
) -> DataFrame:
    """Like `_allocate_token_budget`, but split each ``parent_col`` value's allocation among its child values."""
    available = F.col("available")
    share = F.when(available > 0, F.pow(available, float(exponent))).otherwise(0.0)
    marginal = cells.groupBy(parent_col, name).agg(
        F.sum("tokens").alias("available"),
        F.max(f"wanted_{parent_col}").alias("budget"),
    )
    # Each candidate scale assumes only the values that hit their cap earlier are kept in full. The maximum is the true scale.
    parent_window = Window.partitionBy(parent_col)
    running_window = parent_window.orderBy(F.try_divide(available, share), name)
    remaining_budget = (
        F.col("budget") - F.sum(available).over(running_window) + available
    )
    scale = F.try_divide(
        remaining_budget,
        F.sum(share).over(parent_window) - F.sum(share).over(running_window) + share,
    )
    allocation = F.least(available, F.max("level").over(parent_window) * share)
    return materialize(
        marginal.withColumn("level", scale).select(
            name, allocation.alias(f"wanted_{name}")
        )
    )


def _rake_in_memory(
    cells: DataFrame, names: list[str], raking: RakingSettings
) -> DataFrame:
    table = cells.toArrow().sort_by([(name, "ascending") for name in names])
    tokens = workers.column(table, "tokens")
    weights = workers.column(table, "weight")
    marginals = [
        (
            np.unique(workers.column(table, name), return_inverse=True)[1],
            workers.column(table, f"wanted_{name}"),
        )
        for name in names
    ]
    for _ in range(raking.max_sweeps):
        prev_probabilities = np.minimum(weights, 1)
        for group_ids, target_tokens in marginals:
            expected = np.bincount(group_ids, tokens * np.minimum(weights, 1))[
                group_ids
            ]
            weights = np.minimum(
                weights
                * np.divide(
                    target_tokens,
                    expected,
                    out=np.ones(len(tokens)),
                    where=expected > 0,
                ),
                _MAX_WEIGHT,
            )
        if (
            np.abs(np.minimum(weights, 1) - prev_probabilities).max(initial=0)
            < raking.tolerance
        ):
            break
    return cells.sparkSession.createDataFrame(
        table.drop_columns("weight").append_column(
            "weight", pa.array(weights, pa.float64())
        )
    )


def _rake_on_spark(
    cells: DataFrame, names: list[str], raking: RakingSettings
) -> DataFrame:
    probability = F.least("weight", F.lit(1.0))
    for _ in range(raking.max_sweeps):
        cells = cells.withColumn("before", probability)
        for name in names:
            expected = materialize(
                cells.groupBy(name).agg(
                    F.sum(F.col("tokens") * probability).alias("expected")
                )
            )
            factor = F.when(
                F.col("expected") > 0, F.col(f"wanted_{name}") / F.col("expected")
            ).otherwise(1.0)
            scaled = lookup(cells, expected, name).withColumn(
                "weight", F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
            )
            cells = materialize(scaled.drop("expected"))
        if cells.filter(
            F.abs(probability - F.col("before")) >= raking.tolerance
        ).isEmpty():
            break
    return cells
