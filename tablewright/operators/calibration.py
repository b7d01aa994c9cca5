"""Platt scaling: fit sigmoids that map scores to probabilities, for any number of models at once.

Each model's Newton solver state is one row of a DataFrame. Every pass joins that state to the scores,
aggregates the loss, gradient and Hessian per model, and updates all models together. The solver is
warm-started from a fit to a fine-grained histogram of the scores, so it usually converges in one or two passes.
"""

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, log2, signum, stddev_pop
from pyspark.sql.types import StructType

from tablewright.errors import ConvergenceError
from tablewright.functions.columns import column, quoted
from tablewright.functions.numbers import sigmoid, softplus
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.joins import LookupJoin, join_lookup
from tablewright.operators.roc import select_scored_rows
from tablewright.sources.scratch import checkpoint

Count = TypeVar("Count", float, Column)

MAX_PASSES = 100
# A fit converges when its next step is predicted to reduce the mean loss by less than this; that step is still applied.
GAIN_TOLERANCE = 1e-10
_LOSS_TOLERANCE = 1e-13
# Doubles span about 2,100 octaves (powers of two), which bounds the histogram size regardless of the row count.
_BINS_PER_OCTAVE = 256
_HISTOGRAM_ITERATIONS = 50

_CONSTANT_COLUMNS = ("n_rows", "centre", "unit", "high", "low")
# Loss, gradient and Hessian terms at the trial point, averaged over each model's scores.
_MEAN_EXPRESSIONS = {
    "trial_loss": "softplus - wanted * logit",
    "g_slope": "(chance - wanted) * z",
    "g_intercept": "chance - wanted",
    "h_slope": "chance * (1 - chance) * z * z",
    "h_mixed": "chance * (1 - chance) * z",
    "h_intercept": "chance * (1 - chance)",
}
# The next value of each state column, as (step accepted, step rejected).
_UPDATE_EXPRESSIONS = {
    "slope": ("slope + slope_step", "slope"),
    "intercept": ("intercept + intercept_step", "intercept"),
    "slope_step": ("next_slope_step", "slope_step / 4"),
    "intercept_step": ("next_intercept_step", "intercept_step / 4"),
    "loss": ("trial_loss", "loss"),
    "is_done": (
        f"-(g_slope * next_slope_step + g_intercept * next_intercept_step) / 2 < {GAIN_TOLERANCE}",
        "false",
    ),
}


def platt_targets(n_positive: Count, n_negative: Count) -> tuple[Count, Count]:
    """Return Platt's smoothed targets for class 1 and class 0, which keep the slope finite on separable scores."""
    return (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)


def _build_initial_state(bins: pa.Table) -> dict[str, float | int | bool]:
    """Start from the intercept-only fit, with a first step to the sigmoid fitted on each bin's mean +/- stddev."""
    targets, counts, means, stddevs = (
        bins[name].to_numpy() for name in ("target", "count", "mean", "spread")
    )
    n_rows = int(counts.sum())
    n_positive = int(counts[targets == 1].sum())
    high, low = platt_targets(n_positive, n_rows - n_positive)
    weights = np.tile(counts / n_rows / 2, 2)
    soft_targets = np.tile(np.where(targets == 1, high, low), 2)
    scores = np.concatenate([means - stddevs, means + stddevs])
    centre = weights @ scores
    prior = weights @ soft_targets
    scale = np.sqrt(weights @ np.square(scores - centre))
    is_constant = bins["least"].to_numpy().min() == bins["greatest"].to_numpy().max()
    is_degenerate = bool(is_constant or scale == 0 or n_positive in (0, n_rows))

    intercept = np.log(prior / (1 - prior))
    step = np.zeros(2)
    if not is_degenerate:
        features = np.array([(scores - centre) / scale, np.ones(len(scores))])
        for _ in range(_HISTOGRAM_ITERATIONS):
            probabilities = (1 + np.tanh((step @ features + intercept) / 2)) / 2
            hessian = (
                features * (weights * probabilities * (1 - probabilities)) @ features.T
            )
            step -= np.linalg.lstsq(
                hessian, features @ (weights * (probabilities - soft_targets))
            )[0]
    loss = -prior * np.log(prior) - (1 - prior) * np.log1p(-prior)
    values = (
        n_rows,
        centre,
        1.0 if is_degenerate else scale,
        high,
        low,
        0.0,
        intercept,
        *step,
        loss,
        is_degenerate,
    )
    return dict(zip((*_CONSTANT_COLUMNS, *_UPDATE_EXPRESSIONS), values, strict=True))


def _start(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's initial solver state, from one pass that bins the scores by sign and log magnitude."""

    def initialize_group(bins: pa.Table) -> pa.Table:
        return pa.table(
            {name: bins[name][:1] for name in by}
            | {name: [x] for name, x in _build_initial_state(bins).items()}
        )

    bin_keys = signum("score"), floor(log2(F.abs("score")) * _BINS_PER_OCTAVE)
    aggregations = {
        "count": count,
        "mean": avg,
        "spread": stddev_pop,
        "least": F.min,
        "greatest": F.max,
    }
    types = dict.fromkeys((*_CONSTANT_COLUMNS, *_UPDATE_EXPRESSIONS), "double") | {
        "n_rows": "bigint",
        "is_done": "boolean",
    }
    state_schema = StructType.fromDDL(", ".join(map(" ".join, types.items())))
    return (
        rows.groupBy(*map(column, by), "target", *bin_keys)
        .agg(
            *(agg_func("score").alias(name) for name, agg_func in aggregations.items())
        )
        .select(*map(column, by), "target", *aggregations)
        .groupBy(*map(column, by))
        .applyInArrow(
            initialize_group,
            StructType(
                [*(rows.schema[name] for name in by), *state_schema]
            ).toNullable(),
        )
    )


def _run_newton_step(scores_with_state: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate each group's trial step. If the loss decreased, accept it and compute the next; otherwise backtrack."""
    aggregated = (
        scores_with_state.selectExpr(
            "*", "(score - centre) / unit AS z", "IF(target = 1, high, low) AS wanted"
        )
        .selectExpr(
            "*", "(slope + slope_step) * z + intercept + intercept_step AS logit"
        )
        .withColumns(
            {"chance": sigmoid(col("logit")), "softplus": softplus(col("logit"))}
        )
        .groupBy(*map(column, by))
        .agg(
            *(
                expr(f"first({name}) AS {name}")
                for name in (*_CONSTANT_COLUMNS, *_UPDATE_EXPRESSIONS)
                if name != "is_done"
            ),
            *(
                expr(f"avg({term}) AS {name}")
                for name, term in _MEAN_EXPRESSIONS.items()
            ),
        )
    )
    determinant = "nullif(greatest(h_slope * h_intercept - h_mixed * h_mixed, 0), 0)"
    with_next_step = aggregated.selectExpr(
        "*",
        f"(h_mixed * g_intercept - h_intercept * g_slope) / {determinant} AS next_slope_step",
        f"(h_mixed * g_slope - h_slope * g_intercept) / {determinant} AS next_intercept_step",
    )
    is_accepted = (
        f"trial_loss <= loss + {_LOSS_TOLERANCE} AND next_slope_step IS NOT NULL"
    )
    updates = (
        f"IF({is_accepted}, {accepted}, {rejected}) AS {name}"
        for name, (accepted, rejected) in _UPDATE_EXPRESSIONS.items()
    )
    return with_next_step.selectExpr(*map(quoted, by), *_CONSTANT_COLUMNS, *updates)


def fit_sigmoids(
    predictions: DataFrame, by: Sequence[str], score: str = "score"
) -> DataFrame:
    """Fit ``target`` on the score per group, returning n_rows, slope, intercept and the minimum mean cross-entropy.

    The slope is exactly 0 for groups whose scores or targets are constant.
    """
    rows = select_scored_rows(predictions, by, score)
    states = checkpoint(_start(rows, by))
    lookup_join = LookupJoin.chosen_for(rows, states, by)
    n_passes = 0
    while not (unconverged := states.where(~col("is_done"))).isEmpty():
        if n_passes == MAX_PASSES:
            raise ConvergenceError(
                f"Some sigmoids were still improving after {MAX_PASSES} passes"
            )
        updated = _run_newton_step(lookup_join.join(rows, unconverged), by)
        states = checkpoint(states.where("is_done").unionByName(updated))
        n_passes = n_passes + 1
    slope = (col("slope") + col("slope_step")) / col("unit")
    intercept = col("intercept") + col("intercept_step") - slope * col("centre")
    return states.select(
        *map(column, by),
        "n_rows",
        slope.alias("slope"),
        intercept.alias("intercept"),
        col("loss").alias("mean_loss"),
    )


def apply_sigmoids(
    predictions: DataFrame, sigmoids: DataFrame, by: Sequence[str], score: str = "score"
) -> DataFrame:
    """Add the calibrated ``probability`` to every row that has a score and a fitted sigmoid."""
    parameters = sigmoids.select(*map(column, by), "slope", "intercept")
    joined = join_lookup(drop_incomplete(predictions, [score]), parameters, by)
    probability = sigmoid(col("slope") * column(score) + col("intercept"))
    return joined.select(
        *map(column, predictions.columns), probability.alias("probability")
    )
