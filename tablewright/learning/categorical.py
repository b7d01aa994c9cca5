"""Least squares on numeric features and one-hot encoded categorical columns, in a fixed number of scans.

The indicators of a column are mutually exclusive, so each level's effect is the mean residual of its rows. The
highest-cardinality column is eliminated this way on the cluster, so its cardinality is unbounded. This leaves a
small dense system in the intercept, the features and the other indicators. If the solution is not unique, the
minimum-norm solution is used.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from tablewright.functions.columns import column
from tablewright.learning.blocks import Block, RowBlocks, iter_chunk_slices
from tablewright.learning.linear import LinearModel
from tablewright.learning.quadratics import RANK_TOLERANCE
from tablewright.operators.encoding import index_categories
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.joins import left_join_lookups
from tablewright.operators.scaling import fit_scaler
from tablewright.operators.splits import Split
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.scratch import checkpoint

MAX_DENSE_TERMS = 4_096


def _with_level_field(
    df: DataFrame, levels: DataFrame, field: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Look up ``field`` in ``levels`` for each categorical column, adding it under the name in ``output_cols``."""
    return left_join_lookups(
        df, levels.select("column_name", "category", field), output_cols
    )


@dataclass(frozen=True)
class CategoricalModel:
    """A linear model whose indicators are standardised like its numeric features.

    ``levels`` has columns (column_name, category, weight, effect), where ``weight`` is the standardised coefficient
    and ``effect`` is the level's contribution to a prediction. ``baseline`` is the offset when all indicators are 0.
    """

    numeric: LinearModel
    categories: Sequence[str]
    levels: DataFrame
    baseline: float

    def coefficients(self) -> DataFrame:
        """Return (term, weight) for the intercept, the numeric features and every indicator."""
        numeric_df = create_small_dataframe(
            self.levels.sparkSession, self.numeric.terms(), "term string, weight double"
        )
        return numeric_df.union(
            self.levels.select(concat_ws("_", "column_name", "category"), "weight")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as the ``predicted`` column."""
        effect_cols = {name: f"_effect_{i}" for i, name in enumerate(self.categories)}
        effects = [
            coalesce(effect_col, lit(0.0)) for effect_col in effect_cols.values()
        ]
        prediction = sum(effects, self.numeric.prediction() + self.baseline).alias(
            "predicted"
        )
        return _with_level_field(df, self.levels, "effect", effect_cols).select(
            *map(column, df.columns), prediction
        )


def _build_term_index(cardinalities: Mapping[str, int], first_term: int) -> Column:
    """Assign consecutive term indices to the levels of the columns in ``cardinalities``; other levels get null."""
    offset = lit(None).cast("int")
    for name, cardinality in cardinalities.items():
        offset = when(col("column_name") == name, first_term).otherwise(offset)
        first_term += cardinality
    return offset + col("level_no") - 1


def _encode_sparse_rows(
    train_df: DataFrame,
    numeric_cols: Sequence[Column],
    levels: DataFrame,
    names: Iterable[str],
) -> DataFrame:
    """Add the arrays ``_terms`` and ``_values``. A category without an indicator is encoded as term 0, value 0."""
    term_cols = {name: f"_term_{i}" for i, name in enumerate(names)}
    indicators = [col(term_col) for term_col in term_cols.values()]
    terms = array(*map(lit, range(len(numeric_cols))), *map(zeroifnull, indicators))
    values = array(
        *numeric_cols, *(term.isNotNull().cast("double") for term in indicators)
    )
    return _with_level_field(train_df, levels, "term_no", term_cols).withColumns(
        {"_terms": terms, "_values": values}
    )


def _compute_gram_matrix(
    n_terms: int, terms: np.ndarray, values: np.ndarray
) -> np.ndarray:
    flat_indices = terms[:, :, None] * n_terms + terms[:, None, :]
    products = values[:, :, None] * values[:, None, :]
    return np.bincount(flat_indices.ravel(), products.ravel(), n_terms**2).reshape(
        n_terms, n_terms
    )


def _compute_level_means(rows: DataFrame, name: str, n_rows: float) -> DataFrame:
    """Return each ``category`` of a column with its ``share`` of the rows and the sparse ``means`` of its terms."""
    row_count = F.sum(when(col("term") == 1, col("total")))
    means = transform(
        "totals",
        lambda entry: struct(
            entry["term"], (entry["total"] / col("size")).alias("mean")
        ),
    )
    return (
        rows.select(
            column(name).alias("category"), inline(arrays_zip("_terms", "_values"))
        )
        .groupBy("category", col("_terms").alias("term"))
        .agg(F.sum("_values").alias("total"))
        .groupBy("category")
        .agg(
            row_count.alias("size"),
            collect_list(struct("term", "total")).alias("totals"),
        )
        .select("category", (col("size") / n_rows).alias("share"), means.alias("means"))
    )


def _densify_means(n_terms: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for levels in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(len(batch))
    ):
        row_indices = np.repeat(np.arange(len(levels)), levels["means"].value_lengths())
        terms, values = levels["means"].flatten().flatten()
        means = np.zeros((len(levels), n_terms))
        means[row_indices, terms] = values
        yield levels["share"].to_numpy(), means


def _compute_between_level_moments(shares: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Sum the outer products of the level means, weighted once by row share and once by indicator variance."""
    return np.array(
        [(means.T * weights) @ means for weights in (shares, shares * (1 - shares))]
    )


def _solve_min_norm(error: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Minimise the quadratic form ``error``, breaking ties by minimising ``norm``; the first variable is fixed at -1."""
    eigenvalues, eigenvectors = np.linalg.eigh(error[1:, 1:])
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=1.0)
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    solution = range_basis @ (error[0, 1:] @ range_basis / eigenvalues[is_nonzero])
    return (
        solution
        + null_basis
        @ np.linalg.lstsq(
            null_basis.T @ norm[1:, 1:] @ null_basis,
            (norm[0, 1:] - solution @ norm[1:, 1:]) @ null_basis,
        )[0]
    )


def fit_with_categories(
    split: Split, features: Sequence[str], categorical_cols: Sequence[str], label: str
) -> CategoricalModel:
    """Fit on the training rows, using levels from the full table. Levels unseen in training get weight 0."""
    train_df = drop_incomplete(split.train, [*features, label])
    scaler = fit_scaler(train_df, features, "z-score")
    levels = index_categories(split.rows, categorical_cols).where(col("level_no") > 0)
    cardinalities = dict.fromkeys(categorical_cols, 0) | dict(
        levels.groupBy("column_name").count().collect()
    )
    eliminated_col = max(cardinalities, key=cardinalities.get)
    del cardinalities[eliminated_col]
    # The dense terms are the label, the constant 1, the features and the indicators of the other columns.
    numeric_cols = [
        column(label).cast("double"),
        lit(1.0),
        *map(scaler.scaled, features),
    ]
    n_terms = len(numeric_cols) + sum(cardinalities.values())
    if n_terms > MAX_DENSE_TERMS:
        raise ValueError(
            f"Only one category column may have over {MAX_DENSE_TERMS} levels; the others have {cardinalities}"
        )
    levels = levels.withColumn(
        "term_no", _build_term_index(cardinalities, len(numeric_cols))
    )
    encoded_df = _encode_sparse_rows(train_df, numeric_cols, levels, cardinalities)

    gram = RowBlocks.of(encoded_df.select("_terms", "_values")).sum(
        partial(_compute_gram_matrix, n_terms), (n_terms, n_terms)
    )
    n_rows = max(gram[1, 1], 1.0)
    eliminated_levels = levels.where(col("column_name") == eliminated_col)
    level_stats = checkpoint(
        eliminated_levels.join(
            _compute_level_means(encoded_df, eliminated_col, n_rows).where("share < 1"),
            "category",
            "left",
        )
    )
    observed_levels = RowBlocks(
        level_stats.where("share > 0").select("share", "means"),
        partial(_densify_means, n_terms),
    )
    between, eliminated_norm = observed_levels.sum(
        _compute_between_level_moments, (2, n_terms, n_terms)
    )

    means = gram[1] / n_rows
    stddevs = np.sqrt(np.maximum(np.diag(gram) / n_rows - means**2, 0))
    active_terms = np.flatnonzero((np.arange(n_terms) < 2) | (stddevs > 0))
    standardise = np.eye(n_terms)[active_terms]
    standardise[2:, 1] = -means[active_terms[2:]]
    standardise[2:] /= stddevs[active_terms[2:], None]
    within, norm = (
        standardise @ form @ standardise.T
        for form in (gram / n_rows - between, eliminated_norm)
    )
    effects = (
        np.append(-1, _solve_min_norm(within, norm + np.diag(active_terms >= 2)))
        @ standardise
    )

    weights = dict(zip(features, (effects * stddevs)[2:].tolist()))
    fitted_levels = _compute_level_coefficients(
        levels.where(col("column_name") != eliminated_col),
        level_stats,
        effects,
        stddevs,
    )
    return CategoricalModel(
        LinearModel(float(means[0]), weights, scaler),
        categorical_cols,
        fitted_levels,
        effects[1] - means[0],
    )


def _compute_level_coefficients(
    dense_df: DataFrame,
    eliminated_df: DataFrame,
    effects: np.ndarray,
    stddevs: np.ndarray,
) -> DataFrame:
    """Compute each level's ``effect`` and ``weight``. The label's effect is -1, so a weighted sum is a negated residual."""
    effect_by_term = lit(effects)
    stddev_by_term = lit(stddevs)
    share = col("share")
    mean_residual = aggregate(
        "means",
        lit(0.0),
        lambda acc, entry: acc - entry["mean"] * effect_by_term[entry["term"]],
    )
    level_groups = [
        (dense_df, effect_by_term[col("term_no")], stddev_by_term[col("term_no")]),
        (
            eliminated_df,
            zeroifnull(mean_residual),
            zeroifnull(sqrt(share * (1 - share))),
        ),
    ]
    dense_coefficients, eliminated_coefficients = (
        levels.select(
            "column_name",
            "category",
            (effect * stddev).alias("weight"),
            effect.alias("effect"),
        )
        for levels, effect, stddev in level_groups
    )
    return checkpoint(dense_coefficients.union(eliminated_coefficients))
