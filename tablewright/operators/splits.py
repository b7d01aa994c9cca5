"""Deterministic train, validation and test splits and cross-validation folds with exact sizes.

Rows are ordered pseudo-randomly by the MD5 digest of '<seed>:<key>', and each split or fold is a digest range.
Digests are uniformly distributed, so a prefix histogram finds the digest at any rank in two passes over just
the key column. Rows are then assigned by comparing with constants, so the table is never sorted or shuffled.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, md5, when

from tablewright.functions.columns import column, require_columns, with_columns_once
from tablewright.sources.scratch import checkpoint

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLIT, FOLD = "split_name", "fold_no"
MAX_STRATA = 100

DIGITS_PER_PASS = 3
_DIGEST_LENGTH = 32
_DIGEST_UPPER_BOUND = "g"


@dataclass(frozen=True)
class Split:
    """A table with a ``split_name`` column and, if folds were requested, a ``fold_no`` on its training rows."""

    rows: DataFrame
    key: str
    sizes: Mapping[str, int]
    n_folds: int

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where(col(SPLIT) == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test rows, used for the final evaluation."""
        return self.rows.where(col(SPLIT) == TEST)

    @property
    def held_out(self) -> DataFrame:
        """The validation and test rows."""
        return self.rows.where(col(SPLIT) != TRAIN)


def _extend_prefix(prefixes: set[str]) -> Column:
    """Return the digest's matching prefix extended by ``DIGITS_PER_PASS`` digits, or null if none matches."""
    digest = col("digest")
    return coalesce(
        *(
            when(
                digest.startswith(prefix),
                digest.substr(1, len(prefix) + DIGITS_PER_PASS),
            )
            for prefix in prefixes
        )
    )


class _DigestCounts:
    """Histogram of row counts by stratum and digest prefix, refined only around the requested ranks."""

    def __init__(self, digests_df: DataFrame):
        self._digests = digests_df
        self._counts: dict[str, Counter] = {}
        self._refine(digests_df, {""})

    def sizes(self, start: str = "") -> Counter:
        """Count the rows in each stratum whose digest is at or above the boundary ``start``."""
        sizes: Counter = Counter()
        for prefix, counts in self._counts.items():
            if prefix >= start:
                sizes.update(counts)
        return sizes

    def cuts(self, target_ranks: Sequence[tuple[Sequence[Hashable], int]]) -> list[str]:
        """For each (strata, rank), return a boundary string with exactly ``rank`` digests of those strata below it."""
        digests_df = self._digests
        while True:
            candidates = [
                self._prefix_at(strata, rank) for strata, rank in target_ranks
            ]
            inexact_prefixes = {
                prefix for prefix, is_exact in candidates if not is_exact
            }
            if not inexact_prefixes:
                return [prefix for prefix, _ in candidates]
            if max(
                self._counts[prefix].total() for prefix in inexact_prefixes
            ) > 16 ** (DIGITS_PER_PASS - 1):
                # These prefixes may need more than one further pass, so checkpoint their rows for reuse.
                digests_df = checkpoint(
                    digests_df.where(_extend_prefix(inexact_prefixes).isNotNull())
                )
            self._refine(digests_df, inexact_prefixes)

    def _prefix_at(self, strata: Sequence[Hashable], rank: int) -> tuple[str, bool]:
        prefixes = sorted(self._counts)
        cumulative_counts = [
            0,
            *accumulate(
                sum(self._counts[prefix][stratum] for stratum in strata)
                for prefix in prefixes
            ),
        ]
        if rank >= cumulative_counts[-1]:
            return _DIGEST_UPPER_BOUND, True
        index = bisect_right(cumulative_counts, rank) - 1
        # Rows with duplicate keys have identical digests and cannot be split further.
        return (
            prefixes[index],
            cumulative_counts[index] == rank or len(prefixes[index]) == _DIGEST_LENGTH,
        )

    def _refine(self, digests_df: DataFrame, prefixes: set[str]) -> None:
        extended_df = digests_df.select(
            _extend_prefix(prefixes).alias("prefix"), "stratum"
        ).dropna(subset=["prefix"])
        # This limit can only be exceeded with more than MAX_STRATA strata, which raises below.
        max_rows = len(prefixes) * 16**DIGITS_PER_PASS * MAX_STRATA
        histogram = (
            extended_df.groupBy("prefix", "stratum")
            .count()
            .limit(max_rows + 1)
            .toArrow()
        )
        if len(histogram["stratum"].unique()) > MAX_STRATA:
            raise ValueError(f"Folds can be stratified by at most {MAX_STRATA} classes")
        for prefix in prefixes:
            self._counts.pop(prefix, None)
        for prefix, stratum, count in zip(*histogram.to_pydict().values()):
            self._counts.setdefault(prefix, Counter())[stratum] = count


def _bucketize_digest(
    digest: Column, boundaries: Sequence[str], labels: Sequence
) -> Column:
    """Return the label of the bucket that contains the digest, given ascending bucket boundaries."""
    label_expr = when(lit(False), None)
    for boundary, label in zip(boundaries, labels):
        label_expr = label_expr.when(digest < boundary, label)
    return label_expr.otherwise(labels[-1])


def _fold_start_ranks(n_rows: int, n_train: int, n_folds: int) -> list[int]:
    """Return the start rank of each fold after the first; earlier folds get one extra row when sizes are uneven."""
    return [
        n_rows - n_train + fold * (n_train // n_folds) + min(fold, n_train % n_folds)
        for fold in range(1, n_folds)
    ]


def _assign_folds(
    counts: _DigestCounts,
    digest: Column,
    stratum: Column,
    train_start: str,
    n_folds: int,
) -> Column:
    """Assign each stratum's training rows to folds by contiguous digest range."""
    sizes = counts.sizes()
    train_sizes = counts.sizes(train_start)
    start_ranks = {
        value: _fold_start_ranks(sizes[value], n_train, n_folds)
        for value, n_train in train_sizes.items()
    }
    boundaries = iter(
        counts.cuts(
            [([value], rank) for value, ranks in start_ranks.items() for rank in ranks]
        )
    )
    fold_no = when(digest < train_start, lit(None).cast("int"))
    for value in train_sizes:
        stratum_boundaries = [next(boundaries) for _ in range(1, n_folds)]
        fold_no = fold_no.when(
            stratum.eqNullSafe(value),
            _bucketize_digest(digest, stratum_boundaries, range(n_folds)),
        )
    return fold_no


def split_rows(
    df: DataFrame,
    key: str,
    test_share: float = 0.2,
    validation_share: float = 0.0,
    n_folds: int = 0,
    stratify_folds_by: str | None = None,
    seed: int = 42,
) -> Split:
    """Assign every row, identified by the unique ``key``, to a split and optionally to a fold.

    The test split takes ``test_share`` of all rows, and the validation split ``validation_share`` of the
    rest, both rounded up. Training rows are divided into ``n_folds`` folds, stratified by ``stratify_folds_by`` if set.
    """
    require_columns(df, [key, *([stratify_folds_by] if stratify_folds_by else [])])
    if not (0 <= test_share <= 1 and 0 <= validation_share <= 1) or n_folds < 0:
        raise ValueError(
            "Shares must lie between 0 and 1, and the number of folds cannot be negative"
        )
    hashed_df = with_columns_once(
        df, {"_digest": md5(concat(lit(f"{seed}:"), column(key).cast("string")))}
    )
    digest = col("_digest")
    stratum = column(stratify_folds_by) if stratify_folds_by else lit(0)
    counts = _DigestCounts(
        hashed_df.select(digest.alias("digest"), stratum.alias("stratum"))
    )

    stratum_sizes = counts.sizes()
    n_rows = stratum_sizes.total()
    n_test = math.ceil(n_rows * Fraction(test_share).limit_denominator())
    n_validation = math.ceil(
        (n_rows - n_test) * Fraction(validation_share).limit_denominator()
    )
    split_sizes = {
        TRAIN: n_rows - n_test - n_validation,
        VALIDATION: n_validation,
        TEST: n_test,
    }
    ranks = [n_test, n_test + n_validation]
    if len(stratum_sizes) == 1:
        # With one stratum the fold ranks are already known, so resolve them in the same passes as the splits.
        ranks += _fold_start_ranks(n_rows, split_sizes[TRAIN], n_folds)
    boundaries = counts.cuts([(list(stratum_sizes), rank) for rank in ranks])[:2]
    assignment_exprs = {
        SPLIT: _bucketize_digest(digest, boundaries, [TEST, VALIDATION, TRAIN])
    }
    if n_folds:
        assignment_exprs[FOLD] = _assign_folds(
            counts, digest, stratum, boundaries[-1], n_folds
        )
    return Split(
        hashed_df.withColumns(assignment_exprs).drop("_digest"),
        key,
        split_sizes,
        n_folds,
    )
