"""Schema-agnostic DataFrame operators, independent of the jobs that use them.

- Descriptive statistics: ``profile``, ``frequencies``, ``quantiles``, ``correlation`` (with ``concordance``),
  ``distributions``, ``scatter`` and ``spatial``.
- Preprocessing: ``csv_lines``, ``imputation``, ``outliers``, ``encoding``, ``scaling`` and ``splits``.
- Model evaluation: ``metrics``, ``roc`` and ``calibration``.
- Shared utilities for large or skewed data: ``ordered``, ``joins``, ``sampling`` and ``partitioning``.

Operators that need input statistics compute them eagerly when called. The returned DataFrames are lazy.
"""
