"""Regression and binary classification.

Every pass over the data is a Spark job. Only fixed-size samples and statistics whose size depends on the
model are collected to the driver.

- Least-squares models: ``linear`` and ``polynomial`` are fitted from ``moments``; ``categorical`` adds indicators.
- Iterative fits start from a ``training`` set, which caches its rows as ``blocks``.
- ``margins`` (logistic regression and SVM) and ``svr`` minimise one of the ``losses`` with ``newton``, optionally
  on features from ``kernels``. ``quadratics`` solves the small systems that arise in all of these.
- ``boosting`` and ``forest`` find splits using histograms from ``binning``; ``trees`` stores the forest's nodes.
- ``knn`` votes over the join in ``neighbours``, which is keyed by ``cells`` and compares ``distances`` in ``tiles``.
  ``approximate_neighbours`` probes a fixed number of cells instead.
"""
