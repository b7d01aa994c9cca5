"""DuckDB equivalents of the price queries expressible in SQL, run against views named after the source tables."""

from itertools import combinations_with_replacement

from tablewright.plans.prices.design import FEATURES

_SPLIT = """(
SELECT *, row_number() OVER (ORDER BY md5('42:' || car_id), car_id) AS place, count(*) OVER () AS n,
       ceil(n / 5) AS n_test,
       CASE WHEN place <= n_test THEN 'test' WHEN place <= n_test + ceil((n - n_test) / 4) THEN 'validation'
            ELSE 'train' END AS split_name
FROM priced_cars)"""

SPLIT_THREE_WAY = f"SELECT car_id, split_name FROM {_SPLIT}"

KFOLD_ASSIGN = f"""
SELECT car_id, (ntile(5) OVER (ORDER BY place) - 1)::INT AS fold_no FROM {_SPLIT} WHERE split_name = 'train'
"""

_TRAIN_WINDOW = "FILTER (split_name = 'train') OVER ()"
_SCALED_FEATURES = ", ".join(
    f"({feature} - avg({feature}) {_TRAIN_WINDOW}) / coalesce(nullif(stddev_pop({feature}) {_TRAIN_WINDOW}, 0), 1) AS {feature}"
    for feature in FEATURES
)
SCALED_DESIGN_MATRIX = f"SELECT car_id, split_name, 1::DOUBLE AS bias, {_SCALED_FEATURES}, price_z FROM {_SPLIT}"

_POLYNOMIAL_TERMS = ", ".join(
    " * ".join(["1::DOUBLE", *factors])
    for degree in range(4)
    for factors in combinations_with_replacement(FEATURES, degree)
)
POLYNOMIAL_FEATURES = (
    f"SELECT car_id, [{_POLYNOMIAL_TERMS}] AS terms, price_z FROM priced_cars"
)
