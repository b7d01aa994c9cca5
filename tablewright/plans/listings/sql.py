"""DuckDB SQL equivalents of the listing queries, run against views named after the source tables."""

_SPECIFICATIONS = "engine_capacity, cylinder, horse_power, top_speed, num_seats"
_TRIMMED_COLUMNS = ("top_speed", "horse_power", "engine_capacity", "price_z")


def _parse_double_sql(expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"if({is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


def _strip_whitespace_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def _parse_bigint_sql(column: str) -> str:
    return f"if({_parse_double_sql(_strip_whitespace_sql(column))} % 1 = 0, try_cast({_strip_whitespace_sql(column)} AS BIGINT), NULL) AS {column}"


def _snap_cylinders_sql(expr: str) -> str:
    return f"""CASE WHEN {expr} <= 5 THEN 4 WHEN {expr} <= 7 THEN 6
                    WHEN {expr} <= 10 THEN 8 WHEN {expr} > 10 THEN 12 END"""


_PARSED = rf"""(
WITH read AS (
    SELECT listing_id, car_name, brand, country, {_parse_bigint_sql("cylinder")}, {_parse_bigint_sql("horse_power")}, {_parse_bigint_sql("top_speed")},
           try_cast(regexp_extract(seats, '^(\d+) Seater$', 1) AS BIGINT) AS num_seats,
           {_parse_double_sql(_strip_whitespace_sql("engine_capacity"))} AS size, regexp_extract_all(price, '[^\s\v\x85\pZ]+') AS tokens
    FROM car_listings)
SELECT *, printf('%.1f', if(size > 1000, size / 1000, size))::DOUBLE AS engine_capacity,
       if(len(tokens) = 2 AND length(tokens[1]) = 3, {_parse_double_sql("replace(tokens[2], ',', '')")}, NULL) AS amount,
       if(amount IS NULL, NULL, tokens[1]) AS currency,
       amount * CASE WHEN currency IN ('AED', 'QAR', 'SAR') THEN 0.27 WHEN currency = 'BHD' THEN 2.65
                     WHEN currency = 'EGP' THEN 0.032 WHEN currency = 'KWD' THEN 3.3 WHEN currency = 'OMR' THEN 2.6
                     WHEN currency = 'USD' THEN 1 END AS price_usd
FROM read)"""

_IMPUTED = f"""(
SELECT * REPLACE (
           coalesce(engine_capacity, round_even(avg(engine_capacity) OVER (), 0)) AS engine_capacity,
           coalesce(cylinder, {_snap_cylinders_sql("round_even(avg(cylinder) OVER (), 0)")}) AS cylinder,
           coalesce(horse_power, round_even(avg(horse_power) OVER (), 0)::BIGINT) AS horse_power,
           coalesce(top_speed, trunc(avg(top_speed) OVER ())::BIGINT) AS top_speed,
           coalesce(num_seats, trunc(avg(num_seats) OVER ())::BIGINT) AS num_seats),
       (price_usd - avg(price_usd) OVER ()) / nullif(stddev_samp(price_usd) OVER (), 0) AS price_z
FROM {_PARSED})"""


def _outlier_flags_sql(n_steps: int) -> str:
    """Build a subquery of all listings with the quartiles and a ``passed_<step>`` flag for each IQR filter step."""
    if not n_steps:
        return f"(SELECT *, amount IS NOT NULL AS passed_0 FROM {_IMPUTED})"
    value = f"if(passed_{n_steps - 1}, {_TRIMMED_COLUMNS[n_steps - 1]}, NULL)::DOUBLE"
    q1 = f"q1_{n_steps}"
    q3 = f"q3_{n_steps}"
    return f"""(
SELECT *, coalesce({value} BETWEEN {q1} - 1.5 * ({q3} - {q1}) AND {q3} + 1.5 * ({q3} - {q1}), false) AS passed_{n_steps}
FROM (SELECT *, quantile_cont({value}, 0.25) OVER () AS {q1}, quantile_cont({value}, 0.75) OVER () AS {q3}
      FROM {_outlier_flags_sql(n_steps - 1)}))"""


SPLIT_PRICE_TEXT = f"SELECT listing_id, currency, amount FROM {_PARSED}"
CONVERT_PRICES = f"SELECT listing_id, currency, amount, price_usd, price_z FROM {_IMPUTED} WHERE amount IS NOT NULL"
PARSE_LISTING_SPECS = f"SELECT listing_id, {_SPECIFICATIONS} FROM {_PARSED}"
IMPUTE_LISTING_SPECS = f"SELECT listing_id, {_SPECIFICATIONS} FROM {_IMPUTED}"

SNAP_CYLINDERS = f"""
SELECT *, {_snap_cylinders_sql("cylinder")} AS snapped
FROM (SELECT listing_id, {_parse_double_sql(_strip_whitespace_sql("cylinder"))} AS cylinder FROM car_listings)
"""

IQR_CHAIN_AUDIT = f"WITH marked AS {_outlier_flags_sql(4)}" + " UNION ALL ".join(f"""
SELECT {step} AS step_no, '{column}' AS column_name, count(*) FILTER (passed_{step - 1}) AS rows_in,
       max(q1_{step}) AS q1, max(q3_{step}) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (passed_{step}) AS rows_out
FROM marked
""" for step, column in enumerate(_TRIMMED_COLUMNS, start=1))

LISTINGS_CLEAN_EXPORT = f"""
SELECT listing_id, car_name, engine_capacity, cylinder, horse_power, top_speed, brand, country, num_seats, price_z
FROM {_outlier_flags_sql(4)} WHERE passed_4
"""

LISTING_OUTCOMES = f"""
SELECT listing_id, country, {_SPECIFICATIONS}, price_z,
       CASE WHEN NOT passed_0 THEN 'no_price' WHEN NOT passed_1 THEN 'top_speed' WHEN NOT passed_2 THEN 'horse_power'
            WHEN NOT passed_3 THEN 'engine_capacity' WHEN price_usd IS NULL THEN 'unknown_currency'
            WHEN NOT passed_4 THEN 'price_z' ELSE 'kept' END AS outcome
FROM {_outlier_flags_sql(4)}
"""

LISTING_LOSSES_BY_MARKET = f"SELECT country, outcome, count(*) AS n_listings FROM ({LISTING_OUTCOMES}) GROUP BY ALL"
