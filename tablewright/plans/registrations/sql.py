"""DuckDB SQL equivalents of the registration queries, run against views named after the source tables."""

from tablewright.plans.registrations.columns import NUMERIC_COLUMNS

_TEXT_COLUMNS = (
    "vin_prefix",
    "county",
    "city",
    "state_code",
    "make",
    "model",
    "ev_type",
    "incentive_status",
    "vehicle_location",
    "electric_utility",
)
_DOUBLE_COLUMNS = (
    "postal_code",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "census_tract",
)
_DATA_COLUMNS = (*NUMERIC_COLUMNS, *_TEXT_COLUMNS)


def _format_and_join(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    return separator.join(template.format(column) for column in columns)


_NAN_TO_NULL_ROWS = f"(SELECT * REPLACE ({_format_and_join('if(isnan({0}), NULL, {0}) AS {0}', _DOUBLE_COLUMNS)}) FROM ev_registrations)"
_ROW_NULL_COUNT = _format_and_join("({0} IS NULL)::INT", _DATA_COLUMNS, " + ")

COMPLETE_REGISTRATIONS = (
    f"SELECT * FROM {_NAN_TO_NULL_ROWS} WHERE {_ROW_NULL_COUNT} = 0"
)
_COMPLETE_ROWS = f"({COMPLETE_REGISTRATIONS})"


def _unpivot_numeric_sql(relation: str) -> str:
    """Build a subquery that unpivots the non-null numeric values to (row_id, column_name, v)."""
    double_casts = _format_and_join("{0}::DOUBLE AS {0}", NUMERIC_COLUMNS)
    return f"""(
UNPIVOT (SELECT row_id, {double_casts} FROM {relation}) ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE v)"""


def _profile_sql(table: str, relation: str) -> str:
    return f"""
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       if(data_type = 'VARCHAR', 'string', lower(data_type)) AS data_type,
       if(data_type = 'VARCHAR', 'categorical', 'numerical') AS kind,
       (SELECT count(*) FROM {table}) AS n_rows, (count(*) OVER ())::INT AS n_columns, n_present
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {relation}) ON COLUMNS(*) INTO NAME column_name VALUE n_present)
JOIN information_schema.columns USING (column_name)
WHERE table_name = '{table}'
"""


TABLE_PROFILE = " UNION ALL ".join(
    [
        _profile_sql("ev_registrations", _NAN_TO_NULL_ROWS),
        *(_profile_sql(table, table) for table in ("car_listings", "priced_cars")),
    ]
)

TABLE_COMPLETENESS = f"""
SELECT table_name, n_rows, count(*)::INT AS n_columns, sum(n_rows - n_present)::BIGINT AS missing_cells,
       missing_cells = 0 AS is_complete
FROM ({TABLE_PROFILE}) WHERE ordinal > 1 GROUP BY table_name, n_rows
"""

MISSING_REPORT = f"""
SELECT column_name, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS percent_missing
FROM ({_profile_sql("ev_registrations", _NAN_TO_NULL_ROWS)}) WHERE n_present < n_rows
"""

SUMMARY_STATS = f"""
SELECT column_name, count(v) AS n_rows, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS stddev
FROM unnest({list(NUMERIC_COLUMNS)}) names(column_name) LEFT JOIN {_unpivot_numeric_sql(_COMPLETE_ROWS)} USING (column_name)
GROUP BY column_name
"""

CATEGORY_VALUE_COUNTS = f"""
SELECT column_name, category, count(*) AS n_rows
FROM (UNPIVOT ev_registrations ON {", ".join(_TEXT_COLUMNS)} INTO NAME column_name VALUE category)
GROUP BY ALL
"""


def _column_pairs_sql(relation: str) -> str:
    return f"""(
SELECT a.column_name AS column_a, b.column_name AS column_b, row_id, a.v AS x, b.v AS y
FROM {_unpivot_numeric_sql(relation)} a JOIN {_unpivot_numeric_sql(relation)} b USING (row_id))"""


def _correlation_sql(pairs_subquery: str) -> str:
    columns = list(NUMERIC_COLUMNS)
    return f"""
SELECT column_a, column_b, count(x) AS n_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS coefficient
FROM (SELECT column_a, unnest({columns}) AS column_b FROM unnest({columns}) names(column_a))
LEFT JOIN {pairs_subquery} USING (column_a, column_b)
GROUP BY column_a, column_b
"""


_AVERAGE_RANK = (
    "rank() OVER (PARTITION BY column_a, column_b ORDER BY {0})"
    " + (count(*) OVER (PARTITION BY column_a, column_b, {0}) - 1) / 2 AS {0}"
)
CORR_PEARSON = _correlation_sql(_column_pairs_sql(_NAN_TO_NULL_ROWS))
CORR_SPEARMAN = _correlation_sql(
    f"(SELECT column_a, column_b, {_format_and_join(_AVERAGE_RANK, ('x', 'y'))} FROM {_column_pairs_sql(_NAN_TO_NULL_ROWS)})"
)

STRONG_CORRELATIONS = f"""
SELECT column_a, column_b, coefficient FROM ({_correlation_sql(_column_pairs_sql(_COMPLETE_ROWS))})
WHERE column_a <> column_b AND abs(coefficient) > 0.8
"""

_MIN_MAX = "({0} - min({0}) OVER ()) / coalesce(nullif(max({0}) OVER () - min({0}) OVER (), 0), 1) AS {0}"
_Z_SCORE = "if(min({0}) OVER () = max({0}) OVER (), {0} * 0, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()) AS {0}"
SCALE_MIN_MAX = f"SELECT row_id, {_format_and_join(_MIN_MAX, NUMERIC_COLUMNS)} FROM {_NAN_TO_NULL_ROWS}"
SCALE_Z_SCORE = f"SELECT row_id, {_format_and_join(_Z_SCORE, NUMERIC_COLUMNS)} FROM {_NAN_TO_NULL_ROWS}"

REGISTRATIONS_CLEAN_EXPORT = f"""
SELECT * EXCLUDE (ev_type) REPLACE ({_MIN_MAX.format("electric_range")}), (ev_type = 'PHEV')::INT AS ev_type_phev
FROM {_COMPLETE_ROWS}
"""

_MEAN_FILL = "coalesce({0}::DOUBLE, avg({0}) OVER ()) AS {0}"
_MEDIAN_FILL = "coalesce({0}::DOUBLE, quantile_cont({0}::DOUBLE, 0.5) OVER ()) AS {0}"
_MODE_FILL = (
    "coalesce({0}, (SELECT {0} FROM ev_registrations WHERE {0} IS NOT NULL"
    " GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)) AS {0}"
)
_FORWARD_FILL = "last_value({0} IGNORE NULLS) OVER (ORDER BY row_id) AS {0}"
_BACKWARD_FILL = "last_value({0} IGNORE NULLS) OVER (ORDER BY row_id DESC) AS {0}"


def _impute_sql(numeric_template: str, text_template: str) -> str:
    return f"SELECT * REPLACE ({_format_and_join(numeric_template, NUMERIC_COLUMNS)}, {_format_and_join(text_template, _TEXT_COLUMNS)}) FROM {_NAN_TO_NULL_ROWS}"


IMPUTE_MEAN_MODE = _impute_sql(_MEAN_FILL, _MODE_FILL)
IMPUTE_MEDIAN_FORWARD_FILL = _impute_sql(_MEDIAN_FILL, _FORWARD_FILL)
IMPUTE_MEDIAN_BACKWARD_FILL = _impute_sql(_MEDIAN_FILL, _BACKWARD_FILL)

IMPUTATION_STRATEGY_COMPARISON = " UNION ALL ".join(
    f"""
SELECT '{strategy}' AS strategy, count(*) AS n_rows, {len(_DATA_COLUMNS)} AS n_columns,
       coalesce(sum({_ROW_NULL_COUNT}), 0)::BIGINT AS missing_cells, missing_cells = 0 AS is_complete
FROM ({query})
"""
    for strategy, query in {
        "mean_mode": IMPUTE_MEAN_MODE,
        "median_forward_fill": IMPUTE_MEDIAN_FORWARD_FILL,
        "median_backward_fill": IMPUTE_MEDIAN_BACKWARD_FILL,
        "drop_rows": COMPLETE_REGISTRATIONS,
    }.items()
)

IQR_FILTER = f"""
SELECT row_id, make, model, model_year, electric_range
FROM (SELECT *, quantile_cont(electric_range, 0.25) OVER () AS q1, quantile_cont(electric_range, 0.75) OVER () AS q3
      FROM {_NAN_TO_NULL_ROWS})
WHERE electric_range BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

COMBINE_CATEGORIES = f"""
SELECT * EXCLUDE (make, model, county, city), make || '_' || model AS make_model, county || '_' || city AS county_city
FROM {_NAN_TO_NULL_ROWS}
"""

ONE_HOT_MAKE_MODEL = """
SELECT row_id, source_column, (dense_rank() OVER (PARTITION BY source_column ORDER BY category) - 1)::INT AS level_no,
       source_column || '_' || category AS indicator
FROM (UNPIVOT ev_registrations ON make, model INTO NAME source_column VALUE category)
QUALIFY level_no > 0
"""


def _top_k_sql(group_keys: str, k: int, relation: str = _COMPLETE_ROWS) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, {group_keys}))::INT AS rank_no, {group_keys}, count(*) AS n_vehicles
FROM {relation} GROUP BY {group_keys} QUALIFY rank_no <= {k}
"""


_TOP_MODELS = _top_k_sql("make, model", 15)
_OTHER_MODELS = f"""
SELECT (count(*) + 1)::INT AS rank_no, 'Other Models' AS make, '' AS model,
       ((SELECT count(*) FROM {_COMPLETE_ROWS}) - coalesce(sum(n_vehicles), 0))::BIGINT AS n_vehicles
FROM ({_TOP_MODELS})
"""
MODEL_POPULARITY_SHARE = f"""
SELECT rank_no, make, model, make || ': ' || if(model = '', ' ', model) AS label, n_vehicles,
       100 * n_vehicles / nullif(sum(n_vehicles) OVER (), 0) AS percent_share
FROM (({_TOP_MODELS}) UNION ALL ({_OTHER_MODELS}))
"""

TOP_CITIES = _top_k_sql("city", 10)

TOP_CITY_MAKE_CROSSTAB = f"""
WITH in_cities AS (SELECT * FROM {_COMPLETE_ROWS} WHERE city IN (SELECT city FROM ({TOP_CITIES}))),
     cells AS (SELECT city, make, count(*) AS n FROM in_cities
               WHERE make IN (SELECT make FROM ({_top_k_sql("make", 15, "in_cities")})) GROUP BY ALL)
SELECT city, make, coalesce(n, 0) AS n_vehicles
FROM (SELECT city, unnest((SELECT list(DISTINCT make) FROM cells)) AS make FROM (SELECT DISTINCT city FROM cells))
LEFT JOIN cells USING (city, make)
"""

ROWS_OF_TOP_MAKES = f"SELECT * FROM {_COMPLETE_ROWS} WHERE make IN (SELECT make FROM ({_top_k_sql('make', 5)}))"
MODEL_YEAR_COUNTS = (
    f"SELECT model_year, count(*) AS n_vehicles FROM {_COMPLETE_ROWS} GROUP BY ALL"
)
TOP_MAKE_TREND = f"SELECT model_year, make, count(*) AS n_vehicles FROM ({ROWS_OF_TOP_MAKES}) GROUP BY ALL"

REGION_VEHICLE_COUNTS = f"""
SELECT region_id, region_name, boundary, coalesce(n, -10000) AS vehicle_count
FROM county_subdivisions LEFT JOIN (SELECT city, count(*) AS n FROM {_COMPLETE_ROWS} GROUP BY city) ON city = region_name
"""

VEHICLE_POINTS = rf"""
WITH tokens AS (
    SELECT row_id, [trim(token, '()') FOR token IN regexp_extract_all(vehicle_location, '[^\s\v\x85\pZ]+')] AS parts
    FROM {_COMPLETE_ROWS}),
numbers AS (
    SELECT row_id, [if(regexp_full_match(part, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(part AS DOUBLE), NULL)
                    FOR part IN parts[2:3]] AS xy
    FROM tokens)
SELECT row_id, if(isfinite(xy[1]) AND isfinite(xy[2]), xy[1], NULL) AS longitude,
       if(longitude IS NULL, NULL, xy[2]) AS latitude
FROM numbers
"""

HISTOGRAMS = f"""
WITH plotted AS (SELECT * FROM {_unpivot_numeric_sql(_NAN_TO_NULL_ROWS)} WHERE column_name IN ('electric_range', 'model_year')),
     spans AS (SELECT column_name, if(min(v) = max(v), 0.5, 0) AS padding,
                      min(v) - padding AS lo, max(v) + padding AS hi
               FROM plotted GROUP BY column_name),
     counts AS (SELECT column_name, least(19, floor((v - lo) * 20 / (hi - lo))) AS bin_no, count(*) AS n
                FROM plotted JOIN spans USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 20 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 20 AS upper_edge, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(20)) AS bin_no FROM spans) LEFT JOIN counts USING (column_name, bin_no)
"""

_BOX_PLOT_ROWS = f"""(
WITH grouped AS (
    UNPIVOT (SELECT row_id, electric_range AS v, make, legislative_district::HUGEINT::VARCHAR AS legislative_district
             FROM {_NAN_TO_NULL_ROWS} WHERE electric_range IS NOT NULL)
    ON make, legislative_district INTO NAME group_column VALUE group_value),
boxes AS (
    SELECT group_column, group_value,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM grouped GROUP BY ALL)
SELECT *, v < q1 - 1.5 * (q3 - q1) AS is_low, v > q3 + 1.5 * (q3 - q1) AS is_high
FROM grouped JOIN boxes USING (group_column, group_value))"""

BOX_STATS = f"""
SELECT group_column, group_value, count(*) AS n_rows, q1, median, q3,
       least(q1, min(v) FILTER (NOT is_low)) AS whisker_low, greatest(q3, max(v) FILTER (NOT is_high)) AS whisker_high,
       count(*) FILTER (is_low OR is_high) AS n_outliers
FROM {_BOX_PLOT_ROWS} GROUP BY group_column, group_value, q1, median, q3
"""

BOX_OUTLIERS = f"""
SELECT group_column, row_id, group_value, v AS electric_range, if(is_low, 'low', 'high') AS side
FROM {_BOX_PLOT_ROWS} WHERE is_low OR is_high
"""

SCATTER_PAIRS = f"""
SELECT column_a AS x_column, column_b AS y_column, x, y, count(*) AS n_rows FROM {_column_pairs_sql(_NAN_TO_NULL_ROWS)}
WHERE column_a || ' ' || column_b IN ('model_year electric_range', 'electric_range base_msrp', 'model_year base_msrp')
GROUP BY ALL
"""

REGISTRATIONS_EXPLORATION_REPORT = f"""
SELECT 'summary' AS section, column_name AS item, unnest(['mean', 'median', 'stddev']) AS detail,
       unnest([mean, median, stddev]) AS figure
FROM ({SUMMARY_STATS})
UNION ALL SELECT 'correlation', column_a, column_b, coefficient FROM ({_correlation_sql(_column_pairs_sql(_COMPLETE_ROWS))})
          WHERE column_a <> column_b
UNION ALL SELECT 'models', make, model, n_vehicles FROM ({_TOP_MODELS})
UNION ALL SELECT 'other_models', '', '', n_vehicles FROM ({_OTHER_MODELS})
UNION ALL SELECT 'cities', city, '', n_vehicles FROM ({TOP_CITIES})
UNION ALL SELECT 'city_makes', city, make, n_vehicles FROM ({TOP_CITY_MAKE_CROSSTAB}) WHERE n_vehicles > 0
UNION ALL SELECT 'years', model_year::VARCHAR, '', n_vehicles FROM ({MODEL_YEAR_COUNTS})
UNION ALL SELECT 'year_makes', model_year::VARCHAR, make, n_vehicles FROM ({TOP_MAKE_TREND})
"""
