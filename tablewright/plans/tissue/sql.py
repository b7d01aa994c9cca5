"""DuckDB equivalents of the tissue queries expressible in SQL, run against views named after the source tables."""

from tablewright.plans.tissue.samples import FEATURE_NAMES

_FEATURE_COLUMNS_SQL = ", ".join(
    f"features[{index}] AS {name}" for index, name in enumerate(FEATURE_NAMES, start=1)
)
LABELLED_FEATURE_TABLE = (
    f"SELECT sample_id, {_FEATURE_COLUMNS_SQL}, target FROM cell_samples"
)

_EXPLORED_FEATURE_VALUES = """(
SELECT sample_id, target, feature, place, features[place] AS v
FROM (SELECT *, unnest([1, 2, 5, 9]) AS place,
             unnest(['mean_radius', 'mean_texture', 'mean_smoothness', 'mean_symmetry']) AS feature
      FROM cell_samples))"""

CLASS_PAIR_POINTS = f"""
SELECT sample_id, a.feature AS x_column, b.feature AS y_column, a.v AS x, b.v AS y, a.target
FROM {_EXPLORED_FEATURE_VALUES} a JOIN {_EXPLORED_FEATURE_VALUES} b USING (sample_id) WHERE a.place < b.place
"""

CLASS_DENSITY = f"""
WITH curves AS (SELECT feature, target, stddev_samp(v) * pow(count(*), -0.2) AS h,
                       min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
                FROM {_EXPLORED_FEATURE_VALUES} GROUP BY feature, target HAVING min(v) < max(v)),
     grid AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x
              FROM (SELECT *, unnest(range(200)) AS point_no FROM curves))
SELECT feature, target, point_no::INT AS point_no, x, h AS bandwidth,
       sum(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) / (SELECT count(*) FROM cell_samples) AS density
FROM grid JOIN {_EXPLORED_FEATURE_VALUES} USING (feature, target) GROUP BY feature, target, point_no, x, h
"""

SPLIT_TRAIN_TEST = """
SELECT sample_id, target,
       if(row_number() OVER (ORDER BY md5('42:' || sample_id), sample_id) <= ceil(count(*) OVER () / 5),
          'test', 'train') AS split_name
FROM cell_samples
"""

STRATIFIED_FOLD_ASSIGN = f"""
SELECT sample_id, target,
       (ntile(5) OVER (PARTITION BY target ORDER BY md5('42:' || sample_id), sample_id) - 1)::INT AS fold_no
FROM ({SPLIT_TRAIN_TEST}) WHERE split_name = 'train'
"""
