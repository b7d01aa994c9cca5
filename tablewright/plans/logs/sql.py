"""DuckDB equivalents of the log queries expressible in SQL, run against views named after the source tables."""

REGRESSION_METRICS = """
SELECT model, split_name, count(*) AS n_rows,
       avg(pow(actual - predicted, 2)) AS mse, avg(abs(actual - predicted)) AS mae,
       if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
FROM regressor_log WHERE isfinite(actual) AND isfinite(predicted) AND split_name IS NOT NULL
GROUP BY model, split_name
"""

CONFUSION_AGGREGATES = """
count(*) FILTER (target = 1 AND predicted = 1) AS tp, count(*) FILTER (target = 0 AND predicted = 1) AS fp,
count(*) FILTER (target = 1 AND predicted = 0) AS fn, count(*) FILTER (target = 0 AND predicted = 0) AS tn,
(tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
"""

CLASSIFICATION_METRICS = f"""
SELECT model, {CONFUSION_AGGREGATES}
FROM classifier_log WHERE target IS NOT NULL AND predicted IS NOT NULL GROUP BY model
"""

_SCORED = "(SELECT * FROM classifier_log WHERE target IS NOT NULL AND NOT isnan(score))"

ROC_AUC = f"""
SELECT model, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       (sum(place * target) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2
                    AS place
      FROM {_SCORED})
GROUP BY model
"""

ROC_CURVE_POINTS = f"""
WITH steps AS (SELECT model, score, sum(1 - target) AS negatives, sum(target) AS positives FROM {_SCORED} GROUP BY ALL),
     corners AS (
         SELECT model, score, sum(negatives) OVER falling / nullif(sum(negatives) OVER (PARTITION BY model), 0) AS fpr,
                sum(positives) OVER falling / nullif(sum(positives) OVER (PARTITION BY model), 0) AS tpr
         FROM steps WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
         QUALIFY fpr + tpr IS NOT NULL AND (row_number() OVER falling = 1
                 OR [negatives, positives] IS DISTINCT FROM lead([negatives, positives]) OVER falling))
SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC) AS point_no, score AS threshold, fpr, tpr
FROM corners
UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM corners
"""

MODEL_LEADERBOARD = f"""
SELECT model, accuracy, roc_auc,
       if(accuracy IS NULL, NULL, row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model DESC))::INT
           AS accuracy_rank,
       if(roc_auc IS NULL, NULL, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model DESC))::INT
           AS auc_rank
FROM (SELECT DISTINCT model FROM classifier_log)
LEFT JOIN ({CLASSIFICATION_METRICS}) USING (model) LEFT JOIN ({ROC_AUC}) USING (model)
"""
