"""DuckDB reference queries for each stream's output after all input is processed, over views named after the tables."""

from tablewright.plans.exports.sql import VALIDATED_LINES
from tablewright.plans.listings.sql import LISTING_OUTCOMES
from tablewright.plans.logs.sql import CONFUSION_AGGREGATES
from tablewright.plans.registrations.sql import COMPLETE_REGISTRATIONS

FILE_QUALITY = f"""
SELECT file_name, count(*) FILTER (is_skipped) AS n_skipped, count(reason) AS n_rejected,
       count(*) FILTER (is_accepted) AS n_accepted, count(*) FILTER (is_accepted AND n_gaps = 0) AS n_complete,
       sum(if(is_accepted, n_gaps, 0))::BIGINT AS missing_cells
FROM ({VALIDATED_LINES}) GROUP BY file_name
"""

MAKE_YEAR_COUNTS = f"SELECT make, model_year, count(*) AS n_vehicles FROM ({COMPLETE_REGISTRATIONS}) GROUP BY ALL"

CLEANED_LISTINGS = f"SELECT * EXCLUDE (country) FROM ({LISTING_OUTCOMES})"

DAILY_CLASSIFIER_METRICS = f"""
SELECT model, scored_at::DATE AS scored_on, {CONFUSION_AGGREGATES}
FROM (SELECT DISTINCT * FROM classifier_log) WHERE target IS NOT NULL AND predicted IS NOT NULL
GROUP BY model, scored_on
"""
