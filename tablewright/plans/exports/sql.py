"""DuckDB reference SQL for the export queries, run against views named after the source tables."""

from tablewright.functions.csv_fields import MISSING_TOKENS
from tablewright.sources.catalog import REGISTRATIONS

_FIELDS = [declaration.split() for declaration in REGISTRATIONS.ddl.split(",")][1:]
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_VALIDATION_TEMPLATES = {
    "string": "true",
    "bigint": r"(regexp_full_match({0}, '[+-]?\d+') AND try_cast({0} AS BIGINT) IS NOT NULL)",
    "double": r"(regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    r" AND coalesce(isfinite(try_cast({0} AS DOUBLE)), false))",
}

_RECORDS = f"""(
SELECT *, line_no = 1 OR line_text = '' AS is_skipped,
       regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS is_well_quoted,
       [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
        FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS contents,
       [if(content IN {MISSING_TOKENS}, NULL, content) FOR content IN contents] AS fields
FROM registration_lines)"""

_TYPE_CHECKS = " ".join(
    f"WHEN fields[{ordinal}] IS NOT NULL AND NOT {_VALIDATION_TEMPLATES[dtype].format(f'fields[{ordinal}]')} THEN '{name} is no {dtype}'"
    for ordinal, (name, dtype) in enumerate(_FIELDS, start=1)
)
VALIDATED_LINES = f"""
SELECT *, CASE WHEN is_skipped THEN NULL WHEN NOT is_well_quoted THEN 'broken quoting'
               WHEN len(fields) > {len(_FIELDS)} THEN 'too many fields' {_TYPE_CHECKS} END AS reason,
       NOT is_skipped AND reason IS NULL AS is_accepted, {len(_FIELDS)} - list_count(fields) AS n_gaps
FROM {_RECORDS}
"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{ordinal}] AS {dtype}) AS {name}"
    for ordinal, (name, dtype) in enumerate(_FIELDS, 1)
)
REGISTRATIONS_CSV_INGEST = (
    f"SELECT line_id, {_TYPED_FIELDS} FROM ({VALIDATED_LINES}) WHERE is_accepted"
)

CSV_REJECTION_REASONS = f"""
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL GROUP BY ALL
"""

CSV_TYPE_INFERENCE = f"""
WITH header AS (SELECT generate_subscripts(contents, 1) AS ordinal, unnest(contents) AS column_name
                FROM (SELECT contents FROM {_RECORDS} WHERE line_no = 1 LIMIT 1)),
     cells AS (SELECT ordinal, fields[ordinal] AS v
               FROM (SELECT fields, unnest(generate_series(1, {len(_FIELDS)})) AS ordinal FROM {_RECORDS}
                     WHERE NOT is_skipped AND is_well_quoted AND len(fields) <= {len(_FIELDS)})),
     counts AS (SELECT header.ordinal, column_name, count(cells.ordinal) - count(v) AS n_missing,
                       count(v) FILTER ({_VALIDATION_TEMPLATES["double"].format("v")}) AS n_numbers, count(v) - n_numbers AS n_text,
                       count(v) FILTER ({_VALIDATION_TEMPLATES["bigint"].format("v")}) AS n_integers
                FROM header LEFT JOIN cells ON header.ordinal = cells.ordinal GROUP BY header.ordinal, column_name)
SELECT ordinal::INT AS ordinal, column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_missing = 0 AND n_integers = n_numbers THEN 'bigint' ELSE 'double' END
           AS inferred_type,
       n_missing, n_numbers, n_text
FROM counts
"""

LISTINGS_CSV_ROUND_TRIP = f"""
SELECT listing_id, if(COLUMNS(* EXCLUDE listing_id) IN {MISSING_TOKENS}, NULL, COLUMNS(* EXCLUDE listing_id))
FROM car_listings
"""
