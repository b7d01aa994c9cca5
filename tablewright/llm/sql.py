"""Brute-force DuckDB reference implementations of the corpus queries, used in tests."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 1, 2))])
            AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id GROUP BY ALL),
links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes one ON one.doc_id = common.doc_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common.n >= 90 * (one.n + other.n - common.n)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)])
            AS phrase
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)])
            AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (phrase))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
