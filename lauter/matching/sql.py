"""Brute-force DuckDB reference SQL that defines the expected results of the matching queries."""

from lauter.functions.sql import HAS_VALID_COORDINATES

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
DUPLICATE_LISTING_PAIRS = """
WITH named AS (
    SELECT id, lower(name) AS name, postal_code, country, state, city FROM silver_breweries
    WHERE country <> '' AND state <> '' AND city <> '' AND length(lower(name)) >= 5
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, string_split(a.name, '') AS chars_a,
           string_split(b.name, '') AS chars_b, list_distinct(chars_a || chars_b) AS alphabet,
           coalesce(a.postal_code = b.postal_code, false) AS same_postal_code
    FROM named a JOIN named b USING (country, state, city)
    WHERE a.id < b.id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT id_a, id_b,
       levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN chars_a], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN chars_b], '')
       )::INTEGER AS edits,
       same_postal_code
FROM pairs WHERE edits <= 2
"""

SIMILAR_NAME_PAIRS = """
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (
        SELECT DISTINCT id, country, state,
               substr(lower(name), unnest(range(1, length(lower(name)) - 1)), 3) AS gram
        FROM silver_breweries
    )
)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (country, state, gram) WHERE a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8
"""

LINKED_LISTING_GROUPS = r"""
WITH RECURSIVE cleaned AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           rtrim(regexp_replace(regexp_replace(
               lower(trim(website_url, ' ')), '^https?://', ''), '^www\.', ''), '/') AS address
    FROM bronze_records WHERE id <> ''
),
contacts AS (
    SELECT id, 'tel:' || digits AS contact FROM cleaned
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
    UNION SELECT id, 'web:' || address FROM cleaned WHERE contains(address, '.')
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact)),
reached(origin, id) AS (
    SELECT DISTINCT id, id FROM cleaned
    UNION SELECT origin, other FROM reached JOIN links USING (id)
)
SELECT origin AS id, min(reached.id) AS group_id, count(*) AS group_size
FROM reached GROUP BY origin
"""

MARKET_CONCENTRATION = f"""
WITH owners AS (
    SELECT country, state, count(*) AS owned,
           count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS share
    FROM silver_breweries LEFT JOIN ({LINKED_LISTING_GROUPS}) USING (id)
    WHERE active_status = 'true' GROUP BY country, state, coalesce(group_id, id)
)
SELECT country, state, sum(owned)::BIGINT AS active, count(*) AS businesses,
       max(share) AS largest_share, sum(share * share) AS concentration
FROM owners GROUP BY ALL
"""

MASTER_LISTINGS = f"""
WITH RECURSIVE placed AS (
    SELECT * FROM silver_breweries
    WHERE trim(country, ' ') <> '' AND trim(state, ' ') <> '' AND trim(city, ' ') <> ''
      AND trim(postal_code, ' ') <> ''
),
links AS (
    SELECT a.id, b.id AS other FROM placed a JOIN placed b USING (country, state, city, postal_code)
    LEFT JOIN ({DUPLICATE_LISTING_PAIRS})
           ON id_a = least(a.id, b.id) AND id_b = greatest(a.id, b.id)
    WHERE edits IS NOT NULL OR (lower(a.address) = lower(b.address) AND trim(a.address, ' ') <> '')
),
reached(origin, id) AS (
    SELECT id, id FROM silver_breweries
    UNION SELECT origin, other FROM reached JOIN links USING (id)
)
SELECT origin AS id,
       first(s.id ORDER BY NOT {HAS_VALID_COORDINATES}, trim(address, ' ') = '', s.id) AS master_id,
       count(*) AS listings
FROM reached JOIN silver_breweries s ON s.id = reached.id GROUP BY origin
"""

COUNTS_WITHOUT_DUPLICATES = f"""
SELECT brewery_type, nullif(country, '') AS country, count(*) AS listings,
       count(*) FILTER (id = master_id) AS breweries
FROM silver_breweries JOIN ({MASTER_LISTINGS}) USING (id) GROUP BY 1, 2
"""
