"""DuckDB reference queries for the parts of the corpus job results that SQL can express."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"

DOCUMENT_SIZES = f"WITH {_TEXTS_CTE} SELECT doc_id, strlen(text) + 1 AS size FROM texts"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_TEXTS_CTE},
sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) END AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS words FROM texts)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY here, there, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

TEXT_STATISTICS = rf"""
WITH {_TEXTS_CTE},
parts AS (
    SELECT *, {_WORDS_SQL.format("text")} AS words,
           [line FOR line IN string_split(text, chr(10)) IF len({_WORDS_SQL.format("line")}) > 0]
               AS lines
    FROM texts
),
repeats AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
               unnest([words[n : n + 7] FOR n IN range(1, len(words) - 6)]) AS run
        FROM parts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeats) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

# Base32-encode the digest: every five hex digits map to four Base32 characters.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + (('0x' || substr(hex, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32,
                  1)
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""
