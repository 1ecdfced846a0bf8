"""DuckDB reference SQL for the ``queries`` whose results can be fully expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

WEB_ARCHIVE = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
       -- Five hex digits make four digits of base 32.
       array_to_string([
           '{ascii_uppercase}234567'[1 + (('0x' || substr(hex, 1 + 5 * (n // 4), 5))::INT >> 15 - 5 * (n % 4)) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER next_five = 5),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL),
links AS (
    SELECT one_id, other_id
    FROM shared JOIN sizes AS one ON one.doc_id = one_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other_id FROM reach JOIN links ON one_id = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
