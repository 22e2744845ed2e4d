"""Unoptimized reference SQL for the ``queries`` that can be expressed in DuckDB."""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
sources AS (SELECT DISTINCT lang, source FROM texts),
kept AS (
    SELECT lang, term, count(*) AS lang_count
    FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 3
),
counts AS (
    SELECT lang, source, term, lang_count::HUGEINT AS lang_count, count(document)::HUGEINT AS count
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS (
    SELECT *,
           1 + 1000000000 * (count + 1) // sum(count + 1) OVER own AS p,
           1 + 1000000000 * (lang_count + 1) // sum(lang_count + 1) OVER own AS lang_p
    FROM counts WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - lang_p) * (p - lang_p) // lang_p
    FROM shares WHERE count > 0 AND p > lang_p
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
