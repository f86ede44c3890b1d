"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from panelmill.llm.kernels.terms import TERM_PATTERN

SOURCE_DIVERGENCE_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) + 5 AS weight FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), cells AS (
    SELECT lang, source, term, weight, coalesce(n, 0) AS n
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER own AS p,
        1 + 1000000000::HUGEINT * weight // sum(weight) OVER own AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)
), findings AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item, coalesce(sum(abs(a.p - b.p)), 0)::BIGINT AS value
    FROM sources AS one JOIN sources AS other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares AS a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares AS b ON b.lang = other.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50"""
