-- For documents with distinct ids.
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER run AS last,
           [line, lead(line, 1) OVER run, lead(line, 2) OVER run] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW run AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last IS NOT NULL
),
later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number FROM later),
spans AS (
    SELECT doc_id, min(number) AS first, max(number) + 1 AS stop
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS span
        FROM removed
    )
    GROUP BY doc_id, span
),
remaining AS (
    SELECT doc_id, count(*) AS n_lines, count(removed.number) AS removed_lines,
           coalesce(
               string_agg(line, chr(10) ORDER BY number) FILTER (removed.number IS NULL), ''
           ) AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
),
listed AS (
    SELECT doc_id, string_agg(first || ':' || stop, ',' ORDER BY first) AS removed_spans
    FROM spans GROUP BY doc_id
)
SELECT doc_id, remaining.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(removed_lines, 0) AS removed_lines, coalesce(removed_spans, '') AS removed_spans
FROM documents LEFT JOIN remaining USING (doc_id) LEFT JOIN listed USING (doc_id)
