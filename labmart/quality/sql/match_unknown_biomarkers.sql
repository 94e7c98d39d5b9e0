-- DuckDB's levenshtein counts bytes, so each pair is first respelt in a one-byte alphabet.
WITH names AS (
    SELECT name, true AS listed, 0 AS results FROM biomarker_thresholds
    UNION ALL
    SELECT biomarker_name, false, count(*) FROM biomarker_results
    WHERE biomarker_name NOT IN (SELECT name FROM biomarker_thresholds)
    GROUP BY biomarker_name
),
spelt AS (
    SELECT *, regexp_extract_all(translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                           'abcdefghijklmnopqrstuvwxyz'), '(?s).') AS letters
    FROM names
),
compared AS (
    SELECT u.name AS biomarker_name, u.results, k.name AS candidate, levenshtein(
        array_to_string([chr(1 + coalesce(list_position(k.letters, c), 0)) FOR c IN u.letters], ''),
        array_to_string([chr(1 + list_position(k.letters, c)) FOR c IN k.letters], '')) AS edits
    FROM spelt u LEFT JOIN spelt k ON k.listed
    WHERE NOT u.listed
)
SELECT biomarker_name, results, if(edits <= 2, candidate, NULL) AS suggestion,
       if(edits <= 2, edits, NULL)::INT AS distance
FROM compared
QUALIFY row_number() OVER (PARTITION BY biomarker_name ORDER BY edits, candidate) = 1
