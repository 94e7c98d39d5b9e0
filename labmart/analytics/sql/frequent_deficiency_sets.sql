WITH RECURSIVE
-- include measurements
, population AS (SELECT count(DISTINCT report_id) AS reports FROM measurements),
singles AS (
    SELECT biomarker, list(DISTINCT report_id) AS low_in, len(low_in) / (FROM population) AS share
    FROM measurements WHERE status = 'BELOW_OPTIMAL' GROUP BY biomarker
),
grown (members, low_in, by_chance) AS (
    SELECT [biomarker], low_in, share FROM singles
    UNION ALL
    SELECT list_append(members, biomarker), list_intersect(g.low_in, s.low_in) AS shared,
           by_chance * share
    FROM grown g JOIN singles s ON s.biomarker > g.members[-1]
    WHERE len(shared) >= 5 AND 200 * len(shared) >= (FROM population)
)
SELECT array_to_string(members, ' + ') AS biomarkers, len(members)::INT AS set_size,
       len(low_in) AS analyses, analyses / reports AS support, support / by_chance AS lift
FROM grown JOIN population ON len(members) > 1
