-- The catalogue lines that the thresholds table would take.
acceptable_lines AS (
    SELECT * FROM rule_catalog
    WHERE length(name) <= 200
      AND (length(unit) > 50 OR length(category) > 100 OR priority NOT BETWEEN 1 AND 5) IS NOT TRUE
)
