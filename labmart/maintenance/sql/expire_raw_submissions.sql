SELECT submission_id, received_at, patient_ref, len(results)::INT AS entries, count(*) AS copies
FROM submissions
WHERE received_at > (SELECT max(received_at) FROM submissions) - INTERVAL 24 HOURS
GROUP BY ALL
