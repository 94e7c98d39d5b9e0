WITH
-- include unlabelled_samples
SELECT instance, ts, a.value AS analyses, b.value AS biomarker_results
FROM (FROM recent WHERE metric = 'oltp_analyses_total') a
FULL JOIN (FROM recent WHERE metric = 'oltp_biomarker_results_total') b USING (instance, ts)
