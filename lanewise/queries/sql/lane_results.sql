-- uses: usable_results, results
-- Each usable result once per lane that it was on.
SELECT * FROM (SELECT DISTINCT run_group_idx, lane, seq_idx FROM usable_results) JOIN results USING (seq_idx)
WHERE lane IS NOT NULL
