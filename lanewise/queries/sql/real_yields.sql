-- uses: results, usable_results
-- The rows that run_yield_model gives a prediction.
SELECT seq_idx, (measured_at < TIMESTAMP '2025-10-01') IS NOT TRUE AS is_test, totalbases / 1e9 AS real_gb
FROM results SEMI JOIN usable_results USING (seq_idx) JOIN runs USING (run_idx)
WHERE totalbases > 0 AND planned_output > 0
