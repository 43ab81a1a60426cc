-- uses: library_yield, quality_rates, qc_verdict
SELECT analysis_group_idx, library_idx, totalbases, totalreads, COLUMNS('_rate_r[12]$'), qc_result
FROM library_yield
JOIN quality_rates USING (analysis_group_idx, library_idx)
JOIN qc_verdict USING (analysis_group_idx, library_idx)
