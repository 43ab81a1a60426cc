-- uses: export_demand, sequenced_facts, report_lines
SELECT analysis_group_idx, last_requested_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT library_idx) AS n_libraries, count(DISTINCT seq_idx) AS n_new_results
FROM sequenced_facts
SEMI JOIN report_lines USING (analysis_group_idx, library_idx)
JOIN export_demand USING (analysis_group_idx)
WHERE loaded_at > last_requested_at GROUP BY ALL
