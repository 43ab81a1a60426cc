-- uses: report_lines, library_summary, library_sample_names
WITH reached AS (
    SELECT analysis_group_idx, library_idx, count(r.run_idx) AS n_runs,
           count(*) FILTER (g.status != '실패') AS n_flow_cells
    FROM analyses a
    LEFT JOIN runs r ON r.run_idx = a.run_idx AND r.is_use = 1
    LEFT JOIN run_run_group k ON k.run_idx = r.run_idx
    LEFT JOIN run_groups g USING (run_group_idx)
    WHERE a.is_pure = 0 GROUP BY ALL
)
SELECT DISTINCT analysis_group_idx, library_idx,
       CASE WHEN service_idx IS NULL OR project_idx IS NULL THEN 'no_project'
            WHEN l.library_idx IS NULL THEN 'no_library'
            WHEN n_runs IS NULL THEN 'no_analysis'
            WHEN route IS NULL THEN 'no_sample'
            WHEN coalesce(len(started_by), 0) = 0 THEN 'no_library_group'
            WHEN n_runs = 0 THEN 'no_run'
            WHEN n_flow_cells = 0 THEN 'no_flow_cell'
            ELSE 'no_final_data' END AS reason
FROM (FROM report_lines ANTI JOIN library_summary USING (analysis_group_idx, library_idx))
LEFT JOIN libraries l USING (library_idx)
LEFT JOIN reached USING (analysis_group_idx, library_idx)
LEFT JOIN library_sample_names USING (library_idx)
