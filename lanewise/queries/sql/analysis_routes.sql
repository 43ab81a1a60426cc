SELECT a.analysis_group_idx,
       CASE WHEN a.is_pure = 1 THEN 'analysis_only'
            WHEN a.is_pure = 0 AND l.is_pure = 0 THEN 'prepared'
            WHEN a.is_pure = 0 AND l.is_pure = 1 THEN 'ready_made'
            ELSE 'unrouted' END AS route,
       count(DISTINCT a.analysis_idx) AS n_analyses, count(DISTINCT a.library_idx) AS n_libraries,
       count(DISTINCT a.run_idx) AS n_runs
FROM analyses a JOIN analysis_groups USING (analysis_group_idx) LEFT JOIN libraries l USING (library_idx)
GROUP BY ALL
