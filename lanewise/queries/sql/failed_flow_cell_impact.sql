-- uses: run_facts
WITH hit AS (
    SELECT run_group_idx, analysis_group_idx, run_idx, planned_output, library_idx,
           EXISTS (FROM run_facts f WHERE f.analysis_group_idx = a.analysis_group_idx AND f.library_idx = a.library_idx)
               AS is_recovered,
           row_number() OVER (PARTITION BY run_group_idx, analysis_group_idx, run_idx) = 1 AS is_first_of_run
    FROM run_groups JOIN run_run_group USING (run_group_idx) JOIN runs USING (run_idx) JOIN analyses a USING (run_idx)
    WHERE status = '실패' AND is_use = 1 AND is_pure = 0 AND analysis_group_idx IS NOT NULL AND library_idx IS NOT NULL
)
SELECT run_group_idx, analysis_group_idx, count(DISTINCT run_idx) AS n_runs, count(DISTINCT library_idx) AS n_libraries,
       coalesce(sum(planned_output) FILTER (is_first_of_run), 0)::DECIMAL(28, 4) AS lost_output,
       count(DISTINCT library_idx) FILTER (NOT is_recovered) AS n_unrecovered
FROM hit GROUP BY run_group_idx, analysis_group_idx
