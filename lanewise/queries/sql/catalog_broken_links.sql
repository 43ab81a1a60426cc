WITH links (link_name, id, is_found) AS (
    SELECT 'analyses.analysis_group_idx', analysis_group_idx,
           analysis_group_idx IN (SELECT analysis_group_idx FROM analysis_groups) FROM analyses
    UNION ALL SELECT 'delivery_details.auto_delivery_group_idx', auto_delivery_group_idx,
           auto_delivery_group_idx IN (SELECT auto_delivery_group_idx FROM analysis_groups) FROM delivery_details
    UNION ALL SELECT 'analyses.library_idx', library_idx, library_idx IN (SELECT library_idx FROM libraries)
           FROM analyses
    UNION ALL SELECT 'samples.library_idx', library_idx, library_idx IN (SELECT library_idx FROM libraries) FROM samples
    UNION ALL SELECT 'delivery_details.library_idx', library_idx,
           library_idx IN (SELECT library_idx FROM libraries) FROM delivery_details
    UNION ALL SELECT 'analyses.sample_idx', sample_idx, sample_idx IN (SELECT sample_idx FROM samples) FROM analyses
    UNION ALL SELECT 'libraries.sample_idx', sample_idx, sample_idx IN (SELECT sample_idx FROM samples) FROM libraries
    UNION ALL SELECT 'analyses.run_idx', run_idx, run_idx IN (SELECT run_idx FROM runs) FROM analyses
    UNION ALL SELECT 'run_run_group.run_idx', run_idx, run_idx IN (SELECT run_idx FROM runs) FROM run_run_group
    UNION ALL SELECT 'seq_results.run_idx', run_idx, run_idx IN (SELECT run_idx FROM runs) FROM seq_results
    UNION ALL SELECT 'run_run_group.run_group_idx', run_group_idx,
           run_group_idx IN (SELECT run_group_idx FROM run_groups) FROM run_run_group
)
SELECT link_name, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(id) FILTER (is_found IS NOT TRUE) AS n_dangling,
       count(DISTINCT id) FILTER (is_found IS NOT TRUE) AS n_missing_ids
FROM links GROUP BY link_name
