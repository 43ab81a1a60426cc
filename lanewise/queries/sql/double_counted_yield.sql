-- uses: sequenced_facts
WITH per_result AS (
    SELECT analysis_group_idx, library_idx, seq_idx, totalbases, count(DISTINCT run_group_idx) AS n_run_groups,
           count(DISTINCT (rawdata_path_idx, server_ip, rawdata_path)) AS n_paths
    FROM sequenced_facts GROUP BY ALL
)
SELECT analysis_group_idx, library_idx, n_facts, n_results, reported_bases, true_bases, by_starter, by_run_group,
       by_path
FROM (
    SELECT analysis_group_idx, library_idx, count(*) AS n_facts, sum(totalbases)::BIGINT AS reported_bases,
           count(DISTINCT [started_by]) > 1 AS by_starter
    FROM sequenced_facts GROUP BY analysis_group_idx, library_idx
) JOIN (
    SELECT analysis_group_idx, library_idx, count(*) AS n_results, sum(totalbases)::BIGINT AS true_bases,
           max(n_run_groups) > 1 AS by_run_group, max(n_paths) > 1 AS by_path
    FROM per_result GROUP BY analysis_group_idx, library_idx
) USING (analysis_group_idx, library_idx)
WHERE n_facts > n_results
