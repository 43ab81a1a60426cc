-- uses: sequenced_facts, graded_libraries
SELECT *
FROM (
    SELECT analysis_group_idx, library_idx, count(*) FILTER (paired) AS n_paired,
           count(*) FILTER (NOT paired) AS n_single
    FROM sequenced_facts GROUP BY ALL
) JOIN (
    SELECT analysis_group_idx, library_idx, max(qc_result) FILTER (as_paired) AS result_if_paired,
           max(qc_result) FILTER (NOT as_paired) AS result_if_single
    FROM graded_libraries WHERE NOT only_early GROUP BY ALL
) USING (analysis_group_idx, library_idx)
WHERE n_paired > 0 AND n_single > 0
