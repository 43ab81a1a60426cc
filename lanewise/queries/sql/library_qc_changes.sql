-- uses: graded_libraries
WITH builds AS (FROM graded_libraries WHERE as_paired = is_paired)
SELECT analysis_group_idx, library_idx, b.bases AS totalbases, b.reads AS totalreads, b.qc_result,
       CASE WHEN a.only_early IS NULL THEN 'inserted'
            WHEN (a.bases, a.reads, a.qc_result) IS DISTINCT FROM (b.bases, b.reads, b.qc_result) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (FROM builds WHERE NOT only_early) b
LEFT JOIN (FROM builds WHERE only_early) a USING (analysis_group_idx, library_idx)
