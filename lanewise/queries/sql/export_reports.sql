-- uses: resolve_groups, service_descriptors, delivery_report
SELECT analysis_group_idx,
       CASE WHEN bool_or(is_conflict) THEN 'conflict'
            WHEN count(name_rank) = 0 THEN 'empty'
            ELSE 'written' END AS outcome,
       count(name_rank) AS n_rows, count(*) FILTER (qc_result = '합격') AS n_passed,
       count(*) FILTER (qc_result = '불합격') AS n_failed
FROM (SELECT DISTINCT analysis_group_idx FROM resolve_groups WHERE outcome = 'ok')
LEFT JOIN service_descriptors USING (analysis_group_idx)
LEFT JOIN delivery_report USING (analysis_group_idx)
GROUP BY analysis_group_idx
