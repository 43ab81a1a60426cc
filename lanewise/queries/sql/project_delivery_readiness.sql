-- uses: delivery_report
WITH jobs AS (
    SELECT project_idx, service_idx, analysis_group_idx, count(*) AS lines,
           count(*) FILTER (qc_result = '합격') AS passed,
           count(*) FILTER (qc_result = '불합격') AS failed, count(*) FILTER (qc_result IS NULL) AS pending
    FROM delivery_report JOIN analysis_groups USING (analysis_group_idx) WHERE project_idx IS NOT NULL GROUP BY ALL
)
SELECT project_idx, count(*) AS n_groups, count(*) FILTER (passed = lines) AS n_ready_groups,
       sum(lines)::BIGINT AS n_lines,
       sum(passed)::BIGINT AS n_passed, sum(failed)::BIGINT AS n_failed, sum(pending)::BIGINT AS n_pending,
       nullif(array_to_string(list_sort(list_distinct(list(service_idx))), ','), '') AS service_idx_array
FROM jobs GROUP BY project_idx
