-- uses: resolve_groups, export_reports
SELECT analysis_group_idx, if(min(requested_at) < TIMESTAMP '2025-07-01', 1, 2) AS attempt, n_rows
FROM export_reports e JOIN resolve_groups USING (analysis_group_idx) JOIN export_requests USING (request_id)
WHERE e.outcome = 'written'
GROUP BY analysis_group_idx, n_rows
