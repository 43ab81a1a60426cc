-- uses: resolve_groups, export_reports
SELECT analysis_group_idx, e.outcome, n_rows, count(DISTINCT request_id) AS n_requests,
       max(requested_at) AS last_requested_at
FROM export_reports e JOIN resolve_groups USING (analysis_group_idx) JOIN export_requests USING (request_id)
GROUP BY ALL
