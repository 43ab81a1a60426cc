-- uses: sequenced_facts
SELECT library_idx, expected_completion_at, max(measured_at) AS last_measured_at,
       (last_measured_at::DATE - expected_completion_at::DATE)::INTEGER AS days_late
FROM libraries LEFT JOIN sequenced_facts USING (library_idx) WHERE expected_completion_at IS NOT NULL
GROUP BY library_idx, expected_completion_at HAVING (last_measured_at <= expected_completion_at) IS NOT TRUE
