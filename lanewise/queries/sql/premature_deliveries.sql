-- uses: qc_verdict
SELECT analysis_group_idx, library_idx, status, if(qc_result = '불합격', 'failed_qc', 'no_verdict') AS finding,
       count(*) AS n_lines
FROM analysis_groups JOIN delivery_details USING (auto_delivery_group_idx)
LEFT JOIN qc_verdict USING (analysis_group_idx, library_idx)
WHERE status IN ('완료', '전송중') AND qc_result IS DISTINCT FROM '합격' GROUP BY ALL
