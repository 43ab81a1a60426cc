-- uses: qc_verdict
-- The rows that qc_failure_model gives a risk.
SELECT analysis_group_idx, library_idx, (expected_completion_at < TIMESTAMP '2025-10-01') IS NOT TRUE AS is_test,
       qc_result = '불합격' AS has_failed
FROM qc_verdict JOIN libraries USING (library_idx) WHERE qc_result IS NOT NULL
