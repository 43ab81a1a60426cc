-- uses: qc_verdict, library_sample_names
-- Every row that qc_review_sample may draw.
SELECT analysis_group_idx, library_idx, route, qc_result, count(*) OVER (PARTITION BY route, qc_result) AS stratum_size
FROM qc_verdict JOIN library_sample_names USING (library_idx) WHERE qc_result IS NOT NULL
