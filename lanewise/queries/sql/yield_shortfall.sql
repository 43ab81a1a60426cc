-- uses: library_yield
WITH due AS (
    SELECT DISTINCT analysis_group_idx, library_idx,
           (l.library_output - coalesce(totalbases, 0)::DECIMAL(19, 0) * 0.000000001)::DECIMAL(28, 9) AS missing_gb
    FROM analysis_groups JOIN delivery_details USING (auto_delivery_group_idx) JOIN libraries l USING (library_idx)
    LEFT JOIN library_yield USING (analysis_group_idx, library_idx)
)
SELECT *, rank() OVER (PARTITION BY analysis_group_idx ORDER BY missing_gb DESC)::INTEGER AS shortfall_rank
FROM due WHERE missing_gb > 0
