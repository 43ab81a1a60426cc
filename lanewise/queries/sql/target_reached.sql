-- uses: sequenced_facts
WITH accumulated AS (
    SELECT analysis_group_idx, library_idx, measured_at, library_output,
           sum(totalbases) OVER (PARTITION BY analysis_group_idx, library_idx ORDER BY measured_at) AS bases
    FROM sequenced_facts JOIN libraries USING (library_idx)
    WHERE measured_at IS NOT NULL AND totalbases IS NOT NULL AND library_output > 0
)
SELECT analysis_group_idx, library_idx, min(measured_at) AS reached_at,
       arg_min(bases, measured_at)::BIGINT AS bases_then
FROM accumulated WHERE bases >= (library_output::DECIMAL(28, 4) * 1000000000)::HUGEINT
GROUP BY analysis_group_idx, library_idx
