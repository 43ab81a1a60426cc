-- uses: lane_results
WITH pooled AS (
    SELECT run_group_idx, run_idx, lane, (planned_output::DECIMAL(30, 4) * 10000)::HUGEINT AS planned,
           coalesce(sum(totalbases), 0) AS bases
    FROM lane_results JOIN runs USING (run_idx, lane) WHERE planned_output > 0
    GROUP BY run_group_idx, run_idx, lane, planned_output
), totalled AS (
    SELECT *, sum(planned) OVER pool AS lane_planned, sum(bases) OVER pool AS lane_bases
    FROM pooled WINDOW pool AS (PARTITION BY run_group_idx, lane)
)
SELECT run_group_idx, run_idx, lane, planned / lane_planned AS planned_share,
       CASE WHEN lane_bases > 0 THEN bases / lane_bases END AS real_share,
       lane_bases > 0 AND 2 * bases * lane_planned < planned * lane_bases AS is_starved
FROM totalled
