-- uses: lane_results
WITH scored AS (
    SELECT run_group_idx, seq_idx, lane,
           ((q30_more_bases_r1::HUGEINT + coalesce(q30_more_bases_r2, 0)) * 10000 // totalbases)::BIGINT AS q30_points
    FROM lane_results WHERE q30_more_bases_r1 IS NOT NULL AND totalbases > 0
), centred AS (
    SELECT *, median(q30_points::DOUBLE) OVER pool AS lane_median
    FROM scored WINDOW pool AS (PARTITION BY run_group_idx, lane) QUALIFY count(*) OVER pool >= 5
)
SELECT *, median(abs(q30_points - lane_median)) OVER (PARTITION BY run_group_idx, lane) AS lane_mad
FROM centred QUALIFY q30_points < lane_median - 5 * lane_mad
