WITH gaps AS (
    SELECT unnest(list_distinct(started_by)) AS started_by, coalesce(kit, alias_kit, 'unknown') AS kit,
           (library_size - request_library_size)::DOUBLE AS gap
    FROM libraries WHERE is_pure = 0 AND request_library_size > 0 AND library_size > 0
), shifted AS (
    -- The deviation of large, nearly equal gaps keeps all its digits only after a shift toward zero.
    SELECT *, gap - min(gap) OVER (PARTITION BY started_by, kit) AS excess FROM gaps WHERE started_by IS NOT NULL
)
SELECT started_by, kit, count(*) AS n_libraries, avg(gap) AS mean_gap, stddev_samp(excess) AS sd_gap,
       median(gap) AS median_gap
FROM shifted GROUP BY ALL
