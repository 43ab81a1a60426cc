-- uses: results
SELECT measured_at::DATE AS measured_on, coalesce(readlength, 'unknown') AS readlength, count(*) AS n_results,
       coalesce(sum(totalreads), 0)::BIGINT AS totalreads, coalesce(sum(totalbases), 0)::BIGINT AS totalbases,
       count(*) FILTER (loaded_at - measured_at > INTERVAL 24 HOURS) AS n_late
FROM results WHERE measured_at IS NOT NULL GROUP BY 1, 2
