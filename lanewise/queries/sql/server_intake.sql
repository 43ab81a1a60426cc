-- uses: sequenced_facts
-- The exact counts that approx_distinct_libraries estimates.
SELECT server_ip, date_trunc('month', measured_at)::DATE AS month_start, count(*) AS n_facts,
       count(DISTINCT library_idx) AS n_libraries
FROM sequenced_facts WHERE server_ip IS NOT NULL AND measured_at IS NOT NULL GROUP BY CUBE (server_ip, month_start)
