-- uses: results
SELECT measured_at::DATE - days_back::INTEGER AS window_start, coalesce(library_index.kit, 'unknown') AS kit,
       count(*) AS n_results, sum(q30_more_bases_r1 + coalesce(q30_more_bases_r2, 0)) / sum(totalbases) AS q30_share
FROM (SELECT *, unnest(range(7)) AS days_back FROM results) JOIN runs USING (run_idx)
WHERE measured_at IS NOT NULL AND q30_more_bases_r1 IS NOT NULL AND totalbases > 0 AND is_use = 1
GROUP BY 1, 2
