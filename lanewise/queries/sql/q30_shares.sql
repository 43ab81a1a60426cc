-- uses: results
-- The sorted Q30 shares of each read length, whose percentiles approx_quality_quantiles estimates.
SELECT coalesce(readlength, 'unknown') AS readlength,
       list_sort(list((q30_more_bases_r1 + coalesce(q30_more_bases_r2, 0)) / totalbases)) AS shares
FROM results WHERE q30_more_bases_r1 IS NOT NULL AND totalbases > 0 GROUP BY 1
