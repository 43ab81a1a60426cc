-- uses: sequenced_facts
-- Each library's rates, in tenths of a percent, and its verdict: as if paired and as if single-end, each
-- over all results and over only those loaded before October 2025.
WITH totals AS (
    SELECT analysis_group_idx, library_idx, only_early, arg_min(paired, run_group_idx) AS is_paired,
           sum(totalbases)::BIGINT AS bases, sum(totalreads)::BIGINT AS reads,
           nullif((sum(totalbases_1) * 10000)::HUGEINT, 0) AS b1, nullif((sum(totalbases_2) * 10000)::HUGEINT, 0) AS b2,
           [sum(q30_more_bases_r1), sum(q30_more_bases_r2), sum(q20_more_bases_r1), sum(q20_more_bases_r2)] AS good
    FROM (SELECT *, unnest([true, false]) AS only_early FROM sequenced_facts)
    WHERE NOT only_early OR loaded_at < TIMESTAMP '2025-10-01'
    GROUP BY analysis_group_idx, library_idx, only_early
), rates AS (
    SELECT *, good[1] * 10000000 // b1 AS q30_r1, good[2] * 10000000 // if(as_paired, b2, b1) AS q30_r2,
              good[3] * 10000000 // b1 AS q20_r1, good[4] * 10000000 // if(as_paired, b2, b1) AS q20_r2
    FROM (SELECT *, unnest([true, false]) AS as_paired FROM totals)
)
SELECT *,
       concat_ws(',', if(q30_r1 >= 800, NULL, 'q30_r1'), if(q30_r2 >= 800 OR NOT as_paired, NULL, 'q30_r2'),
                      if(q20_r1 >= 900, NULL, 'q20_r1'), if(q20_r2 >= 900 OR NOT as_paired, NULL, 'q20_r2')) AS missed,
       CASE WHEN bases IS NOT NULL THEN if(missed = '', '합격', '불합격') END AS qc_result
FROM rates
