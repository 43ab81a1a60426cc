-- uses: graded_libraries
SELECT analysis_group_idx, library_idx, is_paired,
       try_cast(q30_r1::DECIMAL(30, 0) * 0.1 AS DECIMAL(12, 1)) AS q30_more_bases_rate_r1,
       try_cast(q30_r2::DECIMAL(30, 0) * 0.1 AS DECIMAL(12, 1)) AS q30_more_bases_rate_r2,
       try_cast(q20_r1::DECIMAL(30, 0) * 0.1 AS DECIMAL(12, 1)) AS q20_more_bases_rate_r1,
       try_cast(q20_r2::DECIMAL(30, 0) * 0.1 AS DECIMAL(12, 1)) AS q20_more_bases_rate_r2
FROM graded_libraries WHERE as_paired = is_paired AND NOT only_early
