-- uses: library_summary
WITH promised AS (
    SELECT analysis_group_idx, totalbases,
           CASE WHEN regexp_full_match(service_output, ' *[0-9]{1,9}(\.[0-9]{1,6})? *[GgMm][Bb]? *') THEN
               try_cast(regexp_extract(service_output, '[0-9.]+') AS DECIMAL(25, 6))
               * if(regexp_matches(service_output, '[Gg]'), 1000000000, 1000000)
           END::BIGINT AS promised_bases
    FROM library_summary WHERE library_idx IS NOT NULL
)
SELECT analysis_group_idx, count(*) AS n_libraries, promised_bases,
       if(promised_bases IS NULL, NULL, count(*) FILTER (totalbases >= promised_bases)) AS n_met
FROM promised GROUP BY analysis_group_idx, promised_bases
