-- uses: sequenced_facts
WITH spellings AS (
    SELECT spelling, if(regexp_matches(spelling, '[Pp][Ee]'), 'PE', 'SE')
                     || trim(regexp_replace(spelling, '[^0-9]+', 'x', 'g'), 'x') AS mode
    FROM (SELECT request_read AS spelling FROM delivery_details UNION SELECT read_mode FROM run_groups)
    WHERE trim(spelling, ' ') != ''
), ordered AS (
    SELECT analysis_group_idx, library_idx, list(DISTINCT mode ORDER BY mode) AS modes
    FROM analysis_groups JOIN delivery_details USING (auto_delivery_group_idx) JOIN spellings ON spelling = request_read
    GROUP BY ALL
), sequenced AS (
    SELECT DISTINCT analysis_group_idx, library_idx, mode, seq_idx, totalbases
    FROM sequenced_facts JOIN spellings ON spelling = read_mode
)
SELECT analysis_group_idx, library_idx, mode AS read_mode, array_to_string(modes, ',') AS ordered_modes,
       count(*) AS n_results, sum(totalbases)::BIGINT AS totalbases
FROM sequenced JOIN ordered USING (analysis_group_idx, library_idx) WHERE NOT list_contains(modes, mode)
GROUP BY analysis_group_idx, library_idx, mode, modes
