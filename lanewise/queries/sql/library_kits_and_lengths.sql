-- uses: sequenced_facts
WITH kits AS (
    SELECT analysis_group_idx, library_idx, kit,
           first(library_index_idx ORDER BY library_index_idx NULLS FIRST) AS place
    FROM sequenced_facts GROUP BY ALL
), lengths AS (
    SELECT analysis_group_idx, library_idx, readlength, min(seq_idx) AS place FROM sequenced_facts GROUP BY ALL
)
SELECT *
FROM (
    SELECT analysis_group_idx, library_idx, string_agg(kit, ',' ORDER BY place NULLS FIRST, kit) AS kit_array
    FROM kits GROUP BY ALL
) JOIN (
    SELECT analysis_group_idx, library_idx, string_agg(readlength, ',' ORDER BY place, readlength) AS readlength_array
    FROM lengths GROUP BY ALL
) USING (analysis_group_idx, library_idx)
