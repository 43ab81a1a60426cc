-- uses: sequenced_facts
WITH placed AS (
    SELECT analysis_group_idx, library_idx, server_ip || ':' || rawdata_path AS entry,
           min({server: server_ip, record: rawdata_path_idx}) AS place
    FROM sequenced_facts GROUP BY ALL
)
SELECT analysis_group_idx, library_idx, string_agg(entry, ',' ORDER BY place, entry) AS rawdata_path_array,
       count(entry) AS n_locations
FROM placed GROUP BY ALL
