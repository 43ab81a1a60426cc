-- uses: sequenced_facts, report_lines, file_owners
WITH expected AS (
    SELECT DISTINCT analysis_group_idx, library_idx, library_name, rawdata_path, unnest(if(paired, [1, 2], [1])) AS mate
    FROM sequenced_facts SEMI JOIN report_lines USING (analysis_group_idx, library_idx)
    JOIN libraries USING (library_idx)
    WHERE library_name != '' AND rawdata_path IS NOT NULL
)
SELECT analysis_group_idx, library_idx, rawdata_path AS dir_path, mate,
       if(count(file_name) = 0, 'absent', 'empty') AS finding
FROM expected LEFT JOIN (SELECT library_idx AS owner_idx, * EXCLUDE (library_idx) FROM file_owners) f
  ON f.dir_path = rawdata_path AND owner_idx = library_idx AND ends_with(file_name, '_' || mate || '.fq.gz')
GROUP BY analysis_group_idx, library_idx, rawdata_path, mate
HAVING count(file_name) = count(*) FILTER (size_bytes = 0)
