-- uses: storage_inventory
-- Each file with the libraries of the longest name that claims it in its directory.
WITH claims AS (
    SELECT DISTINCT library_idx, library_name, entry.rawdata_path AS dir_path
    FROM (SELECT run_idx, unnest(rawdata) AS entry FROM seq_results)
    JOIN analyses USING (run_idx) JOIN libraries USING (library_idx)
    WHERE library_name != ''
)
SELECT library_idx, dir_path, file_name, size_bytes
FROM claims JOIN storage_inventory USING (dir_path)
WHERE starts_with(file_name, library_name || '_')
QUALIFY length(library_name) = max(length(library_name)) OVER (PARTITION BY dir_path, file_name)
