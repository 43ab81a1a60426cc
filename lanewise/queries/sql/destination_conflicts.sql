-- uses: manifest_locations, select_files
WITH copies AS (
    SELECT manifest_name, destination, dir_path, coalesce(size_bytes, 0) AS bytes,
           row_number() OVER (PARTITION BY manifest_name, destination ORDER BY max([row_no, pos]) DESC) = 1 AS remains
    FROM select_files JOIN manifest_locations USING (manifest_name, sample_id, dir_path)
    GROUP BY manifest_name, destination, dir_path, size_bytes
)
SELECT manifest_name, destination, count(*) AS n_sources, max(dir_path) FILTER (remains) AS last_dir_path,
       (sum(bytes) FILTER (NOT remains))::BIGINT AS overwritten_bytes
FROM copies GROUP BY manifest_name, destination HAVING n_sources > 1
