SELECT dir_path, file_name, size_bytes, modified_at,
       min(listed_at) OVER sightings AS first_listed_at, max(listed_at) OVER sightings AS last_listed_at
FROM storage_files
WINDOW sightings AS (PARTITION BY dir_path, file_name)
QUALIFY row_number() OVER (sightings ORDER BY modified_at DESC NULLS LAST, size_bytes DESC NULLS LAST) = 1
