-- uses: manifest_locations, storage_inventory
SELECT DISTINCT manifest_name, sample_id, dir_path, file_name, size_bytes,
       './' || sample_id || '/' || file_name AS destination
FROM manifest_locations JOIN storage_inventory USING (dir_path)
WHERE starts_with(file_name, sample_id) AND ends_with(file_name, '.gz') AND length(file_name) >= length(sample_id) + 3
