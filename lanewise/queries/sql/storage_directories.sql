-- uses: storage_inventory
-- The current files directly in each directory.
SELECT dir_path, count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM storage_inventory GROUP BY dir_path
