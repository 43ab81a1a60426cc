-- uses: select_files
SELECT manifest_name, split_part(ltrim(dir_path, '/'), '/', 1) AS volume_name, count(DISTINCT sample_id) AS n_samples,
       count(DISTINCT [dir_path, file_name]) AS n_files, count(*) AS n_copies,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, count(*) - count(size_bytes) AS n_unsized
FROM select_files GROUP BY manifest_name, volume_name
