-- uses: select_files
SELECT manifest_name, sample_id, owner_id, count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT *, arg_max(sample_id, length(sample_id)) OVER (PARTITION BY dir_path, file_name) AS owner_id
      FROM select_files)
WHERE sample_id != owner_id
GROUP BY manifest_name, sample_id, owner_id
